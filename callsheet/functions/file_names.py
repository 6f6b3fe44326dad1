"""Landing zone file naming: ``movies_page_<n>.json`` and ``credits_<movie id>.json``."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def is_page_file(file_name: Column) -> Column:
    """Check whether the file is a listing page. Matches on prefix only, so backups match too."""
    return file_name.startswith("movies_page_")


def credits_file_name(movie_id: Column) -> Column:
    """Build a movie's canonical credits file name. Only this name counts as landed."""
    return F.concat(F.lit("credits_"), movie_id.cast("string"), F.lit(".json"))


def credited_movie(file_name: Column) -> Column:
    """Invert :func:`credits_file_name`. Non-canonical spellings, such as ``007``, return null."""
    movie_id = F.regexp_extract(file_name, r"-?[0-9]+", 0).try_cast("bigint")
    return F.when(credits_file_name(movie_id) == file_name, movie_id)


def credits_file_number(file_name: Column) -> Column:
    """Extract the number from a credits file name, allowing leading zeros; null if no match."""
    return F.regexp_extract(file_name, r"\Acredits_([0-9]{1,18})\.json\z", 1).try_cast(
        "bigint"
    )
