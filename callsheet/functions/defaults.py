"""Default values and type conversions for the silver layer."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Placeholders stored for a missing title, release date, department and character.
UNKNOWN_TITLE = "Unknown Title"
UNKNOWN_RELEASE_DATE = "1900-01-01"
DEFAULT_DEPARTMENT = "Acting"
UNNAMED_CHARACTER = "Unnamed"


def fill_null(column: Column | str, default: object) -> Column:
    """Replace nulls with ``default``. Empty strings are left unchanged."""
    return F.coalesce(column, F.lit(default))


def int32(number: Column) -> Column:
    """Cast to a 32-bit integer, returning null on overflow instead of wrapping."""
    return number.try_cast("int")
