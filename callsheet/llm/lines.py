"""Removing the lines that a site repeats across its pages, such as menus and footers.

Everything here is a built-in expression. Lines travel as 64-bit hashes, and texts are shuffled only
if the boilerplate of all sites together is too much to broadcast.
"""

from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from callsheet.functions.binding import evaluate_once
from callsheet.llm.grouping import can_broadcast, salted_join, store, store_and_count
from callsheet.sources.scratch import keeping_last_table

_WHITESPACE = " \t\r\x0b\x0c"


@dataclass(frozen=True)
class BoilerplateConfig:
    """A line on more than ``max_share`` of its host's pages, and on at least ``min_pages``.

    ``host`` is the column, or the SQL expression, that names a page's site. For URLs that is
    ``lower(try_parse_url(url, 'HOST'))``. The minimum protects small sites, where any line has a
    large share.
    """

    host: str = "source"
    max_share: float = 0.02
    min_pages: int = 3


def _line_hash(line: Column) -> Column:
    return F.xxhash64(F.btrim(line, F.lit(_WHITESPACE)))


def _split_lines() -> Column:
    return F.split("text", "\n")


def _binary_search_strides(count: Column) -> Column:
    """The steps of a binary search among ``count`` values: falling powers of two."""
    exponents = F.sequence(F.length(F.bin(count)) - 1, F.lit(0))
    return F.transform(exponents, lambda exponent: F.pow(2, exponent).cast("int"))


def _sorted_array_contains(value: Column, ordered: Column, strides: Column) -> Column:
    """Binary search, since long pages can share so many lines that scanning is quadratic."""

    def advance(place: Column, stride: Column) -> Column:
        return F.when(
            F.get(ordered, place + stride) <= value, place + stride
        ).otherwise(place)

    return F.get(ordered, F.aggregate(strides, F.lit(0), advance)).eqNullSafe(value)


def _find_boilerplate_lines(pages: DataFrame, rule: BoilerplateConfig) -> DataFrame:
    """``(site, line)``. A site has at most its mean number of lines over ``max_share`` of them."""
    lines = F.array_remove(
        F.transform(_split_lines(), _line_hash), _line_hash(F.lit(""))
    )
    repeated = store(
        pages.select("site", F.explode(F.array_distinct(lines)).alias("line"))
        .groupBy("site", "line")
        .agg(F.count("*").alias("pages"))
        .where(F.col("pages") >= rule.min_pages)
    )
    sites = pages.groupBy("site").agg(F.count("*").alias("site_pages"))
    return (
        salted_join(repeated, sites, "site", ["line"], "inner")
        .where(F.col("pages") / F.col("site_pages") > rule.max_share)
        .select("site", "line")
    )


@keeping_last_table()
def _with_kept_lines(documents: DataFrame, rule: BoilerplateConfig) -> DataFrame:
    """Each document as a ``row``, with its ``n_lines`` and the array of lines ``kept``."""
    site = F.xxhash64(F.expr(rule.host)).alias("site")
    pages = documents.select(site, "doc_id", "text", F.struct("*").alias("row"))
    lines, count = store_and_count(_find_boilerplate_lines(pages, rule))
    by_site = lines.groupBy("site").agg(
        F.sort_array(F.collect_list("line")).alias("boilerplate"),
        _binary_search_strides(F.count("*")).alias("strides"),
    )
    if can_broadcast(lines, count):
        pages = pages.join(F.broadcast(by_site), "site", "left")
    else:
        pages = salted_join(pages, by_site, "site", ["doc_id"])

    def is_own(line: Column) -> Column:
        search = partial(
            _sorted_array_contains,
            ordered=F.col("boilerplate"),
            strides=F.col("strides"),
        )
        return ~evaluate_once(_line_hash(line), search)

    return pages.withColumn("lines", _split_lines()).select(
        "row",
        F.array_size("lines").alias("n_lines"),
        F.filter("lines", is_own).alias("kept"),
    )


def _join_kept_lines() -> Column:
    return F.array_join("kept", "\n")


def drop_boilerplate(
    documents: DataFrame, rule: BoilerplateConfig = BoilerplateConfig()
) -> DataFrame:
    """Every row with all its columns, and the boilerplate lines cut out of its ``text``.

    Lines end at ``\\n`` and are compared without the ASCII white space around them. A line counts
    once per page, and boilerplate goes from every page of that host, the first too. Blank lines
    stay, and so does a line whose share equals the limit. A repeated row is another page, and all
    null hosts are one site. A null text stays null; a page of only boilerplate becomes empty.
    """
    cleaned = F.col("row").withField("text", _join_kept_lines()).alias("row")
    return _with_kept_lines(documents, rule).select(cleaned).select("row.*")


def boilerplate_report(
    documents: DataFrame, rule: BoilerplateConfig = BoilerplateConfig()
) -> DataFrame:
    """:func:`drop_boilerplate` as ``(doc_id, n_lines, n_removed, text)``; null has no lines."""
    return _with_kept_lines(documents, rule).select(
        "row.doc_id",
        F.zeroifnull("n_lines").cast("long").alias("n_lines"),
        F.zeroifnull(F.col("n_lines") - F.array_size("kept"))
        .cast("long")
        .alias("n_removed"),
        _join_kept_lines().alias("text"),
    )
