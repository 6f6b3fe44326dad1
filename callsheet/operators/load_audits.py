"""Data quality reports: dry-run audits of a batch load and integrity checks on the stored graph."""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from callsheet.functions.defaults import UNKNOWN_TITLE, fill_null
from callsheet.model import Graph, LoaderBatch
from callsheet.operators import gold
from callsheet.operators.skew import HotKeys


def _validate_edges(batch: LoaderBatch, stored_movies: DataFrame) -> DataFrame:
    """Return the submitted edges with a rejection ``reason``, which is null for valid edges."""
    known_movies = gold.known_movies(batch, stored_movies).withColumn(
        "is_known", F.lit(True)
    )
    reason = (
        F.when(F.col("actor_id").isNull(), "null_actor")
        .when(F.col("movie_id").isNull(), "null_movie")
        .when(F.col("is_known").isNull(), "unknown_movie")
    )
    submitted = gold.get_submitted_edges(batch)
    return (
        HotKeys.for_lookups(batch.edges, "movie_id")
        .join(
            submitted, known_movies, "movie_id", ["actor_id", "character_name"], "left"
        )
        .select(
            "actor_id",
            "movie_id",
            "character_name",
            reason.alias("reason"),
            "row_count",
        )
    )


def find_rejected_edges(batch: LoaderBatch, stored_movies: DataFrame) -> DataFrame:
    """Return the distinct edges that a load would reject, with the reason and row count."""
    return _validate_edges(batch, stored_movies).where(F.col("reason").isNotNull())


def _count_entity_rows(
    entity: str, submitted: DataFrame, is_rejected: Column, stored_keys: DataFrame
) -> DataFrame:
    """Compute the load counts for one entity as a single row.

    ``submitted`` must have ``row_count`` and the key columns of ``stored_keys``.
    """
    keys = stored_keys.columns
    combined = submitted.select(
        *keys, "row_count", is_rejected.alias("is_rejected")
    ).unionByName(stored_keys, allowMissingColumns=True)
    per_key = combined.groupBy(keys).agg(
        F.sum("row_count").alias("input_rows"),
        F.count("row_count").alias("submitted"),
        F.count_if("is_rejected").alias("rejected"),
        F.bool_or(F.col("row_count").isNull()).alias("is_stored"),
    )
    is_loaded = F.col("submitted") > F.col("rejected")
    is_stored = F.col("is_stored")
    return per_key.agg(
        F.lit(entity).alias("entity"),
        *(
            F.zeroifnull(F.sum(name)).alias(name)
            for name in ("input_rows", "submitted", "rejected")
        ),
        F.count_if(is_loaded & ~is_stored).alias("inserted"),
        F.count_if(is_loaded & is_stored).alias("matched"),
        F.count_if(is_loaded | is_stored).alias("rows_after"),
    )


def compute_load_counts(batch: LoaderBatch, graph: Graph) -> DataFrame:
    """Count the movies, persons and edges that a load would submit, reject, insert or match."""

    def count_nodes(
        entity: str, df: DataFrame, id_column: str, stored: DataFrame
    ) -> DataFrame:
        id_counts = df.groupBy(F.col(id_column).alias("id")).agg(
            F.count("*").alias("row_count")
        )
        return _count_entity_rows(
            entity, id_counts, F.col("id").isNull(), stored.select("id")
        )

    edge_counts = _count_entity_rows(
        "edges",
        _validate_edges(batch, graph.movies),
        F.col("reason").isNotNull(),
        graph.acted_in.select(F.col("person_id").alias("actor_id"), "movie_id"),
    )
    return (
        count_nodes("movies", batch.movies, "id", graph.movies)
        .union(count_nodes("persons", batch.edges, "actor_id", graph.persons))
        .union(edge_counts)
    )


def _find_field_conflicts(df: DataFrame, keys: list[str], field: str) -> DataFrame:
    # Grouping by the value, unlike a distinct count, treats null as a value.
    value_counts = df.dropna(subset=keys).groupBy(*keys, field).count()
    return (
        value_counts.groupBy(keys)
        .agg(F.sum("count").alias("row_count"), F.count("*").alias("value_count"))
        .where(F.col("value_count") > 1)
        .withColumn("field", F.lit(field))
    )


def find_conflicting_duplicates(batch: LoaderBatch) -> DataFrame:
    """Return each field and key with conflicting values, where deduplication order matters."""
    movies = batch.movies.withColumnRenamed("id", "movie_id")
    checks = [
        _find_field_conflicts(movies, ["movie_id"], "title"),
        _find_field_conflicts(movies, ["movie_id"], "release_date"),
        _find_field_conflicts(movies, ["movie_id"], "popularity"),
        _find_field_conflicts(batch.edges, ["actor_id"], "actor_name"),
        _find_field_conflicts(batch.edges, ["actor_id", "movie_id"], "character_name"),
    ]
    conflicts = reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), checks
    )
    return conflicts.select("field", "actor_id", "movie_id", "row_count", "value_count")


def _check_node_integrity(
    entity: str, nodes: DataFrame, is_blank: Column, endpoints: DataFrame
) -> DataFrame:
    degrees = endpoints.toDF("id").groupBy("id").agg(F.count("*").alias("edges"))
    blank_flag = F.col("is_blank")
    degree = F.col("edges")
    return (
        nodes.select("id", is_blank.alias("is_blank"))
        .join(degrees, "id", "full")
        .agg(
            F.lit(entity).alias("entity"),
            F.count(blank_flag).alias("nodes"),
            F.count_if(blank_flag).alias("unlabelled_nodes"),
            F.count_if(degree.isNull()).alias("isolated_nodes"),
            F.count_if(blank_flag.isNull()).alias("missing_nodes"),
            F.zeroifnull(F.sum(F.when(blank_flag.isNull(), degree))).alias(
                "dangling_edges"
            ),
            F.zeroifnull(F.max(degree)).alias("most_edges"),
        )
    )


def check_graph_integrity(graph: Graph) -> DataFrame:
    """Count unlabelled, isolated and missing nodes and dangling edges for movies and persons."""
    is_title_blank = fill_null("title", "").isin("", UNKNOWN_TITLE)
    is_name_blank = fill_null("name", "") == ""
    movies = _check_node_integrity(
        "movies", graph.movies, is_title_blank, graph.acted_in.select("movie_id")
    )
    persons = _check_node_integrity(
        "persons", graph.persons, is_name_blank, graph.acted_in.select("person_id")
    )
    return movies.union(persons)
