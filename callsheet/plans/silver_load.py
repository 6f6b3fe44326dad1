"""Load the graph directly from silver tables: either all four tables or one landed month."""

import logging
from collections import Counter
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from callsheet.concurrency import run_concurrently
from callsheet.functions.credits import ACTED_IN
from callsheet.model import Graph
from callsheet.operators import landed, silver
from callsheet.operators.gold import EDGE_KEY, NODE_KEY
from callsheet.operators.graph.cast_graph import CastGraph
from callsheet.operators.rows import compute_content_digest, deduplicate_by_min
from callsheet.operators.upsert import upsert
from callsheet.plans.silver import (
    CAST_EDGES,
    CREW_EDGES,
    MOVIE_NODES,
    PERSON_NODES,
    SilverLayer,
)
from callsheet.sources import schemas
from callsheet.sources.graph_store import GraphStore
from callsheet.sources.landing import read_landed_month
from callsheet.sources.parquet import read_parquet
from callsheet.sources.scratch import materialize, new_scratch_path, scratch_scope

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class EdgeCounts:
    """Counts of edges of one type that were loaded, or dropped because of an unknown endpoint."""

    loaded: int
    dropped: int


def _deduplicate_by_key(
    df: DataFrame, id_cols: list[str], *other_keys: str
) -> DataFrame:
    """Drop null ids, cast ids to bigint to match the graph, and keep the minimum row per key."""
    typed_df = df.dropna(subset=id_cols).withColumns(
        {c: F.col(c).cast("bigint") for c in id_cols}
    )
    return materialize(deduplicate_by_min(typed_df, [*id_cols, *other_keys]))


def _select_roles(edges: DataFrame) -> DataFrame:
    return edges.select(*EDGE_KEY, F.col("role_details").alias("character_name"))


@scratch_scope()
def load_silver(silver_dir: str, store: GraphStore) -> dict[str, EdgeCounts]:
    """Upsert the four silver tables in ``silver_dir`` and return edge counts by type.

    The tables may come from any producer. An edge is dropped unless both endpoints exist in the
    store or the silver tables. Crew edges are written to a separate table, so they never count as
    acting edges. The load is idempotent: reloading the same tables writes nothing, and rerunning
    an interrupted load completes it.
    """
    read = SilverLayer(store.spark, silver_dir).read
    movies, persons, credits = run_concurrently(
        store.spark,
        lambda: _deduplicate_by_key(read(MOVIE_NODES), NODE_KEY),
        lambda: _deduplicate_by_key(read(PERSON_NODES), NODE_KEY),
        lambda: _deduplicate_by_key(
            read(CAST_EDGES).union(read(CREW_EDGES)), EDGE_KEY, "rel_type"
        ),
    )
    known_persons = persons.select("id").union(store.persons.unmerged("id"))
    known_movies = movies.select("id").union(store.movies.unmerged("id"))
    edges = materialize(
        CastGraph.for_lookups(credits).within(known_persons, known_movies).edges
    )
    is_cast = F.col("rel_type") == ACTED_IN
    label = store.label_for(
        f"silver-{compute_content_digest(movies, persons, credits)}"
    )
    store.add_batch(
        label,
        movies,
        persons,
        _select_roles(edges.where(is_cast)),
        crew=edges.where(~is_cast),
    )
    store.compact()

    total, loaded = (
        Counter(dict(df.groupBy("rel_type").count().collect()))
        for df in (credits, edges)
    )
    counts = {rel: EdgeCounts(loaded[rel], total[rel] - loaded[rel]) for rel in total}
    logger.info("Loaded the silver edges into the graph: %s", counts)
    return counts


def _stage_month(files: DataFrame, staging_dir: str) -> SilverLayer:
    """Stage the listed movies and their cast edges as plain Parquet directories."""
    layer = SilverLayer(files.sparkSession, staging_dir)
    movies = silver.movie_nodes(landed.page_records(files)).dropna(subset=NODE_KEY)
    movies.write.parquet(f"{staging_dir}/{MOVIE_NODES}")
    credits = landed.get_latest_credits(landed.filter_credits_files(files))
    edges = silver.cast_edges(credits.join(layer.read(MOVIE_NODES), "id", "left_semi"))
    edges.dropna(subset=EDGE_KEY).write.parquet(f"{staging_dir}/{CAST_EDGES}")
    return layer


def _resolve_actor_names(
    edges: DataFrame, documents: DataFrame, stored: DataFrame
) -> DataFrame:
    """Return each actor's minimum document name, or their stored name if they have no document."""
    ids = edges.select(F.col("person_id").alias("id")).distinct()
    names = documents.groupBy("id").agg(F.min("name").alias("name"))
    unmatched = ids.join(names, "id", "left_anti")
    return ids.join(names, "id").union(
        unmatched.join(stored.select("id", "name"), "id", "left")
    )


def _summarize_changes_by_movie(
    snapshot: Graph, movies: DataFrame, edges: DataFrame
) -> DataFrame:
    change_type = F.col("change_type")
    by_movie = upsert(snapshot.acted_in, edges, EDGE_KEY).groupBy(
        F.col("movie_id").alias("id")
    )
    counts = by_movie.agg(
        F.count_if(change_type == "inserted").alias("roles_added"),
        F.count_if(change_type == "updated").alias("roles_changed"),
        F.count("*").alias("cast_size"),
    )
    return (
        movies.select("id", "title")
        .join(snapshot.movies.select("id", F.lit(False).alias("is_new")), "id", "left")
        .join(counts, "id", "left")
        .fillna(0)
        .fillna(True)
        .withColumnRenamed("id", "movie_id")
    )


def load_landed_month(
    landing_dir: str,
    person_docs_path: str,
    store: GraphStore,
    month: str,
    staging_dir: str | None = None,
) -> DataFrame:
    """Load one month's listed movies and their casts without scanning other months.

    ``person_docs_path`` points to a Parquet table, and ``staging_dir`` is a new directory for the
    month's silver tables. Returns one row per listed movie with its ``title``, ``is_new``,
    ``roles_added``, ``roles_changed`` and post-load ``cast_size``. A rerun picks up any files that
    have landed since the previous run.
    """
    spark, snapshot = store.spark, store.read()
    files = read_landed_month(spark, landing_dir, month)
    read = _stage_month(files, staging_dir or new_scratch_path(spark, "month")).read
    movies = _deduplicate_by_key(read(MOVIE_NODES), NODE_KEY)
    edges = _select_roles(_deduplicate_by_key(read(CAST_EDGES), EDGE_KEY))
    documents = read_parquet(spark, person_docs_path, schemas.PERSON_DOCUMENTS)
    persons = materialize(_resolve_actor_names(edges, documents, snapshot.persons))
    label = store.label_for(f"landed-{compute_content_digest(movies, persons, edges)}")
    store.add_batch(label, movies.select(snapshot.movies.columns), persons, edges)
    store.compact()
    return _summarize_changes_by_movie(snapshot, movies, edges)
