"""Load the graph from streams of movies and edges that may arrive out of order.

The query is stateless. Rows are stored with their export timestamp, and the graph tables resolve
conflicts on read. A micro-batch shuffles only the stored rows that belong to its own movies.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from callsheet.model import LoaderBatch
from callsheet.operators.gold import EDGE_KEY
from callsheet.operators.graph.cast_graph import MAX_BROADCAST_EDGES
from callsheet.operators.skew import salted_join
from callsheet.operators.upsert import latest_exports, upsert, upsert_in_order
from callsheet.sources import schemas
from callsheet.sources.graph_store import GraphStore
from callsheet.sources.scratch import materialize, materialize_and_count, scratch_scope
from callsheet.sources.versions import FULL, MergeOnReadTable
from callsheet.streaming.runs import run_foreach_batch

_EDGE_COLUMNS = [*EDGE_KEY, "character_name", "exported_at"]


def _union_change_streams(streams: LoaderBatch) -> DataFrame:
    """Union movie, person and edge changes into one stream.

    Movie rows have a null ``person_id``, and person rows have a null ``movie_id``.
    """
    movies = streams.movies.where(F.col("id").isNotNull())
    movies = movies.withColumnsRenamed({"id": "movie_id", "title": "text"})
    person = F.struct(F.lit(None).alias("movie_id"), F.col("actor_name").alias("text"))
    edge = F.struct("movie_id", F.col("character_name").alias("text"))
    credits = streams.edges.dropna(subset=["actor_id", "movie_id"]).select(
        F.col("actor_id").alias("person_id"),
        "exported_at",
        F.inline(F.array(person, edge)),
    )
    return movies.unionByName(credits, allowMissingColumns=True)


def _merge_pending_edges(stored: DataFrame, changes: DataFrame) -> DataFrame:
    """Upsert pending edges and apply tombstones.

    A change with a null ``person_id`` is a tombstone: its movie's edges are now in the graph.
    """
    is_tombstone = F.isnull("person_id")
    edges = upsert_in_order(stored, changes.where(~is_tombstone), EDGE_KEY)
    return edges.join(
        changes.where(is_tombstone).select("movie_id"), "movie_id", "left_anti"
    )


def _open_pending_edges_table(store: GraphStore) -> MergeOnReadTable:
    schema = f"{schemas.GRAPH_EDGES}, exported_at timestamp_ntz"
    return MergeOnReadTable(
        store.spark, f"{store.root}/waiting_edges", schema, _merge_pending_edges
    )


def waiting_edges(store: GraphStore) -> DataFrame:
    """Return pending edges, which are staged outside the graph until their movie arrives."""
    return _open_pending_edges_table(store).read().drop("exported_at")


def _filter_by_movies(stored: DataFrame, movies: DataFrame) -> DataFrame:
    """Filter ``stored`` to the given movies, broadcasting a small ID set to avoid a shuffle."""
    movie_ids, movie_count = materialize_and_count(movies.select("movie_id").distinct())
    if movie_count <= int(stored.sparkSession.conf.get(*MAX_BROADCAST_EDGES)):
        return stored.join(F.broadcast(movie_ids), "movie_id", "left_semi")
    return salted_join(stored, movie_ids, "movie_id", stored.columns, "left_semi")


def _upsert_batch(changes: DataFrame, store: GraphStore, label: str) -> None:
    """Upsert nodes, edges of known movies, and pending edges whose movie is in this batch."""
    pending_table = _open_pending_edges_table(store)
    is_movie_row = F.isnull("person_id")
    movies = (
        changes.where(is_movie_row).withColumnRenamed("text", "title").drop("person_id")
    )
    persons = changes.where(F.isnull("movie_id")).select(
        "person_id", "text", "exported_at"
    )
    new_edges = changes.withColumnRenamed("text", "character_name").select(
        _EDGE_COLUMNS
    )
    new_edges = new_edges.dropna(subset=EDGE_KEY)

    movie_ids = movies.select("movie_id").union(store.movies.unmerged("id"))
    known_movie_ids = materialize(_filter_by_movies(movie_ids, new_edges).distinct())
    matched_edges, unmatched_edges = (
        salted_join(new_edges, known_movie_ids, "movie_id", ["person_id"], how)
        for how in ("semi", "anti")
    )
    resolved_edges = materialize(
        _filter_by_movies(
            pending_table.unmerged(*_EDGE_COLUMNS).where(~is_movie_row), movies
        )
    )
    store.add_batch(
        label,
        movies.withColumnRenamed("movie_id", "id"),
        persons.toDF("id", "name", "exported_at"),
        latest_exports(matched_edges.unionByName(resolved_edges), EDGE_KEY),
    )
    tombstones = resolved_edges.select("movie_id").distinct()
    pending_table.add_changes(
        unmatched_edges.unionByName(tombstones, allowMissingColumns=True), label
    )


def _load_resolved_pending_edges(store: GraphStore) -> None:
    """Load pending edges whose movie was added by a batch load, once per full movies snapshot."""
    pending_table = _open_pending_edges_table(store)
    snapshot_version = next(
        (v.number for v in store.movies.versions.current() if v.kind == FULL), 0
    )
    label = f"admitted-{snapshot_version}"
    if not pending_table.versions.last_labelled() or pending_table.versions.has(label):
        return
    known_movie_ids = store.movies.unmerged("id").toDF("movie_id")
    edges = materialize(
        salted_join(
            pending_table.read(),
            known_movie_ids,
            "movie_id",
            ["person_id"],
            "left_semi",
        )
    )
    store.acted_in.add_changes(edges.withColumn("last_batch", F.lit(label)), label)
    pending_table.add_changes(edges.select("movie_id").distinct(), label)


def load_graph(streams: LoaderBatch, store: GraphStore) -> list[dict]:
    """Merge movie and edge streams into the graph, staging each edge until its movie arrives.

    For each node or edge, the latest export is kept, with ties broken by the smallest values.
    Returns the progress report for each micro-batch.
    """

    def process_batch(batch_df: DataFrame, label: str) -> None:
        if not _open_pending_edges_table(store).versions.has(label):
            changes = materialize(
                latest_exports(batch_df, EDGE_KEY), read_with=store.spark
            )
            _upsert_batch(changes, store, label)

    with scratch_scope():
        _load_resolved_pending_edges(store)
    return run_foreach_batch(
        _union_change_streams(streams), process_batch, f"{store.root}/checkpoint"
    )


def read_edge_states(store: GraphStore) -> DataFrame:
    """Return all edges with a ``state`` of ``stored`` (pre-existing), ``loaded`` or ``waiting``."""
    state = F.when(F.col("last_batch").isNull(), "stored").otherwise("loaded")
    graph_edges = store.read().acted_in.withColumn("state", state).drop("last_batch")
    pending_edges = waiting_edges(store).withColumn("state", F.lit("waiting"))
    return upsert(graph_edges, pending_edges, EDGE_KEY).drop("change_type")
