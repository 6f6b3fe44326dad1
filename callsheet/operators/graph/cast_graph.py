"""An edge table with hot key statistics, for skew-aware joins and traversals."""

from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from callsheet.concurrency import run_concurrently
from callsheet.operators.skew import HotKeys
from callsheet.sources.scratch import materialize

# Session config key and default for the maximum number of edges to broadcast.
MAX_BROADCAST_EDGES = ("spark.callsheet.maxBroadcastEdges", "1000000")
# Traversing a node with more than this fraction of the edges would overload a single task.
_SKEW_SHARE_THRESHOLD = 0.02


@dataclass(frozen=True)
class CastGraph:
    """Edges with one row per ``person_id`` and ``movie_id``. Extra columns are passed through.

    The edge count and the hot person and movie keys are computed once, in :meth:`of`. Derived
    graphs reuse these statistics.
    """

    edges: DataFrame
    hot_persons: HotKeys
    hot_movies: HotKeys
    can_broadcast: bool = False

    @classmethod
    def of(cls, edges: DataFrame) -> "CastGraph":
        """Build a graph and compute its size and skew statistics. ``edges`` should be cheap to read."""
        spark = edges.sparkSession
        hot_persons, hot_movies, edge_count = run_concurrently(
            spark,
            lambda: HotKeys.measure(edges, "person_id"),
            lambda: HotKeys.measure(edges, "movie_id"),
            edges.count,
        )
        is_small = edge_count <= int(spark.conf.get(*MAX_BROADCAST_EDGES))
        is_balanced = (
            max(hot_persons.most_rows, hot_movies.most_rows)
            <= _SKEW_SHARE_THRESHOLD * edge_count
        )
        return cls(
            edges, hot_persons, hot_movies, can_broadcast=is_small and is_balanced
        )

    @classmethod
    def for_lookups(cls, edges: DataFrame) -> "CastGraph":
        """Build a graph for work that is linear in the edges. Small tables skip skew detection."""
        return cls(
            edges,
            *(HotKeys.for_lookups(edges, key) for key in ("person_id", "movie_id"))
        )

    @classmethod
    def weighted(cls, links: DataFrame) -> "CastGraph":
        """Build a graph for lookups, summing the ``weight`` of the links per person and movie."""
        edges = links.groupBy("person_id", "movie_id").agg(
            F.sum("weight").alias("weight")
        )
        return cls.for_lookups(materialize(edges))

    def with_edges(self, edges: DataFrame) -> "CastGraph":
        """Return a copy with a subset of the edges, or the same edges with different columns."""
        return replace(self, edges=edges)

    def where(self, condition: Column) -> "CastGraph":
        """Filter the edges by a condition."""
        return self.with_edges(self.edges.where(condition))

    def bare(self) -> "CastGraph":
        """Drop all edge columns except ``person_id`` and ``movie_id``."""
        return self.with_edges(self.edges.select("person_id", "movie_id"))

    def split_casts(self) -> tuple["CastGraph", "CastGraph"]:
        """Split the graph into the edges of hot movies and all other edges."""
        hot_edges, regular_edges = self.hot_movies.split(self.edges, "movie_id")
        return self.with_edges(hot_edges), self.with_edges(regular_edges)

    def with_huge_casts(self) -> "CastGraph":
        """Add a ``casts`` column with the sorted ids of the person's hot movies, usually empty."""
        empty_array = F.array().cast("array<bigint>")
        if not self.hot_movies:
            return self.with_edges(self.edges.withColumn("casts", empty_array))
        by_person = self.split_casts()[0].edges.groupBy("person_id")
        casts = by_person.agg(F.sort_array(F.collect_list("movie_id")).alias("casts"))
        edges = self.with_persons(casts, "left").edges
        return self.with_edges(
            edges.withColumn("casts", F.coalesce("casts", empty_array))
        ).materialized()

    def materialized(self) -> "CastGraph":
        """Materialize the edges so that repeated reads are cheap."""
        return self.with_edges(materialize(self.edges))

    def with_persons(self, attributes: DataFrame, how: str = "inner") -> "CastGraph":
        """Join the edges to person attributes on ``person_id``."""
        return self.with_edges(
            self.hot_persons.join(
                self.edges, attributes, "person_id", ["movie_id"], how
            )
        )

    def with_movies(self, attributes: DataFrame, how: str = "inner") -> "CastGraph":
        """Join the edges to movie attributes on ``movie_id``."""
        return self.with_edges(
            self.hot_movies.join(self.edges, attributes, "movie_id", ["person_id"], how)
        )

    def within(
        self, persons: DataFrame, movies: DataFrame | None = None
    ) -> "CastGraph":
        """Keep the edges whose endpoints match an ``id`` in the given node tables."""
        graph = self.with_persons(
            persons.select(F.col("id").alias("person_id")), "left_semi"
        )
        if movies is None:
            return graph
        return graph.with_movies(
            movies.select(F.col("id").alias("movie_id")), "left_semi"
        )

    def roles_of(self, targets: DataFrame) -> DataFrame:
        """Join each row of ``targets`` to the edges of its ``target_id``."""
        edges = self.with_persons(
            targets.withColumnRenamed("target_id", "person_id")
        ).edges
        return edges.withColumnRenamed("person_id", "target_id")

    def movies_of(self, df: DataFrame, per: str | None = None) -> DataFrame:
        """Traverse one hop, joining each row to the movies of its ``person_id``."""
        return self._hop(df, self.edges, self.hot_persons, "person_id", "movie_id", per)

    def cast_of(
        self, df: DataFrame, person_col: str = "person_id", per: str | None = None
    ) -> DataFrame:
        """Traverse one hop, joining each row to the cast of its ``movie_id`` as ``person_col``."""
        edges = self.edges.withColumnRenamed("person_id", person_col)
        return self._hop(df, edges, self.hot_movies, "movie_id", person_col, per)

    def _hop(
        self,
        df: DataFrame,
        edges: DataFrame,
        hot_keys: HotKeys,
        src_col: str,
        dst_col: str,
        per: str | None,
    ) -> DataFrame:
        """Join ``df`` to the edges. ``per`` optionally names the column identifying each traversal.

        If ``per`` is set and the graph is small and unskewed, the edges are broadcast, so each
        traversal stays in one partition across hops. Otherwise this is a shuffle join with the hot
        keys salted.
        """
        if per and self.can_broadcast:
            return df.repartition(hot_keys.tasks, per).join(F.broadcast(edges), src_col)
        return hot_keys.join(edges, df, src_col, [dst_col], fans_out=True)

    def meetings_of(self, targets: DataFrame) -> DataFrame:
        """Expand each target to one row per shared ``movie_id`` and co-star ``person_id``."""
        paths = self.cast_of(self.roles_of(targets), per="target_id")
        return paths.where(F.col("person_id") != F.col("target_id"))

    def movie_counts(self) -> DataFrame:
        """Count the movies of each person, as ``(person_id, movie_count)``."""
        return self.edges.groupBy("person_id").agg(F.count("*").alias("movie_count"))

    def cast_sizes(self) -> DataFrame:
        """Count the cast members of each movie, as ``(movie_id, cast_size)``."""
        return self.edges.groupBy("movie_id").agg(F.count("*").alias("cast_size"))

    def ensembles(self) -> "CastGraph":
        """Keep the edges of movies with at least two cast members."""
        movie_ids = self.cast_sizes().where(F.col("cast_size") > 1).select("movie_id")
        return self.with_movies(movie_ids, "left_semi")
