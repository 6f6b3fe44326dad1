"""Catalog of input tables, stored under one directory as ``<name>.parquet`` files or folders."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from callsheet.model import Graph, LoaderBatch
from callsheet.sizing import repartition_if_small
from callsheet.sources import schemas
from callsheet.sources.parquet import read_parquet, stream_parquet

TABLE_SCHEMAS = {
    "hwm_state": schemas.WATERMARKS,
    "listing_responses": schemas.LISTING_RESPONSES,
    "credit_responses": schemas.CREDIT_RESPONSES,
    "bronze_files": schemas.LANDED_FILES,
    "movie_docs": schemas.MOVIE_DOCUMENTS,
    "person_docs": schemas.PERSON_DOCUMENTS,
    "movies_flattened": schemas.BATCH_MOVIES,
    "acted_in_edges": schemas.BATCH_EDGES,
    "graph_movies": schemas.GRAPH_MOVIES,
    "graph_persons": schemas.GRAPH_PERSONS,
    "graph_acted_in": schemas.GRAPH_EDGES,
    "actor_requests": schemas.REQUESTS,
}


@dataclass(frozen=True)
class Catalog:
    """Reads the tables in a directory using their declared schemas."""

    spark: SparkSession
    folder: str

    def path(self, name: str) -> str:
        """Return the path of a table."""
        return f"{self.folder}/{name}.parquet"

    def read(self, name: str) -> DataFrame:
        """Read a table as a batch DataFrame."""
        df = read_parquet(self.spark, self.path(name), TABLE_SCHEMAS[name])
        # Parsing a JSON body is far slower than reading it, so parallelize across all cores.
        return repartition_if_small(df) if "body" in df.columns else df

    def stream(self, name: str) -> DataFrame:
        """Read a table as a streaming DataFrame."""
        # The file stream source rejects a single-file path but accepts a glob that matches it.
        return stream_parquet(
            self.spark, f"{self.folder}/{{{name}}}.parquet", TABLE_SCHEMAS[name]
        )

    def graph(self) -> Graph:
        """Read the stored graph."""
        return Graph(
            self.read("graph_movies"),
            self.read("graph_persons"),
            self.read("graph_acted_in"),
        )

    def loader_batch(self) -> LoaderBatch:
        """Read the pending batch of movies and edges for the graph loader."""
        return LoaderBatch(self.read("movies_flattened"), self.read("acted_in_edges"))
