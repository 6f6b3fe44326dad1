"""Silver jobs: full refreshes of the node and edge tables, and the export to the graph loader."""

from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from callsheet.concurrency import run_concurrently
from callsheet.model import LoaderBatch
from callsheet.operators import silver
from callsheet.sources import schemas
from callsheet.sources.documents import read_documents
from callsheet.sources.parquet import read_parquet
from callsheet.sources.scratch import cached, materialize
from callsheet.sources.versions import read_table, replace_table

MOVIE_NODES = "nodes_movies"
PERSON_NODES = "nodes_persons"
CAST_EDGES = "edges_acted_in"
CREW_EDGES = "edges_vip_crew"
LOADER_MOVIES_TABLE = "movies_flattened"
LOADER_EDGES_TABLE = "acted_in_edges"

_BUILDERS = {
    MOVIE_NODES: silver.movie_nodes,
    PERSON_NODES: silver.person_nodes,
    CAST_EDGES: silver.cast_edges,
    CREW_EDGES: silver.crew_edges,
}
_SCHEMAS = {
    MOVIE_NODES: schemas.MOVIE_NODES,
    PERSON_NODES: schemas.PERSON_NODES,
    CAST_EDGES: schemas.CREDIT_EDGES,
    CREW_EDGES: schemas.CREDIT_EDGES,
}


def _write_table(df: DataFrame, path: str, plain: bool) -> DataFrame:
    if not plain:
        return replace_table(df, path)
    df.write.parquet(path)
    return read_parquet(df.sparkSession, path, df.schema)


@dataclass(frozen=True)
class SilverLayer:
    """The silver tables under one folder. Each table is replaced atomically.

    With ``plain``, each table is instead written as unversioned Parquet at ``<folder>/<table>``,
    which any tool can read. That path cannot be overwritten safely, so it must not already exist.
    """

    spark: SparkSession
    folder: str
    plain: bool = False

    def read(self, table: str) -> DataFrame:
        """Read one of the four silver tables, whether versioned or plain Parquet."""
        return read_table(self.spark, f"{self.folder}/{table}", _SCHEMAS[table])

    def refresh(self, documents: DataFrame, *tables: str) -> None:
        """Rebuild the given tables from the same documents, parsing them only once."""

        def rebuild_table(table: str) -> None:
            _write_table(
                _BUILDERS[table](documents), f"{self.folder}/{table}", self.plain
            )

        if len(tables) == 1:
            rebuild_table(*tables)
            return
        with cached(documents):
            run_concurrently(
                self.spark, *(partial(rebuild_table, table) for table in tables)
            )

    def refresh_all(
        self, movie_documents: DataFrame, person_documents: DataFrame
    ) -> None:
        """Rebuild all four tables. Rerun to recover from an interrupted refresh."""
        run_concurrently(
            self.spark,
            lambda: self.refresh(movie_documents, MOVIE_NODES, CAST_EDGES, CREW_EDGES),
            lambda: self.refresh(person_documents, PERSON_NODES),
        )

    def export_loader_batch(self) -> LoaderBatch:
        """Replace the two tables that the graph loader reads, and return them."""
        tables = map(self.read, (MOVIE_NODES, PERSON_NODES, CAST_EDGES))
        return _write_loader_batch(
            silver.loader_batch(*tables), self.folder, self.plain
        )


def build_silver(
    spark: SparkSession,
    movie_documents_path: str,
    person_documents_path: str,
    silver_folder: str,
    plain: bool = False,
) -> SilverLayer:
    """Rebuild the silver layer from folders or globs of JSON documents."""
    layer = SilverLayer(spark, silver_folder, plain)
    layer.refresh_all(
        read_documents(spark, movie_documents_path, schemas.MOVIE_DOCUMENTS),
        read_documents(spark, person_documents_path, schemas.PERSON_DOCUMENTS),
    )
    return layer


def build_loader_batch_from_documents(
    movie_documents: DataFrame, person_documents: DataFrame, folder: str
) -> LoaderBatch:
    """Write the loader's two tables directly from documents, without persisting a silver layer."""
    batch = silver.loader_batch(
        silver.movie_nodes(movie_documents),
        silver.person_nodes(person_documents),
        materialize(silver.cast_edges(movie_documents)),
    )
    return _write_loader_batch(batch, folder)


def _write_loader_batch(
    batch: LoaderBatch, folder: str, plain: bool = False
) -> LoaderBatch:
    movies, edges = run_concurrently(
        batch.movies.sparkSession,
        lambda: _write_table(batch.movies, f"{folder}/{LOADER_MOVIES_TABLE}", plain),
        lambda: _write_table(batch.edges, f"{folder}/{LOADER_EDGES_TABLE}", plain),
    )
    return LoaderBatch(movies, edges)


def read_loader_batch(spark: SparkSession, folder: str) -> LoaderBatch:
    """Read the latest loader batch from a folder, whether versioned or plain Parquet."""
    return LoaderBatch(
        read_table(spark, f"{folder}/{LOADER_MOVIES_TABLE}", schemas.BATCH_MOVIES),
        read_table(spark, f"{folder}/{LOADER_EDGES_TABLE}", schemas.BATCH_EDGES),
    )
