"""Persist a trained vector index as Parquet so that later searches can skip training."""

from pyspark.sql import SparkSession

from callsheet.concurrency import run_concurrently
from callsheet.operators.vectors.index import CELLS, MAX_CELLS, MEMBERS, VectorIndex
from callsheet.sources.parquet import read_parquet
from callsheet.sources.versions import VersionedFolder


def save_index(index: VectorIndex, path: str) -> None:
    """Replace the index at ``path``, committing its cells and members atomically."""
    spark = index.members.sparkSession

    def write_index(version_path: str) -> None:
        run_concurrently(
            spark,
            lambda: index.cell_table().write.parquet(f"{version_path}/cells"),
            lambda: index.members.write.parquet(f"{version_path}/members"),
        )

    VersionedFolder(spark, path).publish(write_index)


def load_index(spark: SparkSession, path: str) -> VectorIndex:
    """Load the latest version of the index at ``path``."""
    version_path = VersionedFolder(spark, path).latest()
    cells = (
        read_parquet(spark, f"{version_path}/cells", CELLS)
        .limit(MAX_CELLS + 1)
        .toArrow()
    )
    if cells.num_rows > MAX_CELLS:
        raise ValueError(f"The index at {path} has more than {MAX_CELLS} cells")
    return VectorIndex(
        read_parquet(spark, f"{version_path}/members", MEMBERS),
        cells.sort_by("cell_id"),
    )
