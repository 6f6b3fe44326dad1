"""Checkpoints that persist across Spark applications, so that long jobs can resume."""

import logging
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame

from callsheet.operators.rows import compute_content_digest
from callsheet.sources.scratch import scratch_scope
from callsheet.sources.versions import VersionedFolder

logger = logging.getLogger(__name__)


def _get_file_metadata(table: DataFrame) -> DataFrame:
    """Return each non-empty file's path, size and modification time, reading no data columns."""
    files_df = table.select(table.metadataColumn("_metadata").alias("file")).select(
        "file.*"
    )
    return files_df.select(
        "file_path", "file_size", "file_modification_time"
    ).distinct()


def load_or_build(
    path: str, inputs: Sequence[DataFrame], build_fn: Callable[[], DataFrame]
) -> DataFrame:
    """Return the result of ``build_fn``, stored as the latest Parquet version under ``path``.

    ``inputs`` are the tables it depends on and must be read directly from files. If the latest
    version was built from the same files, it is reused and ``build_fn`` is not called. Interrupted
    writes are ignored, and earlier versions are left unchanged.
    """
    spark = inputs[0].sparkSession
    versions = VersionedFolder(spark, path)
    input_digest = compute_content_digest(*map(_get_file_metadata, inputs))
    latest = versions.last_labelled()
    if latest and latest.label == input_digest:
        version_path, action = latest.path, "Reused"
    else:
        with scratch_scope():
            version_path, action = (
                versions.publish(build_fn().write.parquet, label=input_digest),
                "Wrote",
            )
    result_df = spark.read.parquet(version_path)
    logger.info("%s %d rows in %s", action, result_df.count(), version_path)
    return result_df
