"""Read and write nested JSON documents. Each file holds one object or an array of objects."""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

# By default, JSON output truncates timestamps to milliseconds.
_JSON_TIMESTAMP_OPTIONS = {"timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"}


def read_documents(
    spark: SparkSession, path: str, schema: StructType | str
) -> DataFrame:
    """Read one row per document from a directory or glob. A malformed file fails the job."""
    return spark.read.json(path, schema=schema, multiLine=True, mode="FAILFAST")


def write_documents(documents: DataFrame, path: str) -> None:
    """Write rows as JSON arrays with one document per line.

    These files are not splittable, so each holds a single Arrow batch of documents, which bounds
    the file size without a shuffle.
    """

    def to_json_arrays(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lines = ",\n".join(batch["document"].to_pylist())
            yield pa.record_batch({"file": [f"[\n{lines}\n]"]})

    json_df = documents.select(
        F.to_json(F.struct("*"), _JSON_TIMESTAMP_OPTIONS).alias("document")
    )
    json_df.mapInArrow(to_json_arrays, "file string").write.option(
        "maxRecordsPerFile", 1
    ).text(path)
