"""Read, stream and append to unversioned Parquet tables."""

import secrets

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from callsheet.sources import filesystem

# Prevents a large backlog from being processed as one oversized micro-batch.
MAX_BYTES_PER_MICRO_BATCH = 256 * 2**30


def read_parquet(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """Read Parquet with an explicit schema. Fails if the path does not exist."""
    return spark.read.schema(schema).parquet(path)


def read_external_parquet(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read externally written Parquet, whose numeric types may differ, and cast it to ``schema``.

    Missing columns are filled with nulls.
    """
    return spark.read.parquet(path).to(StructType.fromDDL(schema))


def stream_parquet(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Stream new files under a path. Files overwritten in place are not reprocessed."""
    reader = spark.readStream.schema(schema)
    return reader.option("maxBytesPerTrigger", MAX_BYTES_PER_MICRO_BATCH).parquet(path)


def create_empty_table(spark: SparkSession, schema: str) -> DataFrame:
    """Create a DataFrame that the optimizer knows is empty, so it can eliminate joins with it."""
    return spark.range(0).select().to(StructType.fromDDL(schema)).where(F.lit(False))


def read_parquet_if_exists(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read a Parquet table, or return an empty DataFrame if the path does not exist."""
    if filesystem.exists(spark, path):
        return read_parquet(spark, path, schema)
    return create_empty_table(spark, schema)


def append(df: DataFrame, path: str, *partition_columns: str) -> int:
    """Append rows to a table and return the row count observed during the write."""
    observation = Observation()
    observed_df = df.observe(observation, F.count("*").alias("rows"))
    # A killed application leaves the output of completed tasks behind. Use a random attempt ID so
    # that the next write does not commit that output along with its own.
    writer = observed_df.write.option(
        "mapreduce.job.application.attempt.id", secrets.randbits(31)
    )
    writer.mode("append").partitionBy(*partition_columns).parquet(path)
    return observation.get["rows"]
