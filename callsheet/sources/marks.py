"""Track the ingest watermark: the release date from which the next listing load starts."""

from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from callsheet.functions.dates import calendar_day
from callsheet.sources import schemas
from callsheet.sources.parquet import read_parquet_if_exists

# Watermark used by the first run.
INITIAL_WATERMARK = date(2000, 1, 1)


def get_latest_watermark(watermarks: DataFrame) -> date:
    """Return the latest valid ``last_updated`` date, or ``INITIAL_WATERMARK`` if there is none."""
    return (
        watermarks.agg(F.max(calendar_day(F.col("last_updated")))).first()[0]
        or INITIAL_WATERMARK
    )


@dataclass(frozen=True)
class IngestRun:
    """Summary of a completed listing load. Record counts include duplicates."""

    ingest_month: str
    run_date: date
    mark_used: date
    records_seen: int
    records_landed: int
    movies_landed: int


_RUN_COLUMNS = {
    "ingest_month": "string",
    "run_date": "date",
    "mark_used": "date",
    "records_seen": "bigint",
    "records_landed": "bigint",
    "movies_landed": "bigint",
}


@dataclass(frozen=True)
class MarkStore:
    """An append-only table with one row per completed run, holding its watermark and counts.

    ``earlier_marks`` holds legacy ``last_updated`` values that predate this store.
    """

    spark: SparkSession
    path: str
    earlier_marks: DataFrame | None = None

    def mark(self) -> date:
        """Return the watermark that the next run starts from."""
        watermarks = read_parquet_if_exists(self.spark, self.path, schemas.WATERMARKS)
        if self.earlier_marks is not None:
            watermarks = watermarks.unionByName(self.earlier_marks)
        return get_latest_watermark(watermarks)

    def last_committed(self) -> str | None:
        """Return the highest watermark committed to this store, as a string."""
        return self.runs().agg(F.max("last_updated")).first()[0]

    def runs(self) -> DataFrame:
        """Return the completed runs, each with its committed watermark in ``last_updated``."""
        columns_ddl = ", ".join(
            f"{name} {dtype}" for name, dtype in _RUN_COLUMNS.items()
        )
        return read_parquet_if_exists(
            self.spark, self.path, f"{schemas.WATERMARKS}, {columns_ddl}"
        )

    def commit(self, run: IngestRun) -> None:
        """Record the run, committing its run date as the new watermark."""
        run_df = self.spark.range(1, numPartitions=1).select(
            F.lit(run.run_date.isoformat()).alias("last_updated"),
            *(
                F.lit(getattr(run, c)).cast(dtype).alias(c)
                for c, dtype in _RUN_COLUMNS.items()
            ),
        )
        run_df.write.mode("append").parquet(self.path)
