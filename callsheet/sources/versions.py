"""Versioned storage with atomic commits on a plain file system.

Spark's overwrite mode deletes the old files before it writes the new ones, so a failed job
destroys the table. Instead, each write goes to a new numbered directory that becomes visible only
once its commit marker exists. Readers see either the old or the new version, and nothing is ever
deleted. Assumes a single writer per path.
"""

import re
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from fnmatch import fnmatchcase
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from callsheet.sources import filesystem
from callsheet.sources.parquet import (
    create_empty_table,
    read_external_parquet,
    read_parquet,
)

FULL = "full"
CHANGES = "changes"
MAX_PENDING_CHANGES = 16

_COMMIT_MARKER = "_PUBLISHED"
_VERSION_FOLDER_PATTERN = re.compile(rf"(\d+)\.({FULL}|{CHANGES})(?:\.([\w-]+))?")


@dataclass(frozen=True)
class Version:
    """A single write, either a full snapshot or a change set, with an optional batch label."""

    number: int
    kind: str
    label: str | None
    path: str


@dataclass(frozen=True)
class VersionedFolder:
    """A directory of versions named ``<number>.<kind>[.<label>]``, in any file format."""

    spark: SparkSession
    path: str

    def publish(
        self,
        write_fn: Callable[[str], object],
        kind: str = FULL,
        label: str | None = None,
    ) -> str:
        """Write a new version with ``write_fn``, commit it and return its path."""
        next_number = (
            max((version.number for version in self._attempts()), default=0) + 1
        )
        dir_name = f"{next_number:08d}.{kind}" + ("" if label is None else f".{label}")
        if not _VERSION_FOLDER_PATTERN.fullmatch(dir_name):
            raise ValueError(
                f"A label may hold only letters, digits, '_' and '-': {label!r}"
            )
        version_path = f"{self.path}/{dir_name}"
        write_fn(version_path)
        filesystem.create_marker(self.spark, f"{version_path}/{_COMMIT_MARKER}")
        return version_path

    def has(self, label: str) -> bool:
        """Return whether any committed version matches ``label``, which may be a glob pattern."""
        matches = (
            v for v in self._attempts() if v.label and fnmatchcase(v.label, label)
        )
        return any(map(self._is_published, matches))

    def last_labelled(self) -> Version | None:
        """Return the latest committed version that has a label, if any."""
        return next(
            (v for v in self._attempts() if v.label and self._is_published(v)), None
        )

    def current(self) -> Iterator[Version]:
        """Yield committed versions, newest first, up to and including the latest full snapshot."""
        for version in filter(self._is_published, self._attempts()):
            yield version
            if version.kind == FULL:
                return

    def latest(self) -> str:
        """Return the path of the latest committed version."""
        for version in self.current():
            return version.path
        raise FileNotFoundError(f"Nothing has been published at {self.path}")

    def _attempts(self) -> list[Version]:
        matches = map(
            _VERSION_FOLDER_PATTERN.fullmatch,
            filesystem.list_child_names(self.spark, self.path),
        )
        versions = [
            Version(int(m[1]), m[2], m[3], f"{self.path}/{m[0]}") for m in matches if m
        ]
        return sorted(versions, key=lambda version: -version.number)

    def _is_published(self, version: Version) -> bool:
        return filesystem.exists(self.spark, f"{version.path}/{_COMMIT_MARKER}")


def replace_table(df: DataFrame, path: str) -> DataFrame:
    """Atomically replace the Parquet table at ``path`` and return its new contents."""
    version_path = VersionedFolder(df.sparkSession, path).publish(df.write.parquet)
    return read_parquet(df.sparkSession, version_path, df.schema)


def read_table(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read a table written by :func:`replace_table`, or any unversioned Parquet directory."""
    child_names = filesystem.list_child_names(spark, path)
    if child_names and not any(map(_VERSION_FOLDER_PATTERN.fullmatch, child_names)):
        return read_external_parquet(spark, path, schema)
    return read_parquet(spark, VersionedFolder(spark, path).latest(), schema)


class MergeOnReadTable:
    """A Parquet table that merges small change sets on read to avoid a rewrite on every batch.

    ``merge(base, changes)`` applies the changes, whose ``version`` column gives their commit order.
    ``seed`` provides the table's contents until its first full snapshot is written.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        merge: Callable[[DataFrame, DataFrame], DataFrame],
        seed: DataFrame | None = None,
    ):
        self._spark = spark
        self.versions = VersionedFolder(spark, path)
        self._schema = schema
        self._merge = merge
        self._seed = seed

    def read(self) -> DataFrame:
        """Return a snapshot of the current rows. Later writes do not affect the result."""
        base, changes = self._parts()
        if not changes:
            return base
        return self._merge(base, reduce(DataFrame.unionByName, changes)).select(
            base.columns
        )

    def unmerged(self, *columns: str) -> DataFrame:
        """Select columns from all rows, including superseded ones, avoiding the merge shuffle."""
        base, changes = self._parts()
        return reduce(DataFrame.union, (df.select(*columns) for df in (base, *changes)))

    def replace(self, df: DataFrame) -> None:
        """Write ``df`` as a new full snapshot. It may be derived from this table."""
        self.versions.publish(df.write.parquet)

    def add_changes(self, df: DataFrame, label: str) -> None:
        """Commit a change set with one row per key. No-op if ``label`` is already committed."""
        if self.versions.has(label):
            return
        current_versions = list(self.versions.current())
        if len(current_versions) > MAX_PENDING_CHANGES:
            self.compact()
        is_initial_load = self._seed is None and not current_versions
        self.versions.publish(
            df.write.parquet, FULL if is_initial_load else CHANGES, label
        )

    def compact(self) -> None:
        """Compact pending changes into a full snapshot so that readers can skip the merge."""
        if any(version.kind == CHANGES for version in self.versions.current()):
            self.replace(self.read())

    def _parts(self) -> tuple[DataFrame, list[DataFrame]]:
        changes = []
        for version in self.versions.current():
            df = read_parquet(self._spark, version.path, self._schema)
            if version.kind == FULL:
                return df, changes
            changes.append(df.withColumn("version", F.lit(version.number)))
        if self._seed is None:
            return create_empty_table(self._spark, self._schema), changes
        return self._seed.to(StructType.fromDDL(self._schema)), changes
