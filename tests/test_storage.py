"""Tests for versioned tables, scratch storage and file readers and writers."""

from functools import partial
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from callsheet.concurrency import run_concurrently
from callsheet.operators.landed import page_records
from callsheet.session import session_settings
from callsheet.sources import schemas, versions
from callsheet.sources.documents import read_documents, write_documents
from callsheet.sources.landing import read_landed_files
from callsheet.sources.parquet import append
from callsheet.sources.scratch import (
    keeping_last_table,
    materialize,
    release_materialized,
    new_scratch_path,
    scratch_scope,
)
from callsheet.sources.versions import VersionedFolder, read_table, replace_table
from tests.support import to_multiset, recorded_writes

KEY_VALUE_SCHEMA = "id int, value string"


def test_replace_table_accepts_dataframe_read_from_same_table(spark, tmp_path):
    original_df = replace_table(spark.range(3), str(tmp_path))
    replace_table(original_df.select((F.col("id") + 10).alias("id")), str(tmp_path))
    assert to_multiset(read_table(spark, str(tmp_path), "id bigint")) == to_multiset(
        [(10,), (11,), (12,)]
    )
    assert original_df.count() == 3


def test_failed_write_leaves_table_unchanged(spark, tmp_path):
    replace_table(spark.range(3), str(tmp_path))
    failing_col = (
        F.when(F.col("id") == 99, F.raise_error("lost"))
        .otherwise(F.col("id"))
        .alias("id")
    )
    with pytest.raises(Exception, match="lost"):
        replace_table(spark.range(100).select(failing_col), str(tmp_path))
    assert read_table(spark, str(tmp_path), "id bigint").count() == 3
    assert replace_table(spark.range(5), str(tmp_path)).count() == 5


def test_reading_missing_table_raises(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        read_table(spark, str(tmp_path / "absent"), KEY_VALUE_SCHEMA)


def test_publish_rejects_path_traversal_in_label(spark, tmp_path):
    with pytest.raises(ValueError):
        VersionedFolder(spark, str(tmp_path)).publish(print, label="../elsewhere")


def test_append_does_not_commit_stale_temporary_files(spark, tmp_path):
    spark.range(5).write.parquet(
        str(tmp_path / "_temporary/0/task_202501010000_0001_m_000000")
    )
    assert append(spark.range(2), str(tmp_path)) == 2
    assert spark.read.parquet(str(tmp_path)).count() == 2


def test_scratch_tables_are_written_to_checkpoint_dir(spark):
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    assert (
        checkpoint_dir.removeprefix("file:")
        in materialize(spark.range(1)).inputFiles()[0]
    )


def test_cleanup_deletes_only_scratch_tables(spark, tmp_path):
    spark.range(3).write.parquet(str(tmp_path / "theirs"))
    external_df = spark.read.parquet(str(tmp_path / "theirs"))
    retained_df = materialize(spark.range(2))
    with scratch_scope():
        (scratch_df,) = run_concurrently(spark, lambda: materialize(external_df))
        scratch_file = Path(scratch_df.inputFiles()[0].removeprefix("file:"))
        release_materialized(external_df, retained_df.select("id"))
        assert scratch_file.exists()
    assert not scratch_file.exists() and (external_df.count(), retained_df.count()) == (
        3,
        2,
    )


def test_nested_scope_retains_only_last_table_until_outer_scope_exits(spark):
    with recorded_writes() as writes, scratch_scope():
        with keeping_last_table():
            result_df = materialize(materialize(spark.range(3)).where("id > 0"))
        assert [write.path.exists() for write in writes] == [False, True]
        assert result_df.count() == 2
    assert not any(write.path.exists() for write in writes)


def test_scratch_path_requires_checkpoint_dir_on_cluster():
    spark_context = SimpleNamespace(
        master="yarn", applicationId="app", getCheckpointDir=lambda: None
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        new_scratch_path(SimpleNamespace(conf={}, sparkContext=spark_context), "table")


def test_read_documents_accepts_json_object_or_array(spark, tmp_path):
    (tmp_path / "one.json").write_text('{\n  "id": 1,\n  "unknown": true\n}')
    (tmp_path / "two.json").write_text('[{"id": 2},\n {"id": 3, "title": ""}]')
    documents_df = read_documents(spark, f"{tmp_path}/*.json", schemas.MOVIE_DOCUMENTS)
    expected = [(1, None, None), (2, None, None), (3, "", None)]
    assert to_multiset(documents_df.select("id", "title", "credits")) == to_multiset(
        expected
    )


def test_read_documents_raises_on_truncated_json(spark, tmp_path):
    # Deliberately corrupted for the test.
    (tmp_path / "cut.json").write_text('[{"id": 2}, {"id"')
    with pytest.raises(Exception, match="MALFORMED_RECORD|FAILED_READ_FILE"):
        read_documents(spark, str(tmp_path), schemas.MOVIE_DOCUMENTS).collect()


def test_write_documents_limits_records_per_file(spark, tmp_path):
    output_dir = str(tmp_path / "documents")
    with session_settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "4"}):
        write_documents(spark.range(10, numPartitions=1), output_dir)
    assert len(list(Path(output_dir).glob("part-*"))) == 3
    assert to_multiset(read_documents(spark, output_dir, "id bigint")) == to_multiset(
        spark.range(10)
    )


def test_read_landed_files_derives_month_from_directory(spark, tmp_path):
    (tmp_path / "2025-06").mkdir()
    (tmp_path / "2025-06" / "movies_page_1.json").write_text(
        '[\n{"id": 1},\n{"id": 2}\n]'
    )
    (tmp_path / "2025-06" / "credits_1.json").write_text('{"id": 1}')
    records_df = page_records(read_landed_files(spark, str(tmp_path)), ["id"])
    assert to_multiset(records_df) == to_multiset(
        [("2025-06", "movies_page_1.json", n, n + 1) for n in (0, 1)]
    )


def test_read_landed_files_lists_only_requested_month(spark, tmp_path):
    for name in (
        "2025-05/movies_page_1.json",
        "2025-06/movies_page_2.json",
        "2025-06/old_1.json",
    ):
        (tmp_path / name).parent.mkdir(exist_ok=True)
        (tmp_path / name).write_text("[]")
    (input_file,) = read_landed_files(spark, str(tmp_path), "2025-06").inputFiles()
    assert input_file.endswith("2025-06/movies_page_2.json")
    assert read_landed_files(spark, str(tmp_path), "2025-07").isEmpty()
