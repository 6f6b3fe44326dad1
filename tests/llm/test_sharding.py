"""Tests for shard assignment, using a recursive split of the hash space as the reference."""

from collections import Counter, defaultdict

from pyspark.sql import functions as F

from callsheet.llm.queries import shard_placement
from callsheet.llm.sharding import assign_shards, text_bytes, write_shards
from tests.llm.support import (
    DOCUMENTS_SCHEMA,
    documents,
    edge_case_rows,
    generate_text,
    read_texts,
)
from tests.support import to_multiset, make_df, physical_plan


def reference_shards(entries, max_bytes, prefix=""):
    """Return (doc_id, shard) pairs for ``entries`` of (hash bits, size in bytes, doc_id)."""
    if (
        sum(size for _, size, _ in entries) <= max_bytes
        or len({bits for bits, _, _ in entries}) == 1
    ):
        return [(doc_id, int("1" + prefix, 2)) for _, _, doc_id in entries]
    halves = {
        bit: [entry for entry in entries if entry[0][len(prefix)] == bit]
        for bit in "01"
    }
    return [
        row
        for bit in "01"
        for row in reference_shards(halves[bit], max_bytes, prefix + bit)
    ]


def sizes_by_shard(sharded_df):
    sizes = defaultdict(list)
    for shard, overflow, size in sharded_df.select(
        "shard", "overflow", text_bytes()
    ).collect():
        sizes[shard, overflow].append(size)
    return sizes


def test_only_oversized_buckets_split(spark, each_plan):
    docs_df = documents(
        spark, [(n, generate_text(n, n % 90)) for n in range(1500)] + edge_case_rows()
    )
    hashed_rows = docs_df.select(
        F.xxhash64("doc_id", "text"), text_bytes(), "doc_id"
    ).collect()
    entries = [
        (f"{digest % 2**64:064b}", size, doc_id) for digest, size, doc_id in hashed_rows
    ]
    sharded_df = assign_shards(docs_df, 700)
    assert to_multiset(sharded_df.select("doc_id", "shard")) == to_multiset(
        reference_shards(entries, 700)
    )
    assert all(
        sum(sizes) <= 700 or len(sizes) == 1
        for sizes in sizes_by_shard(sharded_df).values()
    )
    assert not any(
        operator in physical_plan(sharded_df)
        for operator in ("Python", "Arrow", "Pandas")
    )


def test_duplicate_rows_fill_overflow_shards(spark):
    sizes = sizes_by_shard(
        assign_shards(documents(spark, [(1, "é" * 15)] * 100, 7), 100)
    )
    expected = Counter((1, index // 3) for index in range(100))
    assert {shard: len(rows) for shard, rows in sizes.items()} == expected


def test_overflow_numbers_are_independent_of_row_order_within_partition(spark):
    rows = [(1, "x" * 40, f"site {n}") for n in range(30)]
    forward_result, reversed_result = (
        to_multiset(
            assign_shards(make_df(spark, input_rows, DOCUMENTS_SCHEMA).coalesce(1), 100)
        )
        for input_rows in (rows, rows[::-1])
    )
    assert forward_result == reversed_result


def test_adding_document_reassigns_only_its_own_shard(spark):
    rows = [(n, generate_text(n, 30)) for n in range(200)]
    before, after = (
        dict(
            assign_shards(documents(spark, input_rows), 2000)
            .select("doc_id", "shard")
            .collect()
        )
        for input_rows in (rows, [*rows, (200, "x" * 1900)])
    )
    assert (
        len({shard for doc_id, shard in before.items() if after[doc_id] != shard}) == 1
    )


def test_writes_one_file_per_shard_and_preserves_all_rows(spark, tmp_path):
    docs_df = documents(
        spark, [(n, generate_text(n, 50)) for n in range(100)] + edge_case_rows()
    )
    written_df = write_shards(
        docs_df.withColumn("shard", F.lit("old")), f"{tmp_path}/out", 10_000
    )
    assert to_multiset(written_df.drop("shard", "overflow")) == to_multiset(docs_df)
    assert (
        len(list(tmp_path.glob("out/*/*/*.parquet")))
        == len(sizes_by_shard(written_df))
        > 4
    )


def test_shard_placement_assigns_every_document(spark, small_dir):
    expected = [
        (doc_id, 1, 0, "", len(text.encode())) for doc_id, text in read_texts(small_dir)
    ]
    assert to_multiset(shard_placement(spark, small_dir)) == to_multiset(expected)
