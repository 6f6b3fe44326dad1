"""Tests for generic table operators: deduplication, ranking, salted joins and task sizing."""

from collections import Counter

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from callsheet.operators import skew
from callsheet.operators.rows import rank_within_key, deduplicate_by_min, top_k_per_key
from callsheet.operators.skew import HotKeys, salted_join
from callsheet.session import session_settings
from callsheet.sizing import estimate_fan_out_tasks
from tests.support import to_multiset, make_df, physical_plan

few_examples = settings(max_examples=8, deadline=None, derandomize=True, database=None)
texts = st.sampled_from([None, "", "a", "B", "～", "😀"])


@few_examples
@given(st.lists(st.tuples(st.sampled_from([None, 1, 2]), texts, texts)))
def test_deduplicate_by_min_keeps_smallest_row_per_key(spark, rows):
    sorted_rows = sorted(
        rows, key=lambda row: [(v is None, v or "") for v in row[1:]], reverse=True
    )
    expected = {row[0]: row for row in sorted_rows}.values()
    df = make_df(spark, rows, "id int, a string, b string").repartition(3)
    assert to_multiset(deduplicate_by_min(df, ["id"])) == to_multiset(expected)


def test_top_k_applies_partial_limit_before_shuffle(spark):
    df = spark.range(100).withColumn("key", F.col("id") % 2)
    top_k_df = top_k_per_key(df, ["key"], [F.desc("id")], 2)
    assert to_multiset(top_k_df) == to_multiset(
        [(98, 0, 1), (96, 0, 2), (99, 1, 1), (97, 1, 2)]
    )
    assert "row_number(), 2, Partial" in physical_plan(top_k_df)


def test_rank_within_key_is_correct_across_partitions(spark):
    df = spark.range(3000).select((F.col("id") >= 2990).alias("key"), "id")
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        ranked_df = rank_within_key(df, ["key"], [F.desc("id")])
    expected = [(n >= 2990, n, (3000 if n >= 2990 else 2990) - n) for n in range(3000)]
    assert to_multiset(ranked_df) == to_multiset(expected)


@pytest.fixture
def skewed(spark):
    keys = [1] * 200 + [None] * 100 + list(range(2, 60))
    return make_df(
        spark,
        [(key, n, n % 2) for n, key in enumerate(keys)],
        "k bigint, n int, odd int",
    )


def test_hot_keys_are_sorted_by_descending_count_and_include_null(skewed, hot_keys):
    key_stats = HotKeys.measure(skewed, "k")
    assert (list(key_stats.row_counts), key_stats.most_rows) == ([1, None], 200)


@pytest.mark.parametrize("fans_out", [False, True])
@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(spark, skewed, hot_keys, how, fans_out):
    right_df = make_df(
        spark, [(1, "a"), (1, "b"), (2, "c"), (None, "d")], "k int, v string"
    )
    joined_df = HotKeys.measure(skewed, "k").join(
        skewed, right_df, "k", ["n"], how, fans_out=fans_out
    )
    assert to_multiset(joined_df) == to_multiset(skewed.join(right_df, "k", how))


def test_all_hot_keys_are_salted_when_list_and_broadcast_limits_are_exceeded(
    spark, hot_keys, monkeypatch
):
    monkeypatch.setattr(skew, "LISTED_KEYS", 3)
    monkeypatch.setattr(skew, "BROADCAST_KEYS", 30)
    left_df = make_df(
        spark, [(key, n) for key in range(40) for n in range(key)], "k bigint, n int"
    )
    key_stats = HotKeys.measure(left_df, "k")
    assert len(key_stats.row_counts) == 3 and len(key_stats.tables) == 2
    split_keys = [
        {row.k for row in split_df.collect()}
        for split_df in key_stats.split(left_df, "k")
    ]
    assert split_keys == [set(range(13, 40)), set(range(1, 13))]

    right_df = make_df(
        spark, [(key, "v") for key in range(0, 40, 2)], "k int, v string"
    )
    joined_df = key_stats.join(left_df, right_df, "k", ["n"], fans_out=True)
    rows_with_partition = joined_df.select("*", F.spark_partition_id()).collect()
    assert to_multiset([row[:3] for row in rows_with_partition]) == to_multiset(
        left_df.join(right_df, "k")
    )
    partitions_per_key = Counter(
        key for key, _ in {(row[0], row[3]) for row in rows_with_partition}
    )
    assert {key for key, count in partitions_per_key.items() if count > 1} == set(
        range(14, 40, 2)
    )


def test_salted_join_supports_composite_join_key(spark, skewed, hot_keys):
    right_df = make_df(
        spark, [(1, 0, "a"), (1, 1, "b"), (2, 0, "c")], "k int, odd bigint, v string"
    )
    joined_df = salted_join(skewed, right_df, ["k", "odd"], ["n"], "left")
    assert to_multiset(joined_df) == to_multiset(
        skewed.join(right_df, ["k", "odd"], "left")
    )


def test_hot_key_join_output_is_balanced_across_partitions(spark):
    num_tasks = spark.sparkContext.defaultParallelism
    left_df = spark.range(1200 * num_tasks).select((F.col("id") * 0).alias("k"), "id")
    right_df = spark.range(20).select((F.col("id") * 0).alias("k"))
    joined_df = HotKeys.measure(left_df, "k").join(
        left_df, right_df, "k", ["id"], fans_out=True
    )
    partition_sizes = Counter(
        row[0] for row in joined_df.select(F.spark_partition_id()).collect()
    )
    assert len(partition_sizes) == num_tasks
    assert max(partition_sizes.values()) < 1.25 * partition_sizes.total() / num_tasks


def test_task_count_scales_with_table_size_up_to_shuffle_partitions(spark):
    with session_settings(spark, {"spark.sql.shuffle.partitions": "5000"}):
        assert estimate_fan_out_tasks(spark.range(10)) == 1
        assert estimate_fan_out_tasks(spark.range(10**12)) == 5000
