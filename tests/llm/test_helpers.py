"""Tests for word arrays, skew-resistant grouping, tiling and connected components."""

import itertools
import random
from collections import Counter

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from callsheet.llm.batches import rebatch_by_text_size, rebatch_by_group
from callsheet.llm.components import LINKS_SCHEMA, find_component_roots
from callsheet.llm.grouping import (
    MAX_BROADCAST_KEYS,
    join_with_prefilter,
    salted_join,
    split_by_bloom_filter,
    with_group_aggregates,
)
from callsheet.llm.tiles import (
    partition_into_tiles,
    filter_shared_buckets,
    generate_tile_pairs,
)
from callsheet.llm.words import Words
from callsheet.session import session_settings
from tests.llm.support import min_component_ids
from tests.support import to_multiset, make_df

NO_AQE_CONF = {
    "spark.sql.adaptive.enabled": "false",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.shuffle.partitions": "32",
}


@settings(deadline=None)
@given(st.lists(st.text("aaaaaaaaaaab é\n\x00\x1c ", max_size=60), max_size=6))
def test_words_and_hashes_match_whitespace_split(texts):
    tokenized = [text.encode().split() for text in texts]
    expected_words = sum(tokenized, [])
    words = Words([text.encode() for text in texts])
    assert words.counts.tolist() == list(map(len, tokenized))
    assert words.between(0, len(expected_words)) == expected_words
    assert words.to_arrow().to_pylist() == [word.decode() for word in expected_words]
    bigrams = [bigram for tokens in tokenized for bigram in itertools.pairwise(tokens)]
    hashes = words.run_hashes(2)[words.run_is_whole(2)].tolist()
    assert (
        len(set(zip(bigrams, hashes, strict=True)))
        == len(set(bigrams))
        == len(set(hashes))
    )


def test_rebatch_by_text_size_preserves_texts_and_order():
    texts = ["", "abc", "x" * 50, "", "de", "fgh", "ijklmnop", "q"]
    batch = pa.record_batch({"text": texts})
    slices = [part["text"].to_pylist() for part in rebatch_by_text_size([batch], 8)]
    assert sum(slices, []) == texts
    assert all(len("".join(part[:-1])) < 8 for part in slices)


def test_groups_are_not_split_between_batches():
    keys = [1, 1, 2, 2, 2, 2, 2, 3, 4, 4]
    batches = (
        pa.record_batch({"k": keys[start : start + 3]}) for start in range(0, 10, 3)
    )
    rebatched = [
        batch["k"].to_pylist() for batch in rebatch_by_group(batches, ["k"], 2)
    ]
    assert sum(rebatched, []) == keys
    assert sum(len(set(batch)) for batch in rebatched) == 4


def test_hot_key_is_spread_across_partitions(spark):
    skewed_df = spark.range(9000).selectExpr("id", "if(id % 3 = 0, -1, id) AS k")
    lookup_df = spark.range(-1, 9000).selectExpr("id AS k", "2 * id AS total")
    with session_settings(spark, NO_AQE_CONF):
        counts_df = with_group_aggregates(
            skewed_df, ["k"], ["id"], {"total": (F.sum, F.lit(1))}
        )
        for result, hot_total in (
            (counts_df, 3000),
            (salted_join(skewed_df, lookup_df, "k", ["id"]), -2),
        ):
            rows = result.withColumn("task", F.spark_partition_id()).collect()
            assert [row.total for row in rows if row.k == -1] == [hot_total] * 3000
            assert (
                len(rows) == 9000
                and max(Counter(row.task for row in rows).values()) < 900
            )


def test_join_with_prefilter_preserves_row_multiplicity(spark, each_plan):
    df = make_df(
        spark, [(1, "a"), (1, "a"), (2, "b"), (None, "c")], "k bigint, text string"
    )
    lookup_df = make_df(spark, [(1, 10), (3, 30)], "k bigint, note int")
    expected = [(1, "a", 10), (1, "a", 10), (2, "b", None), (None, "c", None)]
    assert to_multiset(join_with_prefilter(df, lookup_df, "k")) == to_multiset(expected)
    assert to_multiset(join_with_prefilter(df, lookup_df, "k", "inner")) == to_multiset(
        expected[:2]
    )


def test_bloom_filter_excludes_most_rows_when_keys_exceed_broadcast_limit(spark):
    df = spark.range(20_000)
    keys_df = spark.range(0, 20_000, 20)
    with session_settings(spark, {MAX_BROADCAST_KEYS[0]: "100"}):
        candidates, excluded = (
            [row.id for row in part.collect()]
            for part in split_by_bloom_filter(df, keys_df, "id")
        )
    assert sorted(candidates + excluded) == list(range(20_000))
    assert all(key % 20 for key in excluded) and len(excluded) > 15_000


def collect_candidate_pairs(tiles, most_rows=50):
    """Return the candidate node pairs, using a prefilter that accepts pairs with an even sum."""
    (batch,) = tiles.toArrow().combine_chunks().to_batches()
    assert max(Counter(batch["tile"].to_pylist()).values()) < most_rows
    nodes = batch["node"].to_numpy()
    pair_batches = generate_tile_pairs(
        batch, lambda left, right: (nodes[left, None] + nodes[right]) % 2 == 0
    )
    pairs = np.hstack(
        [np.sort(nodes[np.array(indices)], axis=0) for indices in pair_batches]
    )
    return sorted(map(tuple, pairs.T.tolist()))


def test_tiles_emit_each_pair_in_a_bucket_exactly_once(spark):
    buckets = {1: range(100), 2: range(200, 203), 3: [300]}
    members = [(bucket, node) for bucket, nodes in buckets.items() for node in nodes]
    tiles = partition_into_tiles(
        filter_shared_buckets(make_df(spark, members, "bucket long, node long")), 16
    )
    expected = [
        pair for nodes in buckets.values() for pair in itertools.combinations(nodes, 2)
    ]
    assert collect_candidate_pairs(tiles) == expected


def test_large_tiles_emit_each_prefiltered_pair_exactly_once(spark):
    members = spark.range(903).selectExpr("id div 900 AS bucket", "id AS node")
    expected = [
        pair for pair in itertools.combinations(range(900), 2) if sum(pair) % 2 == 0
    ]
    expected += itertools.combinations(range(900, 903), 2)
    assert (
        collect_candidate_pairs(
            partition_into_tiles(filter_shared_buckets(members), 300), most_rows=700
        )
        == expected
    )


def test_tiles_skip_pairs_within_a_large_core(spark):
    columns = (
        "1L bucket",
        "id node",
        "id >= 20 in_core",
        "100 bucket_rows",
        "80 core_rows",
    )
    expected = [pair for pair in itertools.combinations(range(100), 2) if pair[0] < 20]
    assert (
        collect_candidate_pairs(
            partition_into_tiles(spark.range(100).selectExpr(*columns), 16)
        )
        == expected
    )


def test_components_of_chain_star_and_random_graphs_across_partitions(spark):
    rng = random.Random(0)
    edges = [(n, n + 1) for n in range(300)] + [(400, n) for n in range(401, 700)]
    edges += [(rng.randrange(700, 1000), rng.randrange(700, 1000)) for _ in range(200)]
    edges += [(350, 351), (351, 350), (352, 352)]
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        rows = find_component_roots(make_df(spark, edges, LINKS_SCHEMA)).collect()
    roots = dict(rows)
    assert len(roots) == len(rows) and not roots.keys() & set(roots.values())
    assert min_component_ids(range(1000), rows) == min_component_ids(range(1000), edges)
