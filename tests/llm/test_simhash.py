"""Exhaustive tests for Golay keys, and SimHash groups checked against an all-pairs comparison."""

import random
import re
from collections import Counter
from itertools import combinations

import numpy as np
import pytest
import xxhash

from callsheet.llm import golay
from callsheet.llm.queries import simhash_groups
from callsheet.llm.simhash import (
    drop_near_duplicates,
    fuzzy_keys,
    near_duplicate_groups,
)
from tests.llm.support import (
    documents,
    mutate_text,
    edge_case_rows,
    generate_text,
    min_component_ids,
    read_texts,
)
from tests.support import to_multiset, physical_plan, recorded_writes


def reference_fingerprint(text):
    lowered = re.sub("[A-Z]+", lambda match: match[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowered)
    shingles = [
        " ".join(words[n : n + 3]) for n in range(max(len(words) - 2, bool(words)))
    ]
    hashes = np.array(
        [xxhash.xxh64_intdigest(shingle.encode(), 42) for shingle in shingles],
        np.uint64,
    )
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def reference_groups(rows, max_distance=3):
    ids = [row[0] for row in rows]
    fingerprints = [reference_fingerprint(row[1]) for row in rows]
    pairs = combinations(range(len(rows)), 2)
    edges = [
        (a, b)
        for a, b in pairs
        if (fingerprints[a] ^ fingerprints[b]).bit_count() <= max_distance
    ]
    return list(zip(ids, fingerprints, min_component_ids(ids, edges)))


def test_every_word_decodes_to_one_of_4096_codewords_within_three_bits():
    words = np.random.default_rng(0).integers(0, 2**23, 200_000)
    codewords = golay.decode(words)
    assert np.bitwise_count(words ^ codewords).max() == 3
    assert len(np.unique(codewords)) == 4096
    assert np.bitwise_count(codewords[codewords > 0]).min() == 7


@pytest.mark.parametrize("seed", range(12))
def test_all_fingerprints_within_three_bits_share_a_key(seed):
    base_fingerprint = (
        [0, 2**64 - 1][seed] if seed < 2 else random.Random(seed).getrandbits(64)
    )
    flip_masks = (
        sum(1 << bit for bit in bits)
        for n in range(4)
        for bits in combinations(range(64), n)
    )
    fingerprints = np.array(
        [base_fingerprint ^ mask for mask in flip_masks], np.uint64
    ).view(np.int64)
    shares_key = np.zeros(len(fingerprints), bool)
    for row_indices, keys in fuzzy_keys(fingerprints):
        shares_key[row_indices[np.isin(keys, keys[row_indices == 0])]] = True
    assert shares_key.all()


def test_unrelated_fingerprints_rarely_share_a_key():
    fingerprints = np.random.default_rng(0).integers(-(2**63), 2**63, 20_000)
    keys = np.concatenate([keys for _, keys in fuzzy_keys(fingerprints)])
    assert len(keys) - len(np.unique(keys)) < 50


@pytest.mark.parametrize(("distance", "block_rows"), [(3, 8), (1, 1024)])
def test_groups_match_all_pairs_reference(spark, distance, block_rows):
    rows = [
        (n, mutate_text(generate_text(n % 3, 400), n, n % 5)) for n in range(300)
    ] + edge_case_rows()
    groups = near_duplicate_groups(
        documents(spark, rows), 3, distance, block_rows
    ).collect()
    actual = [
        (doc_id, fingerprint % 2**64, group) for doc_id, fingerprint, group in groups
    ]
    assert to_multiset(actual) == to_multiset(reference_groups(rows, distance))


def test_large_near_duplicate_group_with_outliers_matches_reference(spark):
    base_text = generate_text("story", 200)
    rows = [(n, mutate_text(base_text, n, 1 + n % 3)) for n in range(3000)]
    fingerprints = np.unique(
        np.array([reference_fingerprint(text) for _, text in rows], np.uint64)
    )
    assert (
        max(
            Counter(
                np.hstack([k for _, k in fuzzy_keys(fingerprints.view(np.int64))])
            ).values()
        )
        > 100
    )
    groups_df = near_duplicate_groups(documents(spark, rows)).select(
        "doc_id", "component_id"
    )
    assert to_multiset(groups_df) == to_multiset(
        [(doc_id, group) for doc_id, _, group in reference_groups(rows)]
    )


def test_keeps_exactly_one_row_per_group(spark, each_plan):
    first, second, third = (generate_text(seed, 2000) for seed in range(3))
    expected = [(2, first, "a"), (5, second, "b"), (None, third, "c")]
    duplicates = [
        (3, first.upper().replace("É", "é"), "x"),
        (None, first, "x"),
        *expected[1:],
        (8, None, "x"),
    ]
    expected += [(5, generate_text(9, 50), "b"), (7, "", "d")]
    docs_df = documents(spark, duplicates + expected)
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.dtypes == docs_df.dtypes
    assert to_multiset(
        deduplicated_df.select("doc_id", "text", "source")
    ) == to_multiset(expected)


def test_rejects_max_distance_beyond_key_guarantee(spark):
    with pytest.raises(ValueError, match="max_distance"):
        near_duplicate_groups(documents(spark, []), max_distance=4)


def test_simhash_groups_assigns_every_document(spark, small_dir):
    expected = [
        (n, f"{bits:016x}", group)
        for n, bits, group in reference_groups(read_texts(small_dir))
    ]
    assert to_multiset(simhash_groups(spark, small_dir)) == to_multiset(expected)


def test_does_not_broadcast_corpus_sized_tables(spark):
    with recorded_writes() as writes:
        groups_df = near_duplicate_groups(
            documents(spark, [(n, generate_text(n % 8, 30)) for n in range(12)])
        )
    plans = [physical_plan(groups_df), *(write.plan for write in writes)]
    assert not any("BroadcastExchange" in plan for plan in plans)
    assert to_multiset(groups_df.drop("fingerprint")) == to_multiset(
        [(n, n % 8) for n in range(12)]
    )
