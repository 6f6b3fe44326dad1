"""Compare the Hamming index and sliding-window matches with brute-force references."""

import re
from collections import Counter

import numpy as np
import pytest

from callsheet.llm.decontamination import (
    HammingIndex,
    OverlapConfig,
    contamination_report,
    drop_contaminated,
)
from callsheet.llm.queries import benchmark_contamination
from tests.llm.support import (
    documents,
    mutate_text,
    edge_case_rows,
    generate_text,
    read_texts,
)
from tests.support import to_multiset, make_df

ITEMS_SCHEMA = "item_id bigint, text string, key int, doc_id int"


def make_shingles(text, width):
    words = re.findall(r"[^\W_]+", (text or "").lower())
    return [
        tuple(words[start : start + width]) for start in range(len(words) - width + 1)
    ]


def total_shingle_bytes(shingles):
    return sum(
        len("".join(shingle).encode()) * count for shingle, count in shingles.items()
    )


def reference_matches(text, items):
    matches, shingles_by_width = [], {}
    for item_id, item in sorted(set(items)):
        width = min(5, len(make_shingles(item, 1)))
        item_shingles = Counter(make_shingles(item, width) if width else [])
        if width not in shingles_by_width:
            shingles_by_width[width] = make_shingles(text, width)
        doc_shingles, window_size = shingles_by_width[width], item_shingles.total()
        if item_shingles.keys().isdisjoint(doc_shingles):
            continue
        starts = range(max(len(doc_shingles) - window_size, 0) + 1)
        windows = [
            Counter(doc_shingles[start : start + window_size]) for start in starts
        ]
        scores = [
            total_shingle_bytes(window & item_shingles)
            / total_shingle_bytes(window | item_shingles)
            for window in windows
        ]
        if max(scores) >= 0.8:
            matches.append((item_id, max(scores), scores.index(max(scores))))
    return matches


@pytest.mark.parametrize("radius", [0, 3, 10, 19])
def test_hamming_index_finds_all_fingerprints_within_radius(radius):
    rng = np.random.default_rng(radius)
    query = np.uint64(0x0123456789ABCDEF)
    bit_flips = rng.random((5000, 64)) < rng.uniform(0, 0.4, (5000, 1))
    fingerprints = np.packbits(bit_flips, axis=1).view(np.uint64).ravel() ^ query
    sizes = rng.integers(1, 3, 5000)
    expected = np.flatnonzero((bit_flips.sum(axis=1) <= radius) & (sizes == 2))
    assert (
        HammingIndex(fingerprints, sizes).within(query, 2, radius).tolist()
        == expected.tolist()
    )


@pytest.mark.parametrize("index_bytes", [2**20, 4000])
def test_report_matches_brute_force_sliding_window(spark, index_bytes):
    items = [(n, generate_text(f"item {n}", 15 + 6 * n)) for n in range(20)]
    rows = edge_case_rows()
    for n, item in items:
        variants = [
            item,
            item.upper().replace(" ", ",\n“"),
            mutate_text(item, n, 1),
            mutate_text(item, n, 4),
        ]
        rows += [
            (n, f"{generate_text(n, 5 * k)} {text} {generate_text(k, n)}")
            for k, text in enumerate(variants)
        ]
        rows += [
            (100 + n, item.split(" ", 2)[2]),
            (200 + n, f"{item} {items[0][1]} {item}"),
        ]
    items += [
        items[3],
        *enumerate([items[3][1], "two words!", "same " * 9, "?!", None], 50),
    ]
    config = OverlapConfig(index_bytes=index_bytes)
    report = contamination_report(
        documents(spark, rows), make_df(spark, items, ITEMS_SCHEMA), config
    )
    matches_by_doc = [(doc_id, reference_matches(text, items)) for doc_id, text in rows]
    expected = [(doc_id, bool(matches), matches) for doc_id, matches in matches_by_doc]
    assert to_multiset(report) == to_multiset(expected)


def test_drops_only_contaminated_rows(spark, each_plan):
    item = generate_text("question", 30)
    reversed_item = " ".join(reversed(item.split()))
    clean_rows = [
        (1, generate_text(1, 99)),
        (None, generate_text(2, 99)),
        (3, reversed_item),
        *edge_case_rows(),
    ]
    docs = documents(
        spark, [*clean_rows, (1, item), (None, f"{generate_text(3, 50_000)} {item}")]
    )
    result = drop_contaminated(docs, make_df(spark, [(None, item)], ITEMS_SCHEMA))
    assert to_multiset(result) == to_multiset(documents(spark, clean_rows))


def test_repeated_item_matches_at_first_occurrence(spark):
    item = generate_text("refrain", 20)
    docs = documents(spark, [(1, "two words " + f"{item} " * 20_000)])
    report = contamination_report(docs, make_df(spark, [(7, item)], ITEMS_SCHEMA))
    assert to_multiset(report) == to_multiset([(1, True, [(7, 1.0, 2)])])


def test_empty_benchmark_drops_no_rows(spark):
    assert (
        drop_contaminated(
            documents(spark, [(1, "a b")]), make_df(spark, [], ITEMS_SCHEMA)
        ).count()
        == 1
    )


def test_benchmark_contamination_query_matches_reference(spark, small_dir):
    items = read_texts(small_dir, "benchmark")
    expected = []
    for doc_id, text in read_texts(small_dir):
        matches = reference_matches(text, items)
        item_ids = ",".join(str(match[0]) for match in matches)
        max_score = max([0.0] + [m[1] for m in matches])
        expected.append((doc_id, bool(matches), len(matches), item_ids, max_score))
    assert any(row[1] for row in expected)
    assert to_multiset(benchmark_contamination(spark, small_dir)) == to_multiset(
        expected
    )
