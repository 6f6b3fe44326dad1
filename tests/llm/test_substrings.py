"""Tests for factorization and substring deduplication against a sliding-window reference."""

import random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from callsheet.llm.substrings import find_long_factors, remove_repeated_passages
from tests.llm.support import documents, mutate_text, edge_case_rows, generate_text
from tests.support import to_multiset

WORDS = st.lists(st.sampled_from([b"a", b"b", b"ab"]), max_size=30)


def sliding_windows(words, size):
    return [
        tuple(words[start : start + size]) for start in range(len(words) - size + 1)
    ]


def reference_substring_dedup(rows, size):
    tokenized_docs = [(doc_id, (text or "").encode().split()) for doc_id, text in rows]
    min_doc_ids = {}
    for doc_id, words in tokenized_docs:
        for window in sliding_windows(words, size) if doc_id is not None else ():
            min_doc_ids[window] = min(doc_id, min_doc_ids.get(window, doc_id))
    for doc_id, words in tokenized_docs:
        removed_positions = set()
        for start, window in enumerate(sliding_windows(words, size)):
            if doc_id is not None and min_doc_ids[window] < doc_id:
                removed_positions.update(range(start, start + size))
        remaining_text = b" ".join(
            word for pos, word in enumerate(words) if pos not in removed_positions
        )
        yield doc_id, len(words), len(removed_positions), remaining_text.decode()


@settings(max_examples=2000, deadline=None)
@given(WORDS, st.lists(WORDS, max_size=3), st.integers(1, 6))
def test_long_factors_cover_exactly_the_shared_windows(block, references, size):
    reference_windows = {
        window for words in references for window in sliding_windows(words, size)
    }
    starts = [
        start
        for start, window in enumerate(sliding_windows(block, size))
        if window in reference_windows
    ]
    padded = [b" %b " % b" ".join(words) for words in (block, *references)]
    spans = find_long_factors(padded[0], b"\n".join(padded[1:]), size)
    covered = {pos for span in spans for pos in range(*span)}
    assert covered == {start + offset for start in starts for offset in range(size)}


def test_removes_repeated_passages_only_at_fifty_words_or_more(spark):
    words = [f"w{n}" for n in range(120)]
    texts = [
        words,
        ["x", *words[:49], "y"],
        ["x", *words[10:60], "y", *words[65:]],
        ["z"] * 200,
    ]
    rows = [(n, "\n ".join(text)) for n, text in enumerate(texts)]
    result = (
        remove_repeated_passages(documents(spark, rows)).orderBy("doc_id").collect()
    )
    assert [list(map(tuple, row.spans)) for row in result] == [
        [],
        [],
        [(1, 51), (52, 107)],
        [],
    ]
    assert result[2].text == "x y"


def test_matches_reference_for_duplicates_edits_and_frequent_passage(spark, each_plan):
    rng = random.Random(0)
    passage = generate_text("common", 70).split()
    rows = [
        (n, mutate_text(generate_text(n % 4, 400), n, n % 7)) for n in range(60)
    ] + edge_case_rows()
    for n in range(100, 400):
        excerpt = " ".join(passage[rng.randrange(15) : 70 - rng.randrange(15)])
        rows.append(
            (n, f"{generate_text(n % 90, 20)} {excerpt} {generate_text(-n, 25)}")
        )
    rows.append((9999, "same " * 700))
    result_df = remove_repeated_passages(documents(spark, rows)).drop("spans")
    assert to_multiset(result_df) == to_multiset(reference_substring_dedup(rows, 50))


@pytest.mark.parametrize(("size", "bucket_blocks"), [(9, 10_000), (9, 30), (1, 2)])
def test_repetitive_texts_match_reference_for_any_bucket_size(
    spark, size, bucket_blocks
):
    rng = random.Random(size)
    rows = [
        (n // 2, " ".join(rng.choices("abc", k=rng.randrange(90)))) for n in range(80)
    ]
    result_df = remove_repeated_passages(
        documents(spark, rows), size, bucket_blocks
    ).drop("spans")
    assert to_multiset(result_df) == to_multiset(reference_substring_dedup(rows, size))
