"""Compare chunked BPE encoding with whole-text encoding by the ``tokenizers`` library."""

import hashlib
import struct
import sys
from pathlib import Path

import pytest
import tokenizers
from hypothesis import given, settings
from hypothesis import strategies as st

from callsheet.llm import bpe
from callsheet.llm.grouping import document_key
from callsheet.llm.queries import default_tokenizer_file, token_digests
from callsheet.llm.tokenizer import Tokenizer, load_tokenizer
from tests.llm.support import documents, edge_case_rows, generate_text, read_texts
from tests.support import to_multiset, make_df

TEXT_FRAGMENTS = [
    *"ab  \n\t'.1é漢🙂  \x85\x1c",
    "'s",
    "'ll",
    " the",
    "ing",
    "<|endoftext|>",
    "<|",
    "\r\n",
]


@pytest.fixture(scope="module")
def library():
    return tokenizers.Tokenizer.from_file(default_tokenizer_file())


@pytest.fixture(scope="module")
def tokenizer():
    return load_tokenizer(Path(default_tokenizer_file()).read_text(encoding="utf-8"))


def pack_token_ids(ids):
    return struct.pack(f"<{len(ids)}I", *ids)


def expected_ids(library, text):
    return pack_token_ids(library.encode(text or "", add_special_tokens=False).ids)


@settings(max_examples=2000, deadline=None)
@given(
    st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=40), st.sets(st.integers(1, 120))
)
def test_joined_chunks_match_library_for_any_split_points(
    library, tokenizer, fragments, split_points
):
    text = "".join(fragments)
    bounds = [0, *sorted(split_points), None]
    chunks = filter(None, (text[start:end] for start, end in zip(bounds, bounds[1:])))
    ids = tokenizer.join([tokenizer.encode(chunk.encode()) for chunk in chunks])
    assert ids == expected_ids(library, text)
    assert tokenizer.decode(ids) == text


def test_encoding_matches_library_across_unicode_range(library, tokenizer):
    code_points = [
        *range(0xD800),
        *range(0xE000, 0x34000),
        *range(0x34000, sys.maxunicode, 97),
    ]
    batches = (
        code_points[start : start + 500] for start in range(0, len(code_points), 500)
    )
    texts = [
        "".join(f"{chr(code)}'s  {chr(code)}" for code in batch) for batch in batches
    ]
    for text, encoding in zip(
        texts, library.encode_batch_fast(texts, add_special_tokens=False)
    ):
        assert tokenizer.encode(text.encode()) == pack_token_ids(encoding.ids), hex(
            ord(text[0])
        )


def test_encodes_very_long_run_of_spaces(library, tokenizer):
    text = " " * 1_100_000 + "end"
    chunks = bpe.split_content_defined_chunks(text.encode(), 1024)
    assert tokenizer.join(list(map(tokenizer.encode, chunks))) == expected_ids(
        library, text
    )


def test_content_defined_chunks_are_shift_resistant():
    passage = generate_text(1, 3000).encode()
    original, shifted = (
        bpe.split_content_defined_chunks(text, 128)
        for text in (passage, b"Ahead: " + passage)
    )
    assert b"".join(original) == passage and len(original) > 80
    assert len(set(original) - set(shifted)) <= 2


def test_only_chunks_in_multiple_documents_are_shared(spark):
    passage = generate_text("passage", 600)
    rows = [(n, f"{generate_text(n, 50)} {passage}") for n in range(3)] + [
        (3, generate_text(3, 600))
    ]
    texts = documents(spark, rows).select(document_key(), "text")
    vocabulary = bpe._broadcast_vocabulary(spark, default_tokenizer_file())
    shared_rows = bpe._encode_shared_chunks(texts, vocabulary, 128).collect()
    chunks_by_doc = {row.key.doc_id: row.shared for row in shared_rows}
    assert chunks_by_doc.keys() == {0, 1, 2}
    assert (
        len(chunks_by_doc[0])
        >= len(bpe.split_content_defined_chunks(passage.encode(), 128)) - 2
    )


def test_shared_and_edge_case_texts_match_library_and_round_trip(
    spark, library, each_plan
):
    passage = generate_text("passage", 400)
    rows = [
        (n, f"{generate_text(n, n)} {passage}\n{generate_text(-n, 30)}")
        for n in range(20)
    ] + edge_case_rows()
    encoded = bpe.encode(
        documents(spark, rows), default_tokenizer_file(), chunk_bytes=64
    )
    ids = [expected_ids(library, text) for _, text in rows]
    expected = [
        (n, len(token_ids) // 4, token_ids, text or "")
        for (n, text), token_ids in zip(rows, ids)
    ]
    assert to_multiset(bpe.decode(encoded, default_tokenizer_file())) == to_multiset(
        expected
    )


def test_decode_matches_library_for_arbitrary_ids(spark, library):
    samples = [[], [50256], [127], [172, 253, 40], [40, 158, 158, 222, 50256, 222]]
    df = make_df(
        spark,
        [(pack_token_ids(ids),) for ids in samples] + [(None,)],
        "token_ids binary",
    )
    expected = [
        (library.decode(ids, skip_special_tokens=False),) for ids in [*samples, []]
    ]
    assert to_multiset(
        bpe.decode(df, default_tokenizer_file()).select("text")
    ) == to_multiset(expected)


def test_rejects_non_byte_level_tokenizer():
    unsupported_file = Path(default_tokenizer_file()).with_name("word_bpe_49k.json")
    with pytest.raises(ValueError, match="byte-level"):
        Tokenizer(unsupported_file.read_text(encoding="utf-8"))


def test_token_digests_query_matches_reference(spark, small_dir, library):
    expected = [
        (
            doc_id,
            len(ids) // 4,
            *(hashlib.sha256(raw).hexdigest() for raw in (ids, text.encode())),
        )
        for doc_id, text in read_texts(small_dir)
        for ids in [expected_ids(library, text)]
    ]
    assert to_multiset(token_digests(spark, small_dir)) == to_multiset(expected)
