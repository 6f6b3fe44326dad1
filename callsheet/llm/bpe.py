"""BPE encoding and decoding, with chunk deduplication so that shared text is encoded only once.

Texts are split by content-defined chunking with a rolling hash. Boundaries depend only on nearby
bytes, so a shared passage produces the same chunks at any offset. Chunks are counted by digest
across the corpus. Each duplicate chunk is encoded by one owner document, and its token ids are
joined to the others. Each document then encodes its remaining chunks and fixes up the tokens at
chunk boundaries.
"""

from collections.abc import Iterator
from functools import partial
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest

from callsheet.llm.batches import (
    Batches,
    to_utf8_bytes,
    rebatch_by_text_size,
    sanitize_text,
)
from callsheet.llm.grouping import (
    join_with_prefilter,
    document_key,
    salted_join,
    store,
    with_group_aggregates,
)
from callsheet.llm.hashing import mix64
from callsheet.llm.tokenizer import ID_BYTES, load_tokenizer
from callsheet.sources.scratch import keeping_last_table

_BYTE_HASHES = mix64(np.arange(1, 257)).astype(np.uint32)
_HASH_BASE = 0x01000193
# The rolling hash window doubles at each step, up to 32 bytes.
_DOUBLING_STEPS = (1, 2, 4, 8, 16)


def split_content_defined_chunks(text: bytes, chunk_bytes: int) -> list[bytes]:
    """Split UTF-8 text at character boundaries into chunks averaging just over ``chunk_bytes``."""
    data = np.frombuffer(text, np.uint8)
    hashes = _BYTE_HASHES.take(data)
    for width in _DOUBLING_STEPS:
        hashes = hashes[:-width] * pow(_HASH_BASE, width, 2**32) + hashes[width:]
    candidates = (
        np.flatnonzero(hashes < 2**32 // chunk_bytes) + sum(_DOUBLING_STEPS)
    ).tolist()
    boundaries = [
        offset
        for previous, offset in pairwise([0, *candidates])
        if offset - previous > chunk_bytes // 4 and text[offset] & 0xC0 != 0x80
    ]
    return [
        text[start:end]
        for start, end in pairwise([0, *boundaries, len(text)])
        if start < end
    ]


def _emit_chunk_digests(batches: Batches, chunk_bytes: int) -> Iterator[pa.RecordBatch]:
    for batch in rebatch_by_text_size(batches):
        chunked = (
            split_content_defined_chunks(text, chunk_bytes)
            for text in to_utf8_bytes(batch["text"])
        )
        digests = [list(set(map(xxh3_128_digest, chunks))) for chunks in chunked]
        digest_array = pa.array(digests, pa.list_(pa.binary()))
        yield pa.record_batch({"key": batch["key"], "digests": digest_array})


def _encode_owned_chunks(
    batches: Batches, vocabulary: Broadcast, chunk_bytes: int
) -> Batches:
    tokenizer = load_tokenizer(vocabulary.value)
    for batch in rebatch_by_text_size(batches):
        encoded = {}
        for text, owned_digests in zip(
            to_utf8_bytes(batch["text"]), batch["owned"].to_pylist()
        ):
            chunks = {
                xxh3_128_digest(chunk): chunk
                for chunk in split_content_defined_chunks(text, chunk_bytes)
            }
            encoded |= {
                digest: tokenizer.encode(chunks[digest]) for digest in owned_digests
            }
        yield pa.record_batch({"digest": list(encoded), "ids": list(encoded.values())})


def _assemble_token_ids(
    batches: Batches, vocabulary: Broadcast, chunk_bytes: int, decoded: bool
) -> Batches:
    tokenizer = load_tokenizer(vocabulary.value)

    def encode_text(text: bytes, shared_chunks: list[dict] | None) -> bytes:
        cached_ids = {chunk["digest"]: chunk["ids"] for chunk in shared_chunks or ()}
        chunks = split_content_defined_chunks(text, chunk_bytes)
        return tokenizer.join(
            [
                cached_ids.get(xxh3_128_digest(chunk)) or tokenizer.encode(chunk)
                for chunk in chunks
            ]
        )

    for batch in rebatch_by_text_size(batches):
        ids = list(
            map(encode_text, to_utf8_bytes(batch["text"]), batch["shared"].to_pylist())
        )
        token_counts = [len(packed) // ID_BYTES for packed in ids]
        columns = {
            "doc_id": batch["doc_id"],
            "n_tokens": token_counts,
            "token_ids": ids,
        }
        if decoded:
            columns["decoded"] = list(map(tokenizer.decode, ids))
        yield pa.record_batch(columns)


def _broadcast_vocabulary(spark: SparkSession, tokenizer_file: str) -> Broadcast:
    definition = Path(tokenizer_file).read_text(encoding="utf-8")
    load_tokenizer(definition)
    return spark.sparkContext.broadcast(definition)


def _encode_shared_chunks(
    texts: DataFrame, vocabulary: Broadcast, chunk_bytes: int
) -> DataFrame:
    """Return ``(key, shared)``: the digests and token ids of each document's shared chunks."""
    emit_digests = partial(_emit_chunk_digests, chunk_bytes=chunk_bytes)
    schema = f"key {texts.schema['key'].dataType.simpleString()}, digests array<binary>"
    digests = texts.mapInArrow(emit_digests, schema)
    chunks = store(digests.select("key", F.explode("digests").alias("digest")))
    aggs = {"users": (F.sum, F.lit(1)), "owner": (F.min, F.xxhash64("key"))}
    shared = store(
        with_group_aggregates(chunks, ["digest"], ["key"], aggs, F.col("users") > 1)
    )

    owned = shared.where(F.xxhash64("key") == F.col("owner")).groupBy("key")
    owners = join_with_prefilter(
        texts, owned.agg(F.collect_set("digest").alias("owned")), "key", "inner"
    )
    encode_owned = partial(
        _encode_owned_chunks, vocabulary=vocabulary, chunk_bytes=chunk_bytes
    )
    encoded = store(
        owners.dropDuplicates(["key"]).mapInArrow(
            encode_owned, "digest binary, ids binary"
        )
    )
    return (
        salted_join(
            shared.select("key", "digest").distinct(),
            encoded,
            "digest",
            ["key"],
            "inner",
        )
        .groupBy("key")
        .agg(F.collect_list(F.struct("digest", "ids")).alias("shared"))
    )


def encode(
    documents: DataFrame,
    tokenizer_file: str,
    chunk_bytes: int = 1024,
    decoded: bool = False,
) -> DataFrame:
    """Return ``(doc_id, n_tokens, token_ids)`` per input row, including duplicates and null ids.

    ``token_ids`` packs the ids as little-endian unsigned 32-bit integers, the layout that training
    data loaders memory-map. The ids match the ``tokenizers`` library's output for the full text,
    with no special tokens, truncation or padding. Null text is treated as empty and has no tokens.
    If ``decoded`` is set, a ``decoded`` column holds the decoded text, which saves a pass in
    round-trip checks.

    ``tokenizer_file`` is the path to a byte-level BPE definition on the submitting machine.
    """
    if chunk_bytes < 2:
        raise ValueError("chunk_bytes must be at least 2.")
    vocabulary = _broadcast_vocabulary(documents.sparkSession, tokenizer_file)
    texts = documents.select(F.col("doc_id").cast("long"), sanitize_text())
    texts = texts.select(document_key(), "text")
    with keeping_last_table():
        joined = join_with_prefilter(
            texts, _encode_shared_chunks(texts, vocabulary, chunk_bytes), "key"
        )
    return joined.select("key.doc_id", "text", "shared").mapInArrow(
        partial(
            _assemble_token_ids,
            vocabulary=vocabulary,
            chunk_bytes=chunk_bytes,
            decoded=decoded,
        ),
        "doc_id long, n_tokens long, token_ids binary"
        + (", decoded string" if decoded else ""),
    )


def decode(encoded: DataFrame, tokenizer_file: str) -> DataFrame:
    """Add a ``text`` column decoded from ``token_ids``. Null ids decode to an empty string."""
    vocabulary = _broadcast_vocabulary(encoded.sparkSession, tokenizer_file)

    @F.arrow_udf("string")
    def decode_token_ids(packed: pa.Array) -> pa.Array:
        tokenizer = load_tokenizer(vocabulary.value)
        return pa.array(
            [tokenizer.decode(ids.as_py() or b"") for ids in packed], pa.string()
        )

    return encoded.withColumn("text", decode_token_ids("token_ids"))
