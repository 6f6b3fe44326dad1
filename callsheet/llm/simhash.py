"""Near-duplicate detection using SimHash fingerprints joined on Golay-code fuzzy hashes.

Each fingerprint is split into three segments. If two fingerprints differ in at most three bits,
then either one segment is identical and another differs in at most one bit, or each differs in
exactly one bit, which leaves half of the second and half of the third identical. So in one of ten
hash tables they agree on about 21 exact bits and on the fuzzy hash of a segment that differs in at
most one bit. There are no false negatives, and the join keys have 33 bits, compared with 16 for a
plain split into four blocks.
"""

from collections.abc import Iterator
from functools import partial
from itertools import permutations, product, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from callsheet.llm import golay
from callsheet.llm.batches import Batches, to_utf8_bytes, map_texts
from callsheet.llm.components import (
    LINKS_SCHEMA,
    Pairs,
    find_component_roots,
    build_spanning_links,
)
from callsheet.llm.grouping import (
    join_with_prefilter,
    document_key,
    salted_join,
    store,
    store_and_count,
    with_group_aggregates,
    anti_join_keys,
)
from callsheet.llm.hashing import unpack_bits, pack_bits, mix64
from callsheet.llm.tiles import (
    BLOCK_ROWS,
    partition_into_tiles,
    filter_shared_buckets,
    generate_tile_pairs,
    rebatch_by_tile,
)
from callsheet.sizing import estimate_fan_out_tasks
from callsheet.sources.scratch import keeping_last_table, release_materialized

_SHINGLE_SEED = 42
_SEGMENTS = (range(0, 22), range(22, 43), range(43, 64))
# One entry per hash table: the segment to fuzzy-hash and the bit positions that must match exactly.
_TABLES = (
    *permutations(_SEGMENTS, 2),
    *(
        (_SEGMENTS[0], (*_SEGMENTS[1][second::2], *_SEGMENTS[2][third::2]))
        for second, third in product(range(2), repeat=2)
    ),
)


def _compute_fingerprint(text: bytes, shingle_words: int) -> np.uint64:
    words = text.lower().split()
    shingles = zip(
        *(words[offset:] for offset in range(min(shingle_words, len(words))))
    )
    digests = map(xxh64_intdigest, map(b" ".join, shingles), repeat(_SHINGLE_SEED))
    hashes = np.fromiter(digests, np.uint64)
    return pack_bits(
        unpack_bits(hashes).sum(axis=0, dtype=np.uint32) > len(hashes) // 2
    )


def fingerprint(text: Column | str, shingle_words: int = 3) -> Column:
    """Return a text's 64-bit SimHash: the bits set in over half of its shingles' XXH64 hashes.

    Words are split on ASCII whitespace, and only A to Z are lowercased. A text with fewer than
    ``shingle_words`` words forms one shingle. Null texts and texts without words hash to 0.
    """

    def fingerprint_batch(texts: pa.Array) -> pa.Array:
        fingerprints = [
            _compute_fingerprint(text, shingle_words) for text in to_utf8_bytes(texts)
        ]
        return pa.array(np.array(fingerprints, np.uint64).view(np.int64))

    return map_texts(fingerprint_batch, text, "long")


def fuzzy_keys(fingerprints: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield ``(row indices, bucket keys)`` per hash table for an array of signed fingerprints."""
    for table, (segment, exact_bits) in enumerate(_TABLES):
        rows, indices = golay.fuzzy_indices(
            (fingerprints >> segment.start) & (2 ** len(segment) - 1)
        )
        exact_keys = fingerprints.view(np.uint64)[rows] & sum(
            1 << bit for bit in exact_bits
        )
        yield rows, (exact_keys ^ mix64(indices | table << golay.INDEX_BITS)).view(
            np.int64
        )


def _file_under_keys(batches: Batches) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        fingerprints = batch["node"].to_numpy()
        for rows, keys in fuzzy_keys(fingerprints):
            yield pa.record_batch({"bucket": keys, "node": fingerprints[rows]})


def _find_close_pairs(tiles: pa.RecordBatch, max_distance: int) -> Iterator[Pairs]:
    fingerprints = tiles["node"].to_numpy()

    def within_distance(left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return np.bitwise_count((left ^ right).view(np.uint64)) <= max_distance

    for pair_indices in generate_tile_pairs(
        tiles, lambda i, j: within_distance(fingerprints[i, None], fingerprints[j])
    ):
        left, right = (fingerprints[indices] for indices in pair_indices)
        is_match = within_distance(left, right)
        yield left[is_match], right[is_match]


def _verify_candidates(batches: Batches, max_distance: int) -> Iterator[pa.RecordBatch]:
    for tiles in rebatch_by_tile(batches):
        yield pa.record_batch(
            build_spanning_links(_find_close_pairs(tiles, max_distance))
        )


@keeping_last_table()
def _cluster_documents(
    documents: DataFrame, shingle_words: int, max_distance: int, block_rows: int
) -> DataFrame:
    """Return each document's ``key``, fingerprint (``node``) and component ``root``."""
    if not 0 <= max_distance <= 3 or shingle_words < 1:
        raise ValueError(
            "max_distance must be from 0 to 3, and shingle_words positive."
        )
    node = fingerprint("text", shingle_words).alias("node")
    fingerprints_df = store(documents.select(document_key(), node))
    # Exact duplicates share a fingerprint, so they enter the join only once.
    distinct_df = (
        fingerprints_df.select("node")
        .repartition(estimate_fan_out_tasks(fingerprints_df), "node")
        .distinct()
    )
    bucketed_df = distinct_df.mapInArrow(_file_under_keys, "bucket long, node long")
    tiles = partition_into_tiles(filter_shared_buckets(bucketed_df), block_rows)
    roots_df = find_component_roots(
        tiles.mapInArrow(
            partial(_verify_candidates, max_distance=max_distance), LINKS_SCHEMA
        )
    )
    clustered_df = salted_join(fingerprints_df, roots_df, "node", ["key"])
    return store(clustered_df.withColumn("root", F.coalesce("root", "node")))


def near_duplicate_groups(
    documents: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 3,
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """Return ``(doc_id, fingerprint, component_id)`` for every input row.

    Documents match when their fingerprints are within Hamming distance ``max_distance``, and
    ``component_id`` is the smallest id in the connected component. Empty and null texts match like
    any other. Rows with a null id also match, but ``component_id`` is null only if every id in the
    component is. ``block_rows`` limits how many fingerprints of one bucket are compared per block.
    """
    clustered_df = _cluster_documents(
        documents, shingle_words, max_distance, block_rows
    )
    min_id_agg = {"component_id": (F.min, "key.doc_id")}
    return with_group_aggregates(clustered_df, ["root"], ["key"], min_id_agg).select(
        "key.doc_id", F.col("node").alias("fingerprint"), "component_id"
    )


def drop_near_duplicates(
    documents: DataFrame, shingle_words: int = 3, max_distance: int = 3
) -> DataFrame:
    """Keep exactly one row, with all its columns, per group from :func:`near_duplicate_groups`.

    The row with the smallest id is kept, nulls last. Ties are broken by a hash of the text, then
    by a hash of the whole row.
    """
    clustered_df = _cluster_documents(
        documents, shingle_words, max_distance, BLOCK_ROWS
    )
    key_counts_df = clustered_df.groupBy("root", "key").agg(F.count("*").alias("rows"))
    first_key_agg = {"first": (F.min, F.struct(F.col("key.doc_id").isNull(), "key"))}
    is_representative = F.col("key") == F.col("first.key")
    duplicate_keys_df, num_keys = store_and_count(
        with_group_aggregates(key_counts_df, ["root"], ["key"], first_key_agg)
        .where(~is_representative | (F.col("rows") > 1))
        .select("key", is_representative.alias("stays"))
    )
    release_materialized(clustered_df)
    keyed_df = documents.select(document_key(), F.struct("*").alias("row"))
    unique_df = anti_join_keys(keyed_df, duplicate_keys_df, num_keys, "key")
    deduped_df = (
        join_with_prefilter(keyed_df, duplicate_keys_df.where("stays"), "key", "inner")
        .groupBy("key")
        .agg(F.min_by("row", F.xxhash64(F.col("row").cast("string"))).alias("row"))
    )
    return unique_df.unionByName(deduped_df).select("row.*")
