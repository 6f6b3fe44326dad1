"""Detect benchmark contamination in documents using SimHash over item-length sliding windows.

Texts are compared as shingles of lowercased words with punctuation removed. Each occurrence of a
shingle is weighted by its byte length, so distinctive words count for more than short common ones.
An item and a window are scored by their weighted Jaccard similarity.

Each window is fingerprinted and looked up with multi-index hashing: a fingerprint within the
Hamming radius must be within a quarter of that radius in one of four 16-bit blocks, so all such
block values are probed. Candidates are then verified against their actual words. Windows are pruned
when too little of their weight occurs in items of that length to reach the similarity threshold.
"""

import functools
import math
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from callsheet.llm.batches import Batches, rebatch_by_text_size, sanitize_text
from callsheet.llm.grouping import document_key, store, store_and_count, anti_join_keys
from callsheet.llm.hashing import KeyTable, unpack_bits, pack_bits
from callsheet.llm.words import Words
from callsheet.sources.scratch import keeping_last_table

_BLOCKS, _BLOCK_BITS = 4, 16
_MATCH_SCHEMA = pa.schema(
    [("item_id", pa.int64()), ("similarity", pa.float64()), ("first_word", pa.int64())]
)


@dataclass(frozen=True)
class OverlapConfig:
    """Match thresholds and search settings for contamination detection.

    At similarity 0.8, fingerprints differ in about ten bits and exceed ``radius`` about 0.1% of the
    time. ``index_bytes`` of benchmark text are indexed and broadcast at a time; a larger benchmark
    requires more passes over the documents.
    """

    shingle_words: int = 5
    min_similarity: float = 0.8
    radius: int = 19
    index_bytes: int = 16 * 2**20


@functools.cache
def _bit_flip_masks(max_bits: int) -> np.ndarray:
    masks = np.arange(2**_BLOCK_BITS, dtype=np.uint64)
    return masks[np.bitwise_count(masks) <= max_bits]


def _compute_block_keys(fingerprints: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Return one key per fingerprint and block, packing the size, block index and block value."""
    blocks = np.arange(_BLOCKS, dtype=np.uint64)
    values = (fingerprints[:, None] >> blocks * _BLOCK_BITS) % 2**_BLOCK_BITS
    return (sizes.astype(np.uint64)[:, None] * _BLOCKS + blocks) << _BLOCK_BITS | values


class HammingIndex:
    """Index for Hamming-radius search among fingerprints of the same size class."""

    def __init__(self, fingerprints: np.ndarray, sizes: np.ndarray):
        self._prints = fingerprints
        self._blocks = KeyTable(_compute_block_keys(fingerprints, sizes).ravel())

    def within(self, fingerprint: np.uint64, size: int, radius: int) -> np.ndarray:
        """Return the indices of the fingerprints that differ in at most ``radius`` bits."""
        keys = _compute_block_keys(np.array([fingerprint]), np.array([size]))
        _, entries = self._blocks.find(
            (keys.T ^ _bit_flip_masks(radius // _BLOCKS)).ravel()
        )
        candidates = np.unique(entries // _BLOCKS)
        return candidates[
            np.bitwise_count(self._prints[candidates] ^ fingerprint) <= radius
        ]


class _Shingles:
    """Shingles for a batch of texts, indexed by the position of their first word."""

    def __init__(self, words: Words, width: int):
        self.words, self.width = words, width
        self.hashes = words.run_hashes(width)
        self.is_whole = words.run_is_whole(width)
        byte_offsets = np.append(0, np.cumsum(words.lengths))
        self.weights = byte_offsets[width:] - byte_offsets[:-width]
        self.firsts = words.offsets[:-1]
        self.counts = words.counts - width + 1

    def fingerprint(self, start: int, count: int) -> np.uint64:
        weights = self.weights[start : start + count]
        return pack_bits(
            2 * weights @ unpack_bits(self.hashes[start : start + count])
            > weights.sum()
        )

    def weighed(self, start: int, count: int) -> Counter:
        words = self.words.between(start, start + count + self.width - 1)
        weights = Counter()
        for offset, weight in enumerate(self.weights[start : start + count].tolist()):
            weights[b" ".join(words[offset : offset + self.width])] += weight
        return weights


def _rolling_sums(values: np.ndarray, window_size: int) -> np.ndarray:
    prefix_sums = np.insert(np.cumsum(values), 0, 0)
    return prefix_sums[window_size:] - prefix_sums[:-window_size]


class _BenchmarkIndex:
    """Index of benchmark items with ``width``-word shingles. Item *size* is the shingle count."""

    def __init__(self, items: pa.Table, width: int, config: OverlapConfig):
        self.rule = config
        self.ids = items["item_id"].to_pylist()
        self.items = shingles = _Shingles(Words.normalized(items["text"]), width)
        fingerprints = map(shingles.fingerprint, shingles.firsts, shingles.counts)
        self.prints = HammingIndex(
            np.fromiter(fingerprints, np.uint64), shingles.counts
        )
        complete = np.flatnonzero(shingles.is_whole)
        sizes = shingles.counts[shingles.words.owners[complete]]
        hashes, sizes = np.unique(
            [shingles.hashes[complete], sizes.astype(np.uint64)], axis=1
        )
        self.known = KeyTable(hashes)
        self.known_sizes = sizes.astype(np.int64)
        weights = np.bincount(
            shingles.words.owners[complete], shingles.weights[complete]
        )
        self.lightest = np.full(shingles.counts.max() + 1, np.inf)
        np.minimum.at(self.lightest, shingles.counts, weights)

    def _windows(self, shingles: _Shingles) -> Iterator[tuple[int, int, int, float]]:
        """Yield (text index, item size, first shingle, similarity upper bound) per candidate window.

        For each text and item size, windows are ordered by descending upper bound. Windows with the
        same shingles are deduplicated, keeping the first.
        """
        hits, entries = self.known.find(shingles.hashes)
        hits, sizes = (
            hits[shingles.is_whole[hits]],
            self.known_sizes[entries[shingles.is_whole[hits]]],
        )
        group_keys = shingles.words.owners[hits] * len(self.lightest) + sizes
        group_keys, hit_groups = np.unique(group_keys, return_inverse=True)
        group_texts, group_sizes = np.divmod(group_keys, len(self.lightest))
        group_bounds = (
            np.bincount(hit_groups, shingles.weights[hits]) / self.lightest[group_sizes]
        )
        for group in np.flatnonzero(group_bounds >= self.rule.min_similarity):
            text_idx = group_texts[group]
            size = group_sizes[group]
            offset = shingles.firsts[text_idx]
            count = shingles.counts[text_idx]
            weights = shingles.weights[offset : offset + count]
            is_hit = np.zeros(count, bool)
            is_hit[hits[hit_groups == group] - offset] = True
            intersection = _rolling_sums(weights * is_hit, min(size, count))
            union = np.maximum(
                _rolling_sums(weights, min(size, count)), self.lightest[size]
            )
            bounds = intersection / union
            starts = np.flatnonzero(bounds >= self.rule.min_similarity)
            window_hashes = _rolling_sums(
                shingles.hashes[offset : offset + count], min(size, count)
            )
            starts = starts[np.unique(window_hashes[starts], return_index=True)[1]]
            for start in starts[np.lexsort((starts, -bounds[starts]))]:
                yield text_idx, size, offset + start, bounds[start]

    def search(self, words: Words) -> dict[tuple, tuple]:
        """Map (text index, item id) to (similarity, first word) of the earliest best window."""
        shingles = _Shingles(words, self.items.width)
        best_matches = {}
        get_item_weights = functools.lru_cache(maxsize=16)(self.items.weighed)

        def is_better_match(pair: tuple, similarity: float, first_word: int) -> bool:
            best_similarity, best_first_word = best_matches.get(
                pair, (self.rule.min_similarity, math.inf)
            )
            return (similarity, -first_word) > (best_similarity, -best_first_word)

        for text_idx, size, start, bound in self._windows(shingles):
            window, first_word = (
                start,
                min(size, shingles.counts[text_idx]),
            ), start - shingles.firsts[text_idx]
            for item_idx in self.prints.within(
                shingles.fingerprint(*window), size, self.rule.radius
            ):
                pair = text_idx, self.ids[item_idx]
                if not is_better_match(pair, bound, first_word):
                    continue
                window_weights = shingles.weighed(*window)
                item_weights = get_item_weights(self.items.firsts[item_idx], size)
                intersection = (window_weights & item_weights).total()
                similarity = intersection / (
                    window_weights.total() + item_weights.total() - intersection
                )
                if is_better_match(pair, similarity, first_word):
                    best_matches[pair] = similarity, first_word
        return best_matches


def _build_indexes(items: pa.Table, config: OverlapConfig) -> list[_BenchmarkIndex]:
    widths = np.minimum(Words.normalized(items["text"]).counts, config.shingle_words)
    distinct_widths = sorted(set(widths.tolist()) - {0})
    return [
        _BenchmarkIndex(items.filter(widths == width), width, config)
        for width in distinct_widths
    ]


def _scan_for_matches(batches: Batches, indexes: Broadcast) -> Batches:
    for batch in rebatch_by_text_size(batches):
        words = Words.normalized(batch["text"])
        for index in indexes.value:
            if best_matches := index.search(words):
                row_indices, *columns = zip(
                    *(pair + window for pair, window in best_matches.items())
                )
                matches = pa.record_batch(columns, schema=_MATCH_SCHEMA)
                yield matches.add_column(
                    0, "key", batch["key"].take(pa.array(row_indices))
                )


def _find_matches(
    documents: DataFrame, benchmark: DataFrame, config: OverlapConfig
) -> DataFrame:
    """Return ``(key, item_id, similarity, first_word)`` without shuffling the documents."""
    if not 0 < config.min_similarity <= 1 or config.shingle_words < 1:
        raise ValueError(
            "min_similarity must lie between 0 and 1, and shingle_words be positive."
        )
    items = benchmark.select(F.col("item_id").cast("long"), sanitize_text()).distinct()
    (total_bytes,) = items.agg(F.sum(F.octet_length("text") + 8)).first()
    num_passes = math.ceil((total_bytes or 1) / config.index_bytes)
    texts = documents.select(document_key(), sanitize_text())
    key_type = texts.schema["key"].dataType.simpleString()

    def run_pass(pass_number: int) -> DataFrame:
        shard = items.where(
            F.pmod(F.xxhash64("item_id", "text"), F.lit(num_passes)) == pass_number
        )
        indexes = documents.sparkSession.sparkContext.broadcast(
            _build_indexes(shard.toArrow(), config)
        )
        schema = f"key {key_type}, item_id long, similarity double, first_word long"
        matches = store(
            texts.mapInArrow(
                functools.partial(_scan_for_matches, indexes=indexes), schema
            )
        )
        indexes.destroy()
        return matches

    return functools.reduce(DataFrame.union, map(run_pass, range(num_passes)))


def contamination_report(
    documents: DataFrame, benchmark: DataFrame, config: OverlapConfig = OverlapConfig()
) -> DataFrame:
    """Return ``(doc_id, contaminated, matches)`` for every input row.

    ``benchmark`` has columns ``(item_id, text)``. ``matches`` is sorted by ``item_id`` and holds
    the ``similarity`` and ``first_word`` of the best window for each matched item; ties go to the
    earliest window. A document shorter than an item is treated as one window, and an item shorter
    than a shingle as one shingle. Null texts and texts without words never match, on either side.
    Duplicate items count once, and null ids are treated like any other id.
    """
    match = F.struct("item_id", "similarity", "first_word")
    matches = _find_matches(documents, benchmark, config).groupBy("key")
    matches = matches.agg(F.sort_array(F.collect_set(match)).alias("matches"))
    return (
        documents.select(document_key())
        .join(matches, "key", "left")
        .select(
            "key.doc_id",
            F.col("matches").isNotNull().alias("contaminated"),
            F.coalesce("matches", F.array()).alias("matches"),
        )
    )


@keeping_last_table()
def drop_contaminated(
    documents: DataFrame, benchmark: DataFrame, config: OverlapConfig = OverlapConfig()
) -> DataFrame:
    """Drop the rows that :func:`contamination_report` flags, preserving all columns."""
    keys_and_count = store_and_count(
        _find_matches(documents, benchmark, config).select("key").distinct()
    )
    keyed_documents = documents.select(document_key(), F.struct("*").alias("row"))
    return anti_join_keys(keyed_documents, *keys_and_count, "key").select("row.*")
