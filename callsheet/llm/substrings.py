"""Remove long passages that already appear in earlier documents, using relative Lempel-Ziv parsing.

A *window* is a sequence of words of the minimum passage length. Its *anchor* (minimizer) is the
minimum hash of its shorter word n-grams, so identical windows have identical anchors. Consecutive
windows with the same anchor form a *block*, and every block of every document is indexed by its
anchor. Each block is then greedily factorized against all blocks with that anchor from earlier
documents, as only those can contain any of its windows. Long factors become duplicate spans.

Only anchors are shuffled for the whole corpus, about one per eighteen words. Words are fetched only
for blocks whose anchor occurs in multiple documents.
"""

from bisect import bisect_left
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import accumulate, compress, groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from callsheet.llm.batches import (
    Batches,
    to_utf8_bytes,
    rebatch_by_text_size,
    rebatch_by_group,
    sanitize_text,
)
from callsheet.llm.grouping import (
    join_with_prefilter,
    document_key,
    store,
    with_group_aggregates,
)
from callsheet.llm.words import Words
from callsheet.sources.scratch import keeping_last_table, release_materialized

_KEY_SCHEMA = "key struct<doc_id: long, content: long>"
_SPAN_TYPE = pa.struct([("start", pa.int64()), ("end", pa.int64())])
# Repetitive text can keep the same anchor indefinitely, so block length is also capped.
_MAX_WINDOWS_PER_BLOCK = 64
_MAX_BLOCKS_IN_MEMORY = 2**13


def find_long_factors(
    block: bytes, reference: bytes, min_words: int
) -> Iterator[tuple[int, int]]:
    """Yield word ranges covering every run of ``min_words`` words also found in the reference.

    Every word in both inputs must be surrounded by single spaces. The greedy parse repeatedly takes
    the longest match in the reference. A shared run can cross one factor boundary but never two, so
    the runs that cross each boundary are checked as well.
    """
    space_offsets = list(
        accumulate((len(word) + 1 for word in block.split()), initial=0)
    )
    word_count = len(space_offsets) - 1

    def is_unmatched(start: int, end: int) -> bool:
        return block[space_offsets[start] : space_offsets[end] + 1] not in reference

    prev_start = start = 0
    while start < word_count and word_count - prev_start >= min_words:
        if is_unmatched(start, start + 1):
            prev_start = start = start + 1
            continue
        end = (
            bisect_left(
                range(word_count + 1),
                True,
                start + 2,
                key=lambda stop: is_unmatched(start, stop),
            )
            - 1
        )
        if end - start >= min_words:
            yield start, end
        for run_start in range(
            max(prev_start, start - min_words) + 1, min(start, end - min_words + 1)
        ):
            if not is_unmatched(run_start, run_start + min_words):
                yield run_start, run_start + min_words
        prev_start, start = start, end


@dataclass(frozen=True)
class _PassageParser:
    """Executor-side steps for finding duplicate passages of at least ``window`` words."""

    window: int

    def _blocks(self, words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the anchor, start word index and end word index of each block."""
        ngram_size = max(1, self.window // 3)
        anchors, covered = words.run_hashes(ngram_size), 1
        while step := min(covered, self.window - ngram_size + 1 - covered):
            anchors = np.minimum(anchors[:-step], anchors[step:])
            covered = covered + step
        windows = np.flatnonzero(words.run_is_whole(self.window))
        anchors = anchors[windows].view(np.int64)
        is_run_start = np.ones(len(windows), bool)
        is_run_start[1:] = (anchors[1:] != anchors[:-1]) | (
            np.diff(words.owners[windows]) > 0
        )
        offset_in_run = windows - np.maximum.accumulate(windows * is_run_start)
        block_starts = np.flatnonzero(offset_in_run % _MAX_WINDOWS_PER_BLOCK == 0)
        sizes = np.diff(block_starts, append=len(windows)) + self.window - 1
        return (
            anchors[block_starts],
            windows[block_starts],
            windows[block_starts] + sizes,
        )

    def list_anchors(self, batches: Batches) -> Batches:
        for batch in rebatch_by_text_size(batches):
            words = Words(to_utf8_bytes(batch["text"]))
            anchors, starts, _ = self._blocks(words)
            keys = batch["key"].take(words.owners[starts])
            yield pa.record_batch({"anchor": anchors, "key": keys})

    def fetch_blocks(self, batches: Batches) -> Batches:
        for batch in rebatch_by_text_size(batches):
            texts = to_utf8_bytes(batch["text"])
            words, raw_words = Words(texts), b" ".join(texts).split()
            blocks = self._blocks(words)
            is_requested = np.isin(blocks[0], batch["anchors"].flatten().to_numpy())
            anchors, starts, ends = (column[is_requested] for column in blocks)
            text_indices = words.owners[starts]
            block_texts = [
                b" ".join(raw_words[start:end]) for start, end in zip(starts, ends)
            ]
            yield pa.record_batch(
                {
                    "key": batch["key"].take(text_indices),
                    "anchor": anchors,
                    "start": starts - words.offsets[text_indices],
                    "end": ends - words.offsets[text_indices],
                    "text": pa.array(block_texts, pa.string()),
                }
            )

    def _factor_bucket(self, blocks: Iterator[tuple]) -> Iterator[tuple[int, int, int]]:
        reference = b""
        for _, doc_blocks in groupby(blocks, itemgetter(1)):
            padded = {row: b" %b " % text for _, _, row, text in doc_blocks}
            for row, block in padded.items():
                yield from (
                    (row, *span)
                    for span in find_long_factors(block, reference, self.window)
                )
            reference = b"\n".join([reference, *padded.values()])

    def factor(self, batches: Batches) -> Batches:
        for batch in rebatch_by_group(batches, ["anchor"], _MAX_BLOCKS_IN_MEMORY):
            anchors = batch["anchor"].to_pylist()
            doc_ids = batch["key"].field("doc_id").to_pylist()
            blocks = zip(
                anchors, doc_ids, range(len(batch)), to_utf8_bytes(batch["text"])
            )
            buckets = groupby(blocks, itemgetter(0))
            spans = [
                span for _, bucket in buckets for span in self._factor_bucket(bucket)
            ]
            rows, starts, ends = np.array(spans, np.int64).reshape(-1, 3).T
            offsets = batch["start"].to_numpy()[rows]
            keys = batch["key"].take(rows)
            yield pa.record_batch(
                {"key": keys, "start": starts + offsets, "end": ends + offsets}
            )


def _remove_spans(
    text: bytes, spans: list[dict] | None
) -> tuple[int, int, list, bytes]:
    words = text.split()
    if not spans:
        return len(words), 0, [], b" ".join(words)
    keep_mask = np.ones(len(words), bool)
    for span in spans:
        keep_mask[span["start"] : span["end"]] = False
    boundaries = np.flatnonzero(np.diff(keep_mask, prepend=True, append=True)).tolist()
    merged_spans = list(zip(boundaries[::2], boundaries[1::2]))
    return (
        len(words),
        int((~keep_mask).sum()),
        merged_spans,
        b" ".join(compress(words, keep_mask.tolist())),
    )


def _remove_spans_in_batches(batches: Batches) -> Batches:
    for batch in rebatch_by_text_size(batches):
        results = map(
            _remove_spans, to_utf8_bytes(batch["text"]), batch["spans"].to_pylist()
        )
        word_counts, removed_counts, spans, texts = zip(*results)
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "n_words": word_counts,
                "n_removed": removed_counts,
                "spans": pa.array(spans, pa.list_(_SPAN_TYPE)),
                "text": pa.array(texts, pa.string()),
            }
        )


def _flag_duplicate_blocks(blocks: DataFrame) -> DataFrame:
    """Flag exact duplicates of a block in an earlier document. Each is a single factor."""
    aggregates = {"first": (F.min, "key.doc_id")}
    hashed = blocks.withColumn("digest", F.xxhash64("text"))
    with_first_id = with_group_aggregates(
        hashed, ["anchor", "digest"], ["key", "start"], aggregates
    )
    return with_first_id.withColumn(
        "is_copy", F.col("key.doc_id") > F.col("first")
    ).drop("first")


def _filter_shared_anchors(df: DataFrame, salt_columns: list[str]) -> DataFrame:
    """Keep rows whose anchor occurs in multiple documents, adding its row count as ``blocks``."""
    doc_id = F.col("key.doc_id")
    aggregates = {
        "first": (F.min, doc_id),
        "last": (F.max, doc_id),
        "blocks": (F.sum, F.lit(1)),
    }
    is_shared = F.col("first") < F.col("last")
    return with_group_aggregates(
        df, ["anchor"], salt_columns, aggregates, is_shared
    ).drop("first", "last")


def _explode_windows(blocks: DataFrame, window_size: int) -> DataFrame:
    offset = F.col("skip")
    start = F.col("start") + F.col("skip")
    return (
        blocks.withColumn("words", F.split("text", " "))
        .withColumn(
            "skip", F.explode(F.sequence(F.lit(0), F.size("words") - window_size))
        )
        .select(
            "key",
            "anchor",
            start.alias("start"),
            (start + window_size).alias("end"),
            F.slice("words", offset + 1, window_size).alias("text"),
        )
    )


def _find_duplicate_spans(
    texts: DataFrame, parser: _PassageParser, max_bucket_blocks: int
) -> DataFrame:
    """Return ``(key, start, end)`` word ranges found in an earlier document. Ranges may overlap."""
    texts = texts.where(F.col("doc_id").isNotNull())
    anchors = store(
        texts.mapInArrow(parser.list_anchors, f"anchor long, {_KEY_SCHEMA}")
    )
    shared = _filter_shared_anchors(anchors, ["key"]).groupBy("key")
    candidates = join_with_prefilter(
        texts, shared.agg(F.collect_set("anchor").alias("anchors")), "key", "inner"
    )
    release_materialized(anchors)
    schema = f"{_KEY_SCHEMA}, anchor long, start long, end long, text string"
    blocks = store(candidates.mapInArrow(parser.fetch_blocks, schema))
    duplicates = store(
        _flag_duplicate_blocks(blocks).where("is_copy").select("key", "start", "end")
    )
    originals = store(blocks.join(duplicates, ["key", "start"], "left_anti"))
    buckets = store(_filter_shared_anchors(originals, ["key", "start"]))
    release_materialized(blocks, originals)

    is_oversized = F.col("blocks") > max_bucket_blocks
    factors = (
        buckets.where(~is_oversized)
        .repartition("anchor")
        .sortWithinPartitions("anchor", "key.doc_id")
        .mapInArrow(parser.factor, f"{_KEY_SCHEMA}, start long, end long")
    )
    # A single-window block has a long factor only if it is an exact duplicate, which can be
    # detected without collecting the bucket in one task.
    windows = _flag_duplicate_blocks(
        _explode_windows(buckets.where(is_oversized), parser.window)
    )
    return duplicates.union(factors).union(
        windows.where("is_copy").select(*duplicates.columns)
    )


@keeping_last_table()
def remove_repeated_passages(
    documents: DataFrame, min_words: int = 50, max_bucket_blocks: int = 64
) -> DataFrame:
    """Remove duplicate passages, returning ``(doc_id, n_words, n_removed, spans, text)`` per row.

    A word is removed if it is part of a run of ``min_words`` words that also appears in the input
    text of a document with a smaller id. ``spans`` holds the removed word ranges, and ``text`` the
    remaining words joined by single spaces. Words are split on ASCII whitespace and compared
    exactly.

    A null text has no words. Repeats within a document, or between rows with the same id, are kept.
    Rows with a null id are excluded from matching on both sides. At most ``max_bucket_blocks``
    blocks are parsed together; the blocks of a more frequent anchor are split into single windows,
    which gives the same result.
    """
    if min_words < 1:
        raise ValueError("min_words must be positive.")
    texts = documents.select(F.col("doc_id").cast("long"), sanitize_text())
    texts = texts.select("*", document_key())
    spans = _find_duplicate_spans(texts, _PassageParser(min_words), max_bucket_blocks)
    spans_by_key = spans.groupBy("key").agg(
        F.collect_set(F.struct("start", "end")).alias("spans")
    )
    return join_with_prefilter(texts, spans_by_key, "key").mapInArrow(
        _remove_spans_in_batches,
        "doc_id long, n_words long, n_removed long,"
        " spans array<struct<start: long, end: long>>, text string",
    )
