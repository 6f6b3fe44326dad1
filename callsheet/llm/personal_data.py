"""PII detection and masking with a conditional random field (CRF) over word-shape features.

Regular expressions match the standard formats. The CRF also tags every line of every text, adding
formats learned from a small labelled dataset, such as local phone numbers and obfuscated addresses.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from callsheet.llm.batches import Batches, rebatch_by_text_size, sanitize_text
from callsheet.llm.crf import Crf
from callsheet.llm.personal_patterns import (
    PII_KINDS,
    Span,
    passes_validation,
    pattern_spans,
)
from callsheet.llm.word_shapes import FEATURE_SLOTS, Tokens

SPANS_SQL_TYPE = "array<struct<kind: string, start: long, end: long>>"
_SPANS_ARROW_TYPE = pa.list_(
    pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())])
)
# Decoding takes one step per token of a batch's longest line, so use larger batches than elsewhere.
_SLICE_BYTES = 2**20


@dataclass(frozen=True)
class Tagger:
    """A CRF tagger with BIO labels: 0 is O, and kind ``k`` uses 2k + 1 for B and 2k + 2 for I."""

    kinds: tuple[str, ...]
    field: Crf

    def spans(self, texts: Sequence[str]) -> list[list[Span]]:
        """Return each text's ``(kind, start, end)`` spans, Viterbi-decoded line by line."""
        tokens = Tokens(texts)
        labels = self.field.decode(tokens.features(), tokens.line_lengths)
        first_tokens = np.flatnonzero(labels % 2)
        boundaries = np.append(
            np.flatnonzero((labels == 0) | (labels % 2 == 1)), len(labels)
        )
        last_tokens = boundaries[np.searchsorted(boundaries, first_tokens, "right")] - 1
        text_indices = np.searchsorted(
            tokens.text_starts[1:-1], tokens.starts[first_tokens], "right"
        )
        spans_by_text = [[] for _ in texts]
        for text_idx, first, last in zip(text_indices, first_tokens, last_tokens):
            bounds = (
                np.array([tokens.starts[first], tokens.ends[last]])
                - tokens.text_starts[text_idx]
            )
            start, end = bounds.clip(0, len(texts[text_idx])).tolist()
            spans_by_text[text_idx].append((self.kinds[labels[first] // 2], start, end))
        return spans_by_text


def train_tagger(labelled_df: DataFrame, max_rows: int = 5000) -> Tagger:
    """Train a tagger on short texts and their ``spans`` (``SPANS_SQL_TYPE``, in code points).

    Custom kinds are allowed. At most ``max_rows`` rows, sampled by hash, are collected to the
    driver. Null texts are treated as empty, and spans that are null or have a null field are
    ignored. If there are no spans, the tagger learns nothing.
    """
    sample_df = labelled_df.select(sanitize_text(), "spans").orderBy(
        F.xxhash64("text", "spans")
    )
    rows = sample_df.take(max_rows)
    annotations = [
        (row_idx, *span)
        for row_idx, row in enumerate(rows)
        for span in row.spans or ()
        if span and None not in tuple(span)
    ]
    kinds = (
        *PII_KINDS,
        *sorted({kind for _, kind, _, _ in annotations} - set(PII_KINDS)),
    )

    tokens = Tokens([row.text for row in rows])
    labels = np.zeros(len(tokens.starts), np.int64)
    for row_idx, kind, start, end in sorted(annotations, key=lambda span: span[2]):
        char_start, char_end = tokens.text_starts[row_idx] + np.clip(
            [start, end], 0, len(rows[row_idx].text)
        )
        token_start = tokens.ends.searchsorted(char_start, "right")
        token_end = tokens.starts.searchsorted(char_end)
        if token_start < token_end and not labels[token_start:token_end].any():
            labels[token_start:token_end] = 2 * kinds.index(kind) + 2
            labels[token_start] -= 1

    prev_label, next_label = np.indices((2 * len(kinds) + 1,) * 2)
    is_inside = (next_label > 0) & (next_label % 2 == 0)
    forbidden = is_inside & (prev_label != next_label) & (prev_label != next_label - 1)
    weights = np.zeros((FEATURE_SLOTS, len(forbidden)), np.float32)
    crf = Crf(weights, np.where(forbidden, -np.inf, 0).astype(np.float32))
    crf.fit(tokens.features(), tokens.line_lengths, labels)
    return Tagger(kinds, crf)


def _merge_spans(
    text: str, regex_spans: list[Span], crf_spans: list[Span], kinds: tuple
) -> list[Span]:
    """Return the regex spans plus any valid CRF spans that they do not fully cover."""
    if not crf_spans:
        return regex_spans
    covered = np.zeros(len(text), bool)
    for _, start, end in regex_spans:
        covered[start:end] = True
    extra_spans = [
        (kind, start, end)
        for kind, start, end in crf_spans
        if not covered[start:end].all() and passes_validation(kind, text[start:end])
    ]
    return sorted(
        regex_spans + extra_spans, key=lambda span: (kinds.index(span[0]), *span[1:])
    )


def _mask_spans(text: str, spans: list[Span]) -> str:
    pieces, cursor = [], 0
    for kind, start, end in sorted(spans, key=lambda span: span[1]):
        if start >= cursor:
            pieces += text[cursor:start], f"<{kind}>"
        cursor = max(cursor, end)
    return "".join([*pieces, text[cursor:]])


def _detect_spans(batches: Batches, shared: Broadcast, masked: bool) -> Batches:
    tagger = shared.value
    for batch in rebatch_by_text_size(batches, _SLICE_BYTES):
        texts = batch["text"].to_pylist()
        regex_spans = list(map(pattern_spans, texts))
        spans = [
            _merge_spans(*args, tagger.kinds)
            for args in zip(texts, regex_spans, tagger.spans(texts))
        ]
        columns = {
            "doc_id": batch["doc_id"],
            "pattern_spans": pa.array(regex_spans, _SPANS_ARROW_TYPE),
            "spans": pa.array(spans, _SPANS_ARROW_TYPE),
        }
        if masked:
            columns["masked"] = list(map(_mask_spans, texts, spans))
        yield pa.record_batch(columns)


def find_personal_data(
    documents: DataFrame, tagger: Tagger, masked: bool = False
) -> DataFrame:
    """Return ``(doc_id, pattern_spans, spans)`` for every input row, in one pass without a shuffle.

    ``spans`` holds the ``pattern_spans`` plus those added by the tagger, sorted by kind and start.
    Offsets are in code points with an exclusive end, and spans may overlap. A null text is treated
    as empty and has no spans. If ``masked`` is true, a ``masked`` column holds the text with each
    run of overlapping spans replaced by the kind of its first span, such as ``<email>``.
    """
    broadcast_tagger = documents.sparkSession.sparkContext.broadcast(tagger)
    schema = f"doc_id long, pattern_spans {SPANS_SQL_TYPE}, spans {SPANS_SQL_TYPE}"
    return documents.select(F.col("doc_id").cast("long"), sanitize_text()).mapInArrow(
        partial(_detect_spans, shared=broadcast_tagger, masked=masked),
        schema + (", masked string" if masked else ""),
    )
