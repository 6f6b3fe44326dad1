"""Score documents with a neural language model trained on the corpus itself.

A text is tokenized into ASCII-lowercased words followed by an end token. The network predicts
*symbols*: each of the most frequent tokens has its own, and all other tokens are grouped into
classes by their two-byte suffix. A token's probability within its class is derived from its exact
count. The vocabulary is therefore unbounded, while all broadcast data has a fixed maximum size.
"""

import copy
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from callsheet.llm.batches import (
    Batches,
    to_utf8_bytes,
    rebatch_by_text_size,
    sanitize_text,
)
from callsheet.llm.grouping import store
from callsheet.llm.log_bilinear import CONTEXT, LogBilinear
from callsheet.llm.words import Words
from callsheet.operators.skew import salted_join

# End-of-text token. It cannot collide with a word because words are lowercased.
END = b"END"
_SMOOTHING = 0.5
_SUFFIX_SLOTS = 2**16
_SHORT_TOKEN_BYTES = 48
# Each batch lookup scans all frequent tokens, so batches are larger here than elsewhere.
_SLICE_BYTES = 2**21


class _TokenBatch:
    """Dictionary-encoded tokens of a text batch: ``distinct`` tokens and a code per occurrence."""

    def __init__(self, texts: pa.Array):
        self.words = Words(
            [b"%b %b" % (text.lower(), END) for text in to_utf8_bytes(texts)]
        )
        encoded = self.words.to_arrow().dictionary_encode()
        self.distinct = encoded.dictionary
        self.codes = encoded.indices.to_numpy()
        offsets = np.frombuffer(
            self.distinct.buffers()[1], np.int32, len(self.distinct) + 1
        )
        data = np.frombuffer(self.distinct.buffers()[2], np.uint8)
        last_byte, prev_byte = (data[offsets[1:] - i].astype(np.int32) for i in (1, 2))
        self.endings = last_byte + 256 * prev_byte * (np.diff(offsets) > 1)

    def find(self, tokens: pa.Array) -> np.ndarray:
        """Return the index of each distinct token in ``tokens``, or -1 if it is absent."""
        return pc.index_in(self.distinct, tokens).fill_null(-1).to_numpy()

    def sum_by_text(self, values: np.ndarray) -> np.ndarray:
        """Sum per-token values for each text. Relies on every text having at least one token."""
        return np.add.reduceat(
            values, self.words.offsets[:-1], dtype=np.result_type(values, int)
        )


@dataclass(frozen=True)
class _SymbolTable:
    """Symbol ids: one for each of ``tokens``, followed by the suffix classes in ``by_ending``.

    ``mass`` is the smoothed count of each symbol's tokens. Each class also reserves mass for one
    unseen token.
    """

    tokens: pa.Array
    by_ending: np.ndarray
    mass: np.ndarray

    def examples(self, tokens: _TokenBatch) -> tuple[np.ndarray, np.ndarray]:
        """Return each token's context and target symbols. Contexts are left-padded with ``END``."""
        token_ids = tokens.find(self.tokens)
        targets = np.where(token_ids >= 0, token_ids, self.by_ending[tokens.endings])[
            tokens.codes
        ]
        positions = np.arange(len(targets)) - tokens.words.offsets[tokens.words.owners]
        lags = range(CONTEXT, 0, -1)
        context_columns = [
            np.where(positions < lag, targets[-1], np.roll(targets, lag))
            for lag in lags
        ]
        return np.column_stack(context_columns), targets


@dataclass(frozen=True)
class LanguageModel:
    """A trained network and the ``(token, count)`` table of its ``n_tokens`` training tokens."""

    counts: DataFrame
    n_tokens: int
    n_distinct: int
    frequent: pa.RecordBatch
    symbols: _SymbolTable
    network: LogBilinear


def _count_tokens(batches: Batches) -> Batches:
    for batch in rebatch_by_text_size(batches, _SLICE_BYTES):
        tokens = _TokenBatch(batch["text"])
        counts = np.bincount(tokens.codes)
        yield pa.record_batch(
            {"token": tokens.distinct, "ending": tokens.endings, "count": counts}
        )


def _build_symbol_table(
    frequent: pa.RecordBatch, suffix_counts: pa.Table, symbols: int
) -> _SymbolTable:
    """Assign half the symbols to the top tokens and the rest to the other tokens' top suffixes."""
    top_tokens = frequent.sort_by([("count", "descending"), ("token", "ascending")])[
        : symbols // 2
    ]
    token_mass = top_tokens["count"].to_numpy() + _SMOOTHING
    suffixes, counts, n_distinct = (
        column.to_numpy() for column in suffix_counts.columns
    )
    mass = np.zeros(_SUFFIX_SLOTS)
    mass[suffixes] = counts + _SMOOTHING * n_distinct
    np.subtract.at(mass, top_tokens["ending"].to_numpy(), token_mass)
    top_suffixes = np.argsort(-mass, kind="stable")[
        : min((symbols - 1) // 2, np.count_nonzero(mass))
    ]
    classes = np.full(_SUFFIX_SLOTS, len(top_suffixes))
    classes[top_suffixes] = np.arange(len(top_suffixes))
    class_mass = np.bincount(classes, mass) + _SMOOTHING
    tokens = pa.array(top_tokens["token"].to_pylist(), pa.string())
    return _SymbolTable(
        tokens, classes + len(top_tokens), np.append(token_mass, class_mass)
    )


def _train_partition(batches: Batches, model: Broadcast, round_number: int) -> Batches:
    symbols = model.value[0]
    network = copy.deepcopy(model.value[1])
    rng = np.random.default_rng([round_number, TaskContext.get().partitionId()])
    n_tokens = 0
    for batch in rebatch_by_text_size(batches, _SLICE_BYTES):
        contexts, targets = symbols.examples(_TokenBatch(batch["text"]))
        network.train(contexts, targets, rng)
        n_tokens += len(targets)
    if n_tokens:
        state = network.state.ravel()
        weights = np.full(len(state), n_tokens)
        yield pa.record_batch(
            {"slot": np.arange(len(state)), "value": state, "weight": weights}
        )


def _train_round(
    texts: DataFrame, symbols: _SymbolTable, network: LogBilinear, round_number: int
) -> None:
    """Train a copy of ``network`` per partition, then set its state to the token-weighted mean."""
    model = texts.sparkSession.sparkContext.broadcast((symbols, network))
    train = partial(_train_partition, model=model, round_number=round_number)
    mean_state = (
        texts.mapInArrow(train, "slot long, value float, weight long")
        .groupBy("slot")
        .agg((F.sum(F.col("value") * F.col("weight")) / F.sum("weight")).alias("value"))
        .toArrow()
    )
    model.destroy()
    if len(mean_state):
        network.state[:] = (
            mean_state.sort_by("slot")["value"].to_numpy().reshape(network.state.shape)
        )


def train_language_model(
    documents: DataFrame,
    symbols: int = 1024,
    dimensions: int = 16,
    rounds: int = 3,
    max_frequent_tokens: int = 2**21,
) -> LanguageModel:
    """Count all tokens in the documents and train the network for one epoch.

    Rows are split into ``rounds`` shards, and the per-partition networks are averaged after each
    round. Null text is treated as empty, and duplicate rows are counted separately. Counts of short
    tokens with a relative frequency above ``1 / max_frequent_tokens`` are broadcast for scoring, so
    fewer than ``max_frequent_tokens`` are broadcast; all other counts are looked up with a join.
    """
    texts = documents.select("doc_id", sanitize_text())
    counts = store(
        texts.select("text")
        .mapInArrow(_count_tokens, "token string, ending int, count long")
        .groupBy("token", "ending")
        .agg(F.sum("count").alias("count"))
    )
    suffix_counts = counts.groupBy("ending").agg(F.sum("count"), F.count("*")).toArrow()
    n_tokens, n_distinct = (
        int(column.to_numpy().sum()) for column in suffix_counts.columns[1:]
    )
    is_frequent = F.col("count") > n_tokens // max_frequent_tokens
    frequent = counts.where(
        is_frequent & (F.octet_length("token") <= _SHORT_TOKEN_BYTES)
    ).toArrow()
    frequent = pa.record_batch(
        [column.combine_chunks() for column in frequent], frequent.column_names
    )

    symbol_table = _build_symbol_table(frequent, suffix_counts, symbols)
    network = LogBilinear(symbol_table.mass, dimensions)
    for round_number in range(rounds):
        shard = texts.where(F.pmod(F.xxhash64("doc_id"), F.lit(rounds)) == round_number)
        _train_round(shard.select("text"), symbol_table, network, round_number)
    return LanguageModel(
        counts.drop("ending"), n_tokens, n_distinct, frequent, symbol_table, network
    )


def _score_texts(batches: Batches, model: Broadcast) -> Batches:
    """Yield partial scores from broadcast data, plus the ``rare`` tokens that still need counts."""
    frequent, symbols, network = model.value
    log_counts = np.append(np.log10(frequent["count"].to_numpy() + _SMOOTHING), 0)
    for batch in rebatch_by_text_size(batches, _SLICE_BYTES):
        tokens = _TokenBatch(batch["text"])
        contexts, targets = symbols.examples(tokens)
        log_per_count = (
            network.log_probabilities(contexts, targets) - np.log(symbols.mass)[targets]
        )
        frequent_indices = tokens.find(frequent["token"])[tokens.codes]
        n_rare = tokens.sum_by_text(frequent_indices < 0)
        rare_tokens = tokens.distinct.take(tokens.codes[frequent_indices < 0])
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "n_tokens": tokens.words.counts,
                "n_known": tokens.words.counts - n_rare,
                "log_counts": tokens.sum_by_text(log_counts[frequent_indices]),
                "log_per_count": tokens.sum_by_text(log_per_count) / np.log(10),
                "rare": pa.ListArray.from_arrays(
                    np.append(0, np.cumsum(n_rare)), rare_tokens
                ),
            }
        )


def _log_smoothed_count(count: Column) -> Column:
    return F.log10(F.zeroifnull(count) + _SMOOTHING)


def score_documents(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """Return ``(doc_id, n_tokens, n_known, base_score, score)`` for every row, regardless of id.

    ``score`` is the log10 probability of the whole text under the model, and ``base_score`` is that
    under a unigram model with add-0.5 smoothing. ``n_known`` counts the tokens seen in training. A
    null or empty text has only the end token. A model trained on an empty corpus scores 0.
    """
    sc = documents.sparkSession.sparkContext
    broadcast_model = sc.broadcast((model.frequent, model.symbols, model.network))
    partial_scores = store(
        documents.select(F.col("doc_id").cast("long"), sanitize_text())
        .mapInArrow(
            partial(_score_texts, model=broadcast_model),
            "doc_id long, n_tokens long, n_known long,"
            " log_counts double, log_per_count double, rare array<string>",
        )
        .withColumn("row", F.monotonically_increasing_id())
    )
    # Salt the join: a token that was rare in training may be a hot key in the scored texts.
    rare_tokens = partial_scores.select("row", F.explode("rare").alias("token"))
    rare_scores = (
        salted_join(rare_tokens, model.counts, "token", ["row"], "left")
        .groupBy("row")
        .agg(
            F.count("count").alias("known"),
            F.sum(_log_smoothed_count(F.col("count"))).alias("logs"),
        )
    )
    log_counts = F.col("log_counts") + F.zeroifnull("logs")
    log_total = _log_smoothed_count(
        F.lit(model.n_tokens + _SMOOTHING * model.n_distinct)
    )
    return partial_scores.join(rare_scores, "row", "left").select(
        "doc_id",
        "n_tokens",
        (F.col("n_known") + F.zeroifnull("known")).alias("n_known"),
        (log_counts - F.col("n_tokens") * log_total).alias("base_score"),
        (log_counts + F.col("log_per_count")).alias("score"),
    )
