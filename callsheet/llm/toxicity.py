"""Toxicity scoring trained on confirmed toxic texts and unlabelled texts.

Moderation yields texts known to be toxic but very few known to be clean, so the classifier is
trained with positive-unlabelled (PU) learning. Its features (``cues``) are words and word prefixes
that are much more frequent in the toxic examples. Prefixes generalize across forms of a word.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from callsheet.llm import pu_learning
from callsheet.llm.batches import (
    Batches,
    map_texts,
    rebatch_by_text_size,
    sanitize_text,
)
from callsheet.llm.grouping import store
from callsheet.llm.hashing import KeyTable, mix64
from callsheet.llm.words import Words
from callsheet.sources.scratch import release_materialized

THRESHOLD = 0.5
_PREFIX_LENGTHS = range(4, 9)
# Feature counts are normalized by length so that chance matches do not accumulate in long texts.
# This smoothing term is added to every length so that one match in a short text is not an outlier.
_PADDING_WORDS = 200


def _extract_features(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Return the text index and hash of every word and word prefix."""
    text_indices = [words.owners]
    hashes = [words.hashes]
    for prefix_length in _PREFIX_LENGTHS:
        word_indices = np.flatnonzero(words.lengths >= prefix_length)
        text_indices.append(words.owners[word_indices])
        hashes.append(mix64(words.heads[word_indices] << (64 - 8 * prefix_length)))
    return np.concatenate(text_indices), np.concatenate(hashes)


def _compute_feature_rates(texts: pa.Array, features: np.ndarray) -> np.ndarray:
    """Return a matrix of length-normalized feature counts, with one row per text."""
    words = Words.normalized(texts)
    text_indices, hashes = _extract_features(words)
    matches, columns = KeyTable(features).find(hashes)
    rates = np.zeros((len(texts), len(features)), np.float32)
    np.add.at(rates, (text_indices[matches], columns), 1)
    rates /= 1 + words.counts[:, None] / _PADDING_WORDS
    return rates


@dataclass(frozen=True)
class ToxicityModel:
    """A linear classifier with one weight per feature hash in ``cues``, plus a bias."""

    cues: np.ndarray
    weights: np.ndarray
    bias: float

    def score(self, text: Column | str = "text") -> Column:
        """Score the full text from 0 to 1. Null or empty text is scored as having no features."""

        def score_batch(texts: pa.Array) -> pa.Array:
            margins = (_compute_feature_rates(texts, self.cues) * self.weights).sum(
                axis=1
            ) + self.bias
            return pa.array(pu_learning.sigmoid(margins))

        return map_texts(score_batch, text, "double")


def _sample_ids(ids: DataFrame, sample_size: int, is_positive: bool) -> DataFrame:
    distinct_ids = (
        ids.select("doc_id", F.lit(is_positive).alias("is_positive"))
        .dropna()
        .distinct()
    )
    return distinct_ids.orderBy(F.xxhash64("doc_id", "is_positive"), "doc_id").limit(
        sample_size
    )


def _count_document_frequencies(batches: Batches) -> Batches:
    for batch in rebatch_by_text_size(batches):
        text_indices, hashes = _extract_features(Words.normalized(batch["text"]))
        occurrences = pa.table({"text": text_indices, "feature": hashes.view(np.int64)})
        occurrences = occurrences.group_by(
            ["text", "feature"], use_threads=False
        ).aggregate([])
        is_positive = batch["is_positive"].take(occurrences["text"])
        yield from occurrences.drop("text").append_column(
            "is_positive", is_positive
        ).to_batches()


def _select_features(
    examples: DataFrame, prior: float, max_features: int
) -> np.ndarray:
    """Select the features with the strongest evidence of being frequent only in toxic texts."""
    is_positive = F.col("is_positive")
    counts = F.count_if(is_positive).alias("toxic"), F.count_if(~is_positive).alias(
        "any"
    )
    toxic_count, unlabelled_count = examples.agg(*counts).first()
    lift = (
        F.col("toxic")
        / max(toxic_count, 1)
        / ((F.col("any") + 1) / (unlabelled_count + 1))
    )
    # Lift is 1 for a neutral feature and 1 / prior for a feature found only in toxic texts.
    top_features = (
        examples.mapInArrow(
            _count_document_frequencies, "feature long, is_positive boolean"
        )
        .groupBy("feature")
        .agg(*counts)
        .where((F.col("toxic") >= 3) & (lift >= math.sqrt(1 / prior)))
        .orderBy((F.col("toxic") * F.log(lift)).desc(), "feature")
        .take(max_features)
    )
    return np.array([row.feature for row in top_features], np.int64).view(np.uint64)


def _collect_training_data(
    examples: DataFrame, features: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Collect feature rates and labels in a deterministic order, transferring only nonzero rates."""

    def compute_sparse_rates(texts: pa.Array) -> pa.Array:
        rates = _compute_feature_rates(texts, features)
        rows, columns = np.nonzero(rates)
        offsets = rows.searchsorted(np.arange(len(texts) + 1))
        return pa.MapArray.from_arrays(offsets, columns, rates[rows, columns])

    sparse_rates = map_texts(compute_sparse_rates, "text", "map<long, float>").alias(
        "cues"
    )
    rows = sorted(examples.select("doc_id", "is_positive", sparse_rates).collect())
    rates = np.zeros((len(rows), len(features)), np.float32)
    for row_rates, row in zip(rates, rows):
        row_rates[list(row.cues)] = list(row.cues.values())
    return rates, np.array([row.is_positive for row in rows], bool)


def train_toxicity(
    documents: DataFrame,
    confirmed: DataFrame,
    prior: float,
    max_confirmed: int = 4000,
    max_unlabelled: int = 16000,
    max_features: int = 512,
) -> ToxicityModel:
    """Train with the ``confirmed`` toxic ids as positives and all ``documents`` as unlabelled data.

    ``prior`` is the estimated fraction of toxic documents. At most ``max_confirmed`` positive and
    ``max_unlabelled`` unlabelled ids are sampled by a hash of ``doc_id``, and up to
    ``max_features`` values per example are collected to the driver. Duplicate ids are reduced to
    their lexicographically smallest text, and null ids are ignored. Without confirmed examples,
    every text scores near 0.
    """
    if not 0 < prior < 1:
        raise ValueError("prior must lie between 0 and 1.")
    positive_ids = confirmed.select("doc_id").join(
        documents.select("doc_id"), "doc_id", "left_semi"
    )
    sampled_ids = _sample_ids(positive_ids, max_confirmed, True).union(
        _sample_ids(documents, max_unlabelled, False)
    )
    examples = store(
        documents.select("doc_id", sanitize_text())
        .join(F.broadcast(sampled_ids), "doc_id")
        .groupBy("doc_id", "is_positive")
        .agg(F.min("text").alias("text"))
    )
    features = _select_features(examples, prior, max_features)
    rates, is_positive = _collect_training_data(examples, features)
    release_materialized(examples)
    return ToxicityModel(features, *pu_learning.fit(rates, is_positive, prior))


def train_from_labels(documents: DataFrame, labels: DataFrame) -> ToxicityModel:
    """Run :func:`train_toxicity` with ``(doc_id, toxic)`` labels for a random sample of the corpus.

    Rows labelled 1 are the confirmed examples. Rows labelled 0 are used only to estimate the prior,
    and nulls are ignored. An id with multiple labels is toxic if any of them is 1.
    """
    doc_labels = labels.select("doc_id", "toxic").dropna().groupBy("doc_id")
    doc_labels = doc_labels.agg(F.max(F.col("toxic") == 1).alias("toxic"))
    toxic_count, labelled_count = doc_labels.agg(
        F.count_if("toxic"), F.count("*")
    ).first()
    return train_toxicity(
        documents, doc_labels.where("toxic"), (toxic_count + 0.1) / (labelled_count + 1)
    )


def drop_toxic(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return the rows that score below ``THRESHOLD``, preserving all columns."""
    return documents.where(model.score("text") < THRESHOLD)
