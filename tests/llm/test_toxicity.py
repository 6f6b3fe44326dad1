"""Tests for the PU risk gradients, and for the classifier on held-out texts with synthetic insults."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from callsheet.llm import pu_learning
from callsheet.llm.queries import in_fold, read_table, toxicity_scores
from callsheet.llm.toxicity import drop_toxic, train_from_labels, train_toxicity
from tests.llm.support import documents, edge_case_rows, generate_text
from tests.support import to_multiset, make_df, read_rows


def generate_comment(seed):
    rng = random.Random(seed)
    words = generate_text(seed, 60).split()
    for _ in range(4 if seed % 5 == 0 else 0):
        words.insert(
            rng.randrange(60),
            rng.choice(["Grobbly", "grobbler,", "snarf!", "SNARFISH"]),
        )
    return " ".join(words)


@pytest.fixture(scope="module")
def model(spark):
    # Only a quarter of the toxic comments are labelled positive; the rest are unlabelled.
    corpus_df = documents(
        spark, [(n, generate_comment(n)) for n in range(1000)] + edge_case_rows()
    )
    positives_df = make_df(
        spark, [(n,) for n in [*range(0, 1000, 20), 0, None, -5]], "doc_id bigint"
    )
    return train_toxicity(corpus_df, positives_df, prior=0.2)


@pytest.mark.parametrize("positive_margin", [0.5, 9])
def test_risk_gradients_match_finite_differences_with_non_negative_correction(
    positive_margin,
):
    is_positive, prior = np.arange(12) < 4, 0.3
    margins = np.random.default_rng(0).normal(size=12) + positive_margin * is_positive

    def compute_risks(logits):
        negative_loss = np.logaddexp(0, logits)
        negative_risk = (
            negative_loss[~is_positive].mean()
            - prior * negative_loss[is_positive].mean()
        )
        return np.array(
            [prior * np.logaddexp(0, -logits[is_positive]).mean(), negative_risk]
        )

    is_overfitted = compute_risks(margins)[1] < 0
    assert is_overfitted == (positive_margin == 9)
    gradients = [
        (compute_risks(margins + step) - compute_risks(margins - step)) / 2e-6
        for step in 1e-6 * np.eye(12)
    ]
    expected = np.array(gradients) @ ([0, -1] if is_overfitted else [1, 1])
    actual = pu_learning.compute_risk_gradients(margins, is_positive, prior)
    np.testing.assert_allclose(actual, expected, atol=1e-7)


def test_drops_unseen_toxic_comments_and_keeps_other_rows(spark, model):
    rows = [(n, generate_comment(n)) for n in range(2000, 2200)]
    filtered_df = drop_toxic(documents(spark, rows + edge_case_rows()), model)
    assert to_multiset(filtered_df) == to_multiset(
        documents(spark, [row for row in rows if row[0] % 5] + edge_case_rows())
    )


def test_detects_toxicity_at_end_of_long_text(spark, model):
    rows = [
        (0, generate_text(0, 5000)),
        (1, generate_text(0, 5000) + " snarf grobbly" * 20),
        (2, None),
        (3, ""),
    ]
    scores = dict(documents(spark, rows).select("doc_id", model.score()).collect())
    assert 0 < scores[2] == scores[3] <= scores[0] < 0.5 < scores[1] <= 1


def test_drops_nothing_without_positive_labels(spark):
    corpus_df = documents(spark, [(n, generate_comment(n)) for n in range(20)])
    labels_df = make_df(
        spark, [(1, 0), (2, None), (None, 1)], "doc_id bigint, toxic int"
    )
    assert drop_toxic(corpus_df, train_from_labels(corpus_df, labels_df)).count() == 20


def test_predicts_held_out_labels_without_leakage(spark, medium_dir, tmp_path):
    scores = toxicity_scores(spark, medium_dir).collect()
    true_labels = {
        doc_id: toxic for doc_id, _, toxic in read_rows(medium_dir, "labels")
    }
    for label in (0, 1):
        held_out = [
            row
            for row in scores
            if row.held_out and true_labels.get(row.doc_id) == label
        ]
        assert np.mean([row.predicted == label for row in held_out]) >= 0.8

    repartitioned_df = read_table(spark, medium_dir, "documents").repartition(3)
    repartitioned_df.write.parquet(f"{tmp_path}/documents.parquet")
    flipped_label = F.when(in_fold(0), 1 - F.col("toxic")).otherwise(F.col("toxic"))
    labels_df = read_table(spark, medium_dir, "labels").withColumn(
        "toxic", flipped_label
    )
    labels_df.write.parquet(f"{tmp_path}/labels.parquet")
    assert to_multiset(toxicity_scores(spark, str(tmp_path))) == to_multiset(scores)
