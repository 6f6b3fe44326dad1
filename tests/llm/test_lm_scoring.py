"""Test unigram counts and the log-bilinear model's gradient, normalization and held-out scores."""

import math
import random
from collections import Counter
from zlib import crc32

import numpy as np
import pytest

from callsheet.llm.lm_scoring import score_documents, train_language_model
from callsheet.llm.log_bilinear import LogBilinear
from callsheet.llm.queries import language_model_scores
from tests.llm.support import documents, edge_case_rows, generate_text, read_texts


def tokenize(text):
    return [*(text or "").encode().lower().split(), None]


def reference_unigram_scores(train_rows, rows):
    counts = Counter(token for _, text in train_rows for token in tokenize(text))
    total = counts.total() + 0.5 * (len(counts) + 1)
    for doc_id, text in rows:
        token_counts = [counts[token] for token in tokenize(text)]
        score = math.fsum(math.log10((count + 0.5) / total) for count in token_counts)
        yield doc_id, len(token_counts), np.count_nonzero(token_counts), round(score, 4)


def rounded_scores(scores):
    return Counter(
        (r.doc_id, r.n_tokens, r.n_known, round(r.base_score, 4)) for r in scores
    )


def test_nce_gradient_matches_finite_differences():
    rng = np.random.default_rng(0)
    frequencies = np.arange(1.0, 7)
    network = LogBilinear(frequencies, 3)
    network.state = rng.normal(0, 0.5, network.state.shape)
    contexts, targets, noise = (
        rng.integers(0, 6, shape) for shape in ((8, 2), 8, (2, 16))
    )

    def log_likelihood(parameters):
        inputs, outputs, positions = np.split(parameters[:-6].reshape(-1, 3), [6, 12])
        logits = (
            inputs[contexts].reshape(8, -1) @ positions @ outputs.T + parameters[-6:]
        )
        margins = logits - np.log(16 * frequencies / frequencies.sum())
        noise_margins = np.take_along_axis(margins, noise.repeat(4, axis=0), 1)
        return (
            -np.logaddexp(0, -margins[range(8), targets]).sum()
            - np.logaddexp(0, noise_margins).sum()
        )

    params = network.state[0]
    deltas = 1e-6 * np.eye(network.state.shape[1])
    numerical_gradient = [
        (log_likelihood(params + delta) - log_likelihood(params - delta)) / 2e-6
        for delta in deltas
    ]
    np.testing.assert_allclose(
        network.gradient(contexts, targets, noise), numerical_gradient, atol=1e-4
    )


@pytest.mark.parametrize("max_frequent_tokens", [2**21, 50])
def test_counts_are_exact_whether_broadcast_or_joined(spark, max_frequent_tokens):
    train_rows = (
        [(n, generate_text(n, 80)) for n in range(30)]
        + edge_case_rows()
        + [(40, "END end End")]
    )
    rows = train_rows + [(100, "never seen " * 50 + generate_text("new", 40))]
    model = train_language_model(
        documents(spark, train_rows), 64, 4, 2, max_frequent_tokens
    )
    scores = score_documents(documents(spark, rows), model).collect()
    assert rounded_scores(scores) == Counter(reference_unigram_scores(train_rows, rows))
    assert all(-math.inf < row.score < 0 for row in scores)


def test_model_learns_word_order_and_probabilities_sum_to_one(spark):
    rng = random.Random(0)
    cycle = [f"w{n}" for n in range(20)]
    model = train_language_model(
        documents(spark, [(n, " ".join(cycle * 50)) for n in range(600)])
    )
    texts = [(0, " ".join(cycle * 5)), (1, " ".join(rng.sample(cycle * 5, 100)))]
    ordered, shuffled = (
        score_documents(documents(spark, texts), model).orderBy("doc_id").collect()
    )
    assert ordered.base_score == pytest.approx(shuffled.base_score)
    assert shuffled.score < ordered.base_score < 5 * ordered.score

    symbols = np.arange(model.network.symbols)
    for context in ([0, 0], [3, 7], [symbols[-1], 1]):
        log_probs = model.network.log_probabilities(
            np.tile(context, (len(symbols), 1)), symbols
        )
        assert np.exp(log_probs).sum() == pytest.approx(1, abs=1e-5)


def test_symbol_mass_sums_to_total_smoothed_count(spark):
    model = train_language_model(
        documents(spark, [(1, generate_text(1, 3000))]), symbols=16, rounds=1
    )
    n_classes = len(model.symbols.mass) - len(model.symbols.tokens)
    assert model.symbols.mass.sum() == model.n_tokens + 0.5 * (
        model.n_distinct + n_classes
    )


def test_model_trained_on_empty_corpus_scores_zero(spark):
    model = train_language_model(documents(spark, []))
    (row,) = score_documents(documents(spark, [(1, "a b")]), model).collect()
    assert tuple(row) == pytest.approx((1, 3, 0, 0, 0), abs=1e-6)


def test_network_outperforms_unigram_baseline_on_held_out_documents(spark, medium_dir):
    rows = read_texts(medium_dir)
    scores = language_model_scores(spark, medium_dir).collect()
    train_rows = [row for row in rows if crc32(str(row[0]).encode()) % 5 != 1]
    assert rounded_scores(scores) == Counter(reference_unigram_scores(train_rows, rows))
    assert {row.train_tokens for row in scores} == {
        sum(len(tokenize(t)) for _, t in train_rows)
    }
    held_out = [row for row in scores if row.held_out]
    assert len(held_out) == len(rows) - len(train_rows)
    assert sum(row.score for row in held_out) > 0.93 * sum(
        row.base_score for row in held_out
    )
