"""A linear-chain conditional random field (CRF), vectorized over batches of sequences.

Tokens are indexed consecutively across sequences. Every token has the same number of active
features, given as row indices into the weight matrix.
"""

from dataclasses import dataclass

import numpy as np

from callsheet.llm.hashing import expand_ranges


def _indices_by_time_step(lengths: np.ndarray) -> list[np.ndarray]:
    """Return token indices per time step, longest sequence first so active ones form a prefix."""
    order = np.argsort(-lengths, kind="stable")
    starts = (np.cumsum(lengths) - lengths)[order]
    active_counts = np.searchsorted(-lengths[order], -np.arange(lengths.max(initial=0)))
    return [starts[:count] + position for position, count in enumerate(active_counts)]


@dataclass(frozen=True)
class Crf:
    """A CRF parameterized by ``weights[feature, label]`` and ``transitions[label, next label]``.

    A score of -inf forbids a transition. Every sequence starts with a transition from label 0.
    """

    weights: np.ndarray
    transitions: np.ndarray

    def emissions(self, features: np.ndarray) -> np.ndarray:
        """Compute emission scores per token and label. ``features`` has one column per token."""
        scores = self.weights.take(features[0], axis=0)
        for feature in features[1:]:
            scores += self.weights.take(feature, axis=0)
        return scores

    def decode(self, features: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Return each token's label on its sequence's best path, using Viterbi decoding."""
        emissions = self.emissions(features)
        steps = _indices_by_time_step(lengths)
        trellis, incoming = [], self.transitions[:1].T
        for tokens in steps:
            scores = np.add(
                emissions.take(tokens, axis=0).T, incoming[:, : len(tokens)], order="C"
            )
            trellis.append(scores - scores[0])
            incoming = (trellis[-1][:, None] + self.transitions[:, :, None]).max(axis=0)
        labels = np.zeros(len(emissions), np.int64)
        next_labels = []
        for tokens, scores in zip(reversed(steps), reversed(trellis)):
            scores[:, : len(next_labels)] += self.transitions[:, next_labels]
            labels[tokens] = next_labels = scores.argmax(axis=0)
        return labels

    def marginals(
        self, features: np.ndarray, lengths: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Compute per-token label marginals and expected transition counts by forward-backward."""

        def normalize_rows(matrix: np.ndarray) -> np.ndarray:
            return matrix / matrix.sum(axis=1, keepdims=True)

        scores = self.emissions(features).astype(float)
        steps = _indices_by_time_step(lengths)
        exp_emit = np.exp(scores - scores.max(axis=1, keepdims=True))
        exp_trans = np.exp(self.transitions)
        forward = [np.eye(len(exp_trans))[np.zeros_like(lengths)]]
        for tokens in steps:
            forward.append(
                normalize_rows(
                    forward[-1][: len(tokens)] @ exp_trans * exp_emit[tokens]
                )
            )
        label_probs = np.zeros_like(exp_emit)
        expected_counts = np.zeros(exp_trans.shape)
        backward = np.empty((0, len(exp_trans)))
        for tokens, prev_alpha in zip(reversed(steps), reversed(forward[:-1])):
            prev_alpha = prev_alpha[: len(tokens)]
            emit_beta = exp_emit[tokens]
            emit_beta[: len(backward)] *= backward
            emit_beta /= (prev_alpha @ exp_trans * emit_beta).sum(axis=1, keepdims=True)
            label_probs[tokens] = prev_alpha @ exp_trans * emit_beta
            expected_counts += prev_alpha.T @ emit_beta * exp_trans
            backward = normalize_rows(emit_beta @ exp_trans.T)
        return label_probs, expected_counts

    def fit(
        self,
        features: np.ndarray,
        lengths: np.ndarray,
        labels: np.ndarray,
        num_steps: int = 200,
    ) -> None:
        """Train in place by maximum likelihood, using Adagrad on mini-batches of 128 sequences."""
        rng = np.random.default_rng(0)
        ends = np.cumsum(lengths)
        used_ids, features = np.unique(features, return_inverse=True)
        model = Crf(self.weights[used_ids], self.transitions)
        accumulators = [
            np.full_like(param, 1e-2) for param in (model.weights, model.transitions)
        ]
        for _ in range(num_steps if len(labels) else 0):
            batch = rng.permutation(len(lengths))[:128]
            sequence_ids, tokens = expand_ranges(
                ends[batch] - lengths[batch], ends[batch]
            )
            emit_grad, trans_grad = model.marginals(features[:, tokens], lengths[batch])
            emit_grad[np.arange(len(tokens)), labels[tokens]] -= 1
            prev_labels = np.where(
                np.diff(sequence_ids, prepend=-1), 0, labels[tokens - 1]
            )
            np.subtract.at(trans_grad, (prev_labels, labels[tokens]), 1)
            active, tiled = features[:, tokens].ravel(), np.tile(
                emit_grad.T, len(features)
            )
            weight_grad = np.column_stack(
                [np.bincount(active, row, len(used_ids)) for row in tiled]
            )
            updates = zip(
                (model.weights, model.transitions),
                (weight_grad, trans_grad),
                accumulators,
            )
            for param, gradient, accumulator in updates:
                accumulator += gradient**2
                param -= 0.5 * gradient / np.sqrt(accumulator)
        self.weights[used_ids] = model.weights
