"""A log-bilinear language model over a fixed vocabulary, trained by noise-contrastive estimation.

Follows Mnih and Teh, "A fast and simple algorithm for training neural probabilistic language
models", 2012. The embeddings of the two previous symbols are multiplied by position-specific
matrices and summed. A symbol's logit is the dot product of that sum with its output embedding,
plus its bias.
"""

import numpy as np

from callsheet.llm.pu_learning import sigmoid

CONTEXT = 2
_TOKENS_PER_STEP = 2048
# Each group of tokens shares its noise samples, so they can be scored with one matrix product.
_GROUP_TOKENS, _NOISE_SYMBOLS = 32, 16
_LEARNING_RATE = 0.1
_MAX_LOGITS_IN_MEMORY = 2**18


def _sum_by_row(
    row_indices: np.ndarray, values: np.ndarray, num_rows: int
) -> np.ndarray:
    sums = np.zeros((num_rows, values.shape[-1]), values.dtype)
    flat_indices = row_indices.reshape(-1, 1) * sums.shape[1] + np.arange(sums.shape[1])
    np.add.at(sums.ravel(), flat_indices.ravel(), values.ravel())
    return sums


class LogBilinear:
    """A log-bilinear model whose ``state`` has two rows: parameters and Adagrad accumulators."""

    def __init__(self, frequencies: np.ndarray, dimensions: int):
        """Initialise the model to approximate the unigram distribution given by ``frequencies``."""
        self.symbols = len(frequencies)
        self.dimensions = dimensions
        self._noise = frequencies / frequencies.sum()
        self._log_noise = np.log(_NOISE_SYMBOLS * self._noise).astype(np.float32)
        self._log_totals = None
        num_weights = (2 * self.symbols + CONTEXT * dimensions) * dimensions
        weights = np.random.default_rng(0).normal(0, 0.1, num_weights)
        parameters = np.append(weights, np.log(self._noise))
        self.state = np.array([parameters, np.ones_like(parameters)], np.float32)

    def _parts(self) -> tuple[np.ndarray, ...]:
        """Return views of the input and output embeddings, stacked position matrices and biases."""
        weights = self.state[0, : -self.symbols].reshape(-1, self.dimensions)
        return (
            *np.split(weights, [self.symbols, 2 * self.symbols]),
            self.state[0, -self.symbols :],
        )

    def gradient(
        self, contexts: np.ndarray, targets: np.ndarray, noise: np.ndarray
    ) -> np.ndarray:
        """Return the NCE log-likelihood gradient for targets against their group's ``noise``."""
        inputs, outputs, positions, biases = self._parts()
        offsets = biases - self._log_noise
        context_vectors = inputs.take(contexts, axis=0).reshape(len(targets), -1)
        predicted = context_vectors @ positions
        grouped = predicted.reshape(len(noise), -1, self.dimensions)
        target_vectors = outputs.take(targets, axis=0)
        noise_vectors = outputs.take(noise, axis=0)

        target_error = sigmoid(
            -np.einsum("ij,ij->i", predicted, target_vectors) - offsets[targets]
        )[:, None]
        noise_error = sigmoid(grouped @ noise_vectors.mT + offsets[noise][:, None])
        grad_predicted = target_error * target_vectors - (
            noise_error @ noise_vectors
        ).reshape(predicted.shape)
        output_ids = np.append(targets, noise)
        grad_outputs = np.vstack(
            [
                target_error * predicted,
                -(noise_error.mT @ grouped).reshape(noise.size, -1),
            ]
        )
        grad_inputs = (grad_predicted @ positions.T).reshape(-1, self.dimensions)
        gradients = (
            _sum_by_row(contexts, grad_inputs, len(inputs)),
            _sum_by_row(output_ids, grad_outputs, len(outputs)),
            context_vectors.T @ grad_predicted,
            _sum_by_row(
                output_ids,
                np.append(target_error, -noise_error.sum(axis=1))[:, None],
                len(biases),
            ),
        )
        return np.concatenate(gradients, axis=None)

    def train(
        self, contexts: np.ndarray, targets: np.ndarray, rng: np.random.Generator
    ) -> None:
        """Run one Adagrad epoch over shuffled tokens, repeating a few to pad the last group."""
        num_groups = -(-len(targets) // _GROUP_TOKENS)
        order = np.resize(rng.permutation(len(targets)), (num_groups, _GROUP_TOKENS))
        noise_counts = rng.multinomial(num_groups * _NOISE_SYMBOLS, self._noise)
        noise = rng.permutation(
            np.repeat(np.arange(self.symbols), noise_counts)
        ).reshape(num_groups, -1)
        num_steps = -(-order.size // _TOKENS_PER_STEP)
        for batch, batch_noise in zip(
            np.array_split(order, num_steps), np.array_split(noise, num_steps)
        ):
            gradient = self.gradient(
                contexts.take(batch.ravel(), 0), targets[batch.ravel()], batch_noise
            )
            self.state[1] += gradient**2
            self.state[0] += _LEARNING_RATE * gradient / np.sqrt(self.state[1])
        self._log_totals = None

    def _predict(self, contexts: np.ndarray) -> np.ndarray:
        inputs, _, positions, _ = self._parts()
        return inputs.take(contexts, axis=0).reshape(-1, len(positions)) @ positions

    def _log_total(self, contexts: np.ndarray) -> np.ndarray:
        """Return the log softmax denominator over all symbols, cached per distinct context."""
        _, outputs, _, biases = self._parts()
        shape = (self.symbols,) * CONTEXT
        if self._log_totals is None:
            self._log_totals = np.full(np.prod(shape), np.nan, np.float32)
        context_ids = np.ravel_multi_index(contexts.T, shape)
        uncached = np.unique(context_ids[np.isnan(self._log_totals[context_ids])])
        for chunk in np.array_split(
            uncached, 1 + len(uncached) * self.symbols // _MAX_LOGITS_IN_MEMORY
        ):
            logits = (
                self._predict(np.column_stack(np.unravel_index(chunk, shape)))
                @ outputs.T
            )
            logits += biases
            max_logits = logits.max(axis=1)
            self._log_totals[chunk] = max_logits + np.log(
                np.exp(logits - max_logits[:, None]).sum(axis=1)
            )
        return self._log_totals[context_ids]

    def log_probabilities(
        self, contexts: np.ndarray, targets: np.ndarray
    ) -> np.ndarray:
        """Return the natural log of each target's probability under the full softmax."""
        _, outputs, _, biases = self._parts()
        logits = np.einsum(
            "ij,ij->i", self._predict(contexts), outputs.take(targets, axis=0)
        )
        return logits + biases[targets] - self._log_total(contexts)
