"""A log-bilinear model that predicts a symbol from the previous two (Mnih and Teh, 2012).

The context embeddings are linearly projected to a predicted embedding. A symbol's score is the dot
product of that prediction with the symbol's output embedding, plus its bias.
"""

import numpy as np

# Number of examples per matrix product or gradient step, and per shared set of noise samples.
_BATCH_SIZE = 2048
_NOISE_GROUP_SIZE = 32


class LogBilinear:
    """Model weights, stored as views of one parameter matrix that Spark broadcasts and averages.

    Each symbol's row holds its input embedding, output embedding and bias. The last ``dim`` rows
    hold the context matrices.
    """

    def __init__(self, parameters: np.ndarray):
        self.parameters = parameters
        self.dim = dim = parameters.shape[1] // 2
        self.inputs = parameters[:-dim, :dim]
        self.outputs = parameters[:-dim, dim:]
        self.context = parameters[-dim:, : 2 * dim]

    @classmethod
    def untrained(cls, frequencies: np.ndarray, dim: int, seed: int) -> "LogBilinear":
        """Initialise a model whose predictions approximate the unigram ``frequencies``."""
        shape = len(frequencies) + dim, 2 * dim + 1
        model = cls(
            np.random.default_rng(seed).normal(0, 0.1, shape).astype(np.float32)
        )
        model.outputs[:, -1] = np.log(frequencies)
        return model

    def copy(self) -> "LogBilinear":
        """Return a deep copy of the model."""
        # Use astype: an unpickled array has its own dtype object, which makes np.add.at 25x slower.
        return LogBilinear(self.parameters.astype(np.float32))

    def predict(self, contexts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return concatenated context embeddings, and predictions with a 1 appended for the bias."""
        context_embeddings = self.inputs.take(contexts, axis=0).reshape(
            len(contexts), 2 * self.dim
        )
        predicted = np.ones((len(contexts), self.dim + 1), np.float32)
        predicted[:, :-1] = context_embeddings @ self.context.T
        return context_embeddings, predicted

    def log_normalisers(self) -> np.ndarray:
        """Return the log of the softmax denominator for every context.

        A score is the sum of one term per context symbol, so all denominators can be computed with
        a single product of two exponentiated matrices.
        """
        inputs = self.inputs.astype(float)
        outputs = self.outputs.astype(float)
        first_logits, second_logits = (
            inputs @ weights.T @ outputs[:, :-1].T
            for weights in np.hsplit(self.context, 2)
        )
        second_logits += outputs[:, -1]
        first_max = first_logits.max(axis=1, keepdims=True)
        second_max = second_logits.max(axis=1, keepdims=True)
        exp_sums = (
            np.exp(first_logits - first_max) @ np.exp(second_logits - second_max).T
        )
        return (np.log(exp_sums) + first_max + second_max.T).astype(np.float32)

    def log_probabilities(
        self, contexts: np.ndarray, targets: np.ndarray, normalisers: np.ndarray
    ) -> np.ndarray:
        """Return the exactly normalised natural-log probability of each target given its context."""
        scores = np.empty(len(targets))
        for start in range(0, len(targets), _BATCH_SIZE):
            batch = slice(start, start + _BATCH_SIZE)
            _, predicted = self.predict(contexts[batch])
            scores[batch] = np.einsum(
                "ij,ij->i", predicted, self.outputs[targets[batch]]
            )
        return scores - normalisers[contexts[:, 0], contexts[:, 1]]


class NoiseContrastiveTrainer:
    """Train a model with noise-contrastive estimation and AdaGrad, avoiding the softmax."""

    def __init__(
        self,
        model: LogBilinear,
        noise_probs: np.ndarray,
        n_noise: int,
        learning_rate: float,
        seed: list[int],
    ):
        self.model = model
        self._n_noise, self._rate = n_noise, learning_rate
        self._cumulative = np.cumsum(noise_probs)[:-1]
        self._log_expected = np.log(n_noise * noise_probs).astype(np.float32)
        self._squares, self._scratch = np.ones((2, *model.parameters.shape), np.float32)
        self._random = np.random.default_rng(seed)

    def learn(self, contexts: np.ndarray, targets: np.ndarray) -> None:
        """Train for one pass over the examples, in shuffled order."""
        order = self._random.permutation(len(targets))
        for start in range(0, len(order), _BATCH_SIZE):
            batch = order[start : start + _BATCH_SIZE]
            batch = np.resize(
                batch, -(-len(batch) // _NOISE_GROUP_SIZE) * _NOISE_GROUP_SIZE
            )
            draws = self._random.random(
                (len(batch) // _NOISE_GROUP_SIZE, self._n_noise)
            )
            noise_samples = np.searchsorted(self._cumulative, draws)
            gradient = self.gradient(
                contexts.take(batch, axis=0), targets.take(batch), noise_samples
            )
            self._squares += np.square(gradient, out=self._scratch)
            gradient /= np.sqrt(self._squares, out=self._scratch)
            gradient *= self._rate
            self.model.parameters += gradient

    def gradient(
        self, contexts: np.ndarray, targets: np.ndarray, noise_samples: np.ndarray
    ) -> np.ndarray:
        """Return the gradient of the log-likelihood of the data/noise labels.

        Each row of ``noise_samples`` is shared by a group of consecutive examples.
        """
        model, width = self.model, self.model.dim + 1
        context_embeddings, predicted = model.predict(contexts)
        grouped_predicted = predicted.reshape(len(noise_samples), -1, width)
        target_embeddings = model.outputs[targets]
        noise_embeddings = model.outputs[noise_samples]
        target_logits = (
            np.einsum("ij,ij->i", predicted, target_embeddings)
            - self._log_expected[targets]
        )
        noise_logits = (
            grouped_predicted @ noise_embeddings.transpose(0, 2, 1)
            - self._log_expected[noise_samples][:, None, :]
        )
        target_grad = _sigmoid(-target_logits)[:, None]
        noise_grad = -_sigmoid(noise_logits)
        predicted_grad = (
            target_grad * target_embeddings
            + (noise_grad @ noise_embeddings).reshape(-1, width)
        )[:, :-1]

        gradient = np.zeros_like(model.parameters)
        _scatter_add_rows(gradient, targets, model.dim, target_grad * predicted)
        _scatter_add_rows(
            gradient,
            noise_samples,
            model.dim,
            noise_grad.transpose(0, 2, 1) @ grouped_predicted,
        )
        _scatter_add_rows(gradient, contexts, 0, predicted_grad @ model.context)
        LogBilinear(gradient).context[:] = predicted_grad.T @ context_embeddings
        return gradient


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * values)


def _scatter_add_rows(
    matrix: np.ndarray, rows: np.ndarray, first_column: int, values: np.ndarray
) -> None:
    columns = first_column + np.arange(values.size // rows.size)
    flat_indices = rows.reshape(-1, 1) * matrix.shape[1] + columns
    np.add.at(matrix.reshape(-1), flat_indices.reshape(-1), values.reshape(-1))
