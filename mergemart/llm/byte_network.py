"""A small convolutional classifier of byte windows: embedding, filters of several widths, max pooling, softmax."""

from collections.abc import Iterable, Sequence
from dataclasses import dataclass

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

# This byte never occurs in valid UTF-8, so it is safe for padding short windows.
PADDING = 0xFF

_WINDOW_BATCH_SIZE = 256


@dataclass
class ByteNetwork:
    """Byte-level CNN weights. Filters are padded to the maximum width; the ``reach`` mask is 0 over the padding."""

    embedding: np.ndarray
    filters: np.ndarray
    filter_bias: np.ndarray
    output: np.ndarray
    output_bias: np.ndarray
    reach: np.ndarray

    @classmethod
    def random(
        cls,
        num_classes: int,
        widths: Sequence[int],
        filters_per_width: int,
        embedding_dim: int,
        rng: np.random.Generator,
    ) -> "ByteNetwork":
        """Create a randomly initialised network."""
        fan_in = np.repeat(widths, filters_per_width) * embedding_dim
        filter_mask = np.arange(fan_in.max())[:, None] < fan_in
        weights = (
            rng.normal(size=(256, embedding_dim)) * 0.3,
            rng.normal(size=filter_mask.shape) * filter_mask / np.sqrt(fan_in),
            np.zeros(len(fan_in)),
            rng.normal(size=(len(fan_in), num_classes)) / len(fan_in),
            np.zeros(num_classes),
            filter_mask,
        )
        return cls(*[values.astype(np.float32) for values in weights])

    @property
    def width(self) -> int:
        """The maximum filter width in bytes."""
        return len(self.filters) // self.embedding.shape[1]

    @property
    def weights(self) -> list[np.ndarray]:
        """The trainable parameters."""
        return [
            self.embedding,
            self.filters,
            self.filter_bias,
            self.output,
            self.output_bias,
        ]

    def probabilities(self, windows: np.ndarray) -> np.ndarray:
        """Return the class probabilities for each byte window."""
        pooled = np.tile(-self.filter_bias, (len(windows), 1))
        embedding_dim = self.embedding.shape[1]
        for offset in range(0, len(windows), _WINDOW_BATCH_SIZE):
            batch_max = pooled[offset : offset + _WINDOW_BATCH_SIZE]
            embedded = self.embedding.take(
                windows[offset : offset + len(batch_max)], axis=0
            ).reshape(len(batch_max), -1)
            # Max-pool one position at a time to keep the activations in the CPU cache.
            for start in range(
                0, embedded.shape[1] - len(self.filters) + 1, embedding_dim
            ):
                np.maximum(
                    batch_max,
                    embedded[:, start : start + len(self.filters)] @ self.filters,
                    out=batch_max,
                )
        return _softmax((pooled + self.filter_bias) @ self.output + self.output_bias)

    def gradients(self, windows: np.ndarray, labels: np.ndarray) -> list[np.ndarray]:
        """Compute the gradient of the mean cross-entropy loss with respect to each array in ``weights``."""
        batch_size = len(windows)
        embedding_dim = self.embedding.shape[1]
        patches = sliding_window_view(windows, self.width, axis=1)
        inputs = self.embedding.take(patches, axis=0).reshape(
            batch_size, -1, len(self.filters)
        )
        pool_indices = (
            np.arange(batch_size)[:, None],
            (inputs @ self.filters).argmax(axis=1),
        )
        selected_inputs = inputs[pool_indices]
        features = np.maximum(
            np.einsum("wfi,if->wf", selected_inputs, self.filters) + self.filter_bias, 0
        )

        logit_grads = _softmax(features @ self.output + self.output_bias)
        logit_grads[np.arange(batch_size), labels] -= 1
        logit_grads /= batch_size
        feature_grads = logit_grads @ self.output.T * (features > 0)
        input_grads = (feature_grads[:, :, None] * self.filters.T).reshape(
            -1, embedding_dim
        )
        selected_bytes = patches[pool_indices].ravel()
        return [
            np.stack(
                [
                    np.bincount(selected_bytes, column, minlength=256)
                    for column in input_grads.T
                ],
                axis=1,
            ),
            np.einsum("wfi,wf->if", selected_inputs, feature_grads) * self.reach,
            feature_grads.sum(axis=0),
            features.T @ logit_grads,
            logit_grads.sum(axis=0),
        ]

    def train(
        self,
        batches: Iterable[tuple[np.ndarray, np.ndarray]],
        learning_rates: Iterable[float],
    ) -> None:
        """Take one Adam step per learning rate, each on the next batch of ``(windows, labels)``."""
        first_moments = [np.zeros_like(param) for param in self.weights]
        second_moments = [np.zeros_like(param) for param in self.weights]
        for step, (learning_rate, batch) in enumerate(
            zip(learning_rates, batches), start=1
        ):
            for param, m, v, grad in zip(
                self.weights, first_moments, second_moments, self.gradients(*batch)
            ):
                m += 0.1 * (grad - m)
                v += 0.01 * (grad**2 - v)
                param -= (
                    learning_rate
                    * m
                    / (1 - 0.9**step)
                    / (np.sqrt(v / (1 - 0.99**step)) + 1e-6)
                )


def _softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=1, keepdims=True)
