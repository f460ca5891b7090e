"""A small byte-level convolutional text classifier, implemented in NumPy.

Each text is split into overlapping chunks. A chunk's bytes are embedded and convolved, and each filter is
max-pooled over each half of the chunk. A hidden layer takes the maximum of the two pooled activations and their
absolute difference, which vanishes for repetitive text, and produces the chunk's logit. A text's logit is the mean
over its chunks, so neither text length nor a single outlier line dominates the prediction.
"""

from dataclasses import dataclass, replace

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from logweir.llm.texts import Texts, lengths_to_offsets, parent_indices, ranges

CHUNK_SIZE = 128
_OVERLAP = 8
_PADDING_ID = 256
_EMBEDDING = 6
_WIDTH = 5
_FILTERS = 32
_HIDDEN = 32
_CHUNKS_PER_BATCH = 64

_TEXTS_PER_CLASS, _CHUNKS_PER_TEXT = 16, 4
_LEARNING_RATE = 0.01
# Decaying noise on the embedding keeps the filters from overfitting to the words of a few examples.
_NOISE = 0.5
_MOMENTUM, _SQUARE_MOMENTUM = 0.9, 0.99


def compute_chunk_bounds(
    texts: Texts, max_chunks: int | None = None
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the number of chunks per text and the start and end offsets of every chunk.

    Chunks are evenly spaced from a text's first byte to its last and overlap by more than the filter width,
    unless `max_chunks` caps their number. A short or empty text yields one chunk.
    """
    excess = np.maximum(np.diff(texts.bounds) - CHUNK_SIZE, 0)
    counts = np.clip(1 - (-excess // (CHUNK_SIZE - _OVERLAP)), 1, max_chunks)
    text_idx = parent_indices(counts)
    starts = (
        texts.bounds[text_idx]
        + ranges(0, counts) * excess[text_idx] // np.maximum(counts - 1, 1)[text_idx]
    )
    return counts, starts, np.minimum(starts + CHUNK_SIZE, texts.bounds[text_idx + 1])


def encode_chunks(texts: Texts, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Encode each chunk as a row of byte ids, right-padded to `CHUNK_SIZE`."""
    positions = starts[:, None] + np.arange(CHUNK_SIZE)
    in_bounds = positions < ends[:, None]
    byte_ids = np.full(positions.shape, _PADDING_ID, np.uint16)
    byte_ids[in_bounds] = texts.data[positions[in_bounds]]
    return byte_ids


@dataclass(frozen=True)
class ByteNetwork:
    """The weights of the byte-level CNN."""

    embedding: np.ndarray
    filters: np.ndarray
    hidden: np.ndarray
    hidden_bias: np.ndarray
    output: np.ndarray
    output_bias: np.ndarray

    @classmethod
    def untrained(cls, seed: int = 0, log_odds: float = 0.0) -> "ByteNetwork":
        """Create a randomly initialised network whose output layer predicts `log_odds` for every text."""
        rng = np.random.default_rng(seed)

        def init_weights(fan_in: int, fan_out: int) -> np.ndarray:
            return rng.normal(0, fan_in**-0.5, (fan_in, fan_out)).astype(np.float32)

        embedding = rng.normal(0, 0.5, (_PADDING_ID + 1, _EMBEDDING)).astype(np.float32)
        layers = init_weights(_WIDTH * _EMBEDDING, _FILTERS), init_weights(
            2 * _FILTERS, _HIDDEN
        )
        return cls(
            embedding,
            *layers,
            *np.zeros((2, _HIDDEN), np.float32),
            np.float32([log_odds])
        )

    @classmethod
    def fit(
        cls,
        chunks: np.ndarray,
        counts: np.ndarray,
        labels: np.ndarray,
        steps: int,
        seed: int,
    ) -> "ByteNetwork":
        """Train with Adam on class-balanced batches. `chunks` holds `counts[n]` consecutive rows for text `n`.

        If either class is missing, the model always predicts the smoothed prior of label 1 (0.5 with no examples).
        """
        class_indices = [np.flatnonzero(labels == label) for label in (0, 1)]
        if not all(map(len, class_indices)):
            return cls.untrained(
                seed, np.log((len(class_indices[1]) + 1) / (len(class_indices[0]) + 1))
            )
        network = cls.untrained(seed)
        rng = np.random.default_rng(seed)
        offsets = lengths_to_offsets(counts)
        params = list(vars(network).values())
        first_moments, second_moments = (
            [np.zeros_like(param) for param in params] for _ in range(2)
        )
        for step in range(1, steps + 1):
            batch = np.concatenate(
                [rng.choice(indices, _TEXTS_PER_CLASS) for indices in class_indices]
            )
            fractions = (
                np.arange(_CHUNKS_PER_TEXT) + rng.random((len(batch), 1))
            ) / _CHUNKS_PER_TEXT
            chunk_idx = offsets[batch, None] + (fractions * counts[batch, None]).astype(
                int
            )
            step_size = (
                _LEARNING_RATE
                * min(1, 2 * (1 - step / steps) + 0.02)
                / (1 - _MOMENTUM**step)
            )
            noise = (
                _NOISE
                * (1 - step / steps)
                * rng.standard_normal(network.embedding.shape, np.float32)
            )
            grads = replace(network, embedding=network.embedding + noise).gradients(
                chunks[chunk_idx], labels[batch]
            )
            for param, first_moment, second_moment, grad in zip(
                params, first_moments, second_moments, grads
            ):
                first_moment += (1 - _MOMENTUM) * (grad - first_moment)
                second_moment += (1 - _SQUARE_MOMENTUM) * (grad**2 - second_moment)
                param -= (
                    step_size
                    * first_moment
                    / (np.sqrt(second_moment / (1 - _SQUARE_MOMENTUM**step)) + 1e-8)
                )
        return network

    def probabilities(self, texts: Texts) -> np.ndarray:
        """Return the probability of label 1 for each text, using all of its chunks."""
        counts, starts, ends = compute_chunk_bounds(texts)
        logits = np.empty(len(starts))
        for offset in range(0, len(starts), _CHUNKS_PER_BATCH):
            batch = slice(offset, offset + _CHUNKS_PER_BATCH)
            logits[batch] = self.log_odds(
                encode_chunks(texts, starts[batch], ends[batch])
            )
        return _sigmoid(np.bincount(parent_indices(counts), logits) / counts)

    def log_odds(self, chunks: np.ndarray) -> np.ndarray:
        """Return the log-odds of label 1 for each chunk."""
        _, activations = self._convolve(chunks)
        return (
            self._hidden_layer(_build_features(activations.max(axis=1))) @ self.output
            + self.output_bias
        )

    def gradients(self, chunks: np.ndarray, labels: np.ndarray) -> list[np.ndarray]:
        """Return the gradient of the mean log loss with respect to each field.

        `chunks` has shape (texts, chunks per text, `CHUNK_SIZE`).
        """
        num_texts, num_chunks, _ = chunks.shape
        chunks = chunks.reshape(-1, CHUNK_SIZE)
        patches, activations = self._convolve(chunks)
        pooled = activations.max(axis=1)
        features = _build_features(pooled)
        hidden = self._hidden_layer(features)
        logits = (
            (hidden @ self.output + self.output_bias)
            .reshape(num_texts, num_chunks)
            .mean(axis=1)
        )

        d_logits = np.repeat(
            (_sigmoid(logits) - labels) / (num_texts * num_chunks), num_chunks
        ).astype(hidden.dtype)
        d_hidden = np.outer(d_logits, self.output) * (hidden > 0)
        d_max, d_diff = np.hsplit(d_hidden @ self.hidden.T, 2)
        is_max = np.stack([pooled[0] >= pooled[1], pooled[0] < pooled[1]])
        d_pooled = np.where(is_max, d_max + d_diff, -d_diff)[..., None]

        # Max pooling passes the gradient only to the patch with each filter's highest activation.
        num_halves, num_positions, _, _ = activations.shape
        max_position = (
            activations.argmax(axis=1)
            + num_positions * np.arange(num_halves)[:, None, None]
        )
        max_patch_idx = max_position * len(chunks) + np.arange(len(chunks))[:, None]
        d_filters = (patches[max_patch_idx] * d_pooled).sum(axis=(0, 1)).T
        d_bytes = (d_pooled * self.filters.T).reshape(-1, _EMBEDDING)
        byte_ids = (
            _extract_patches(chunks)
            .reshape(-1, _WIDTH)[max_patch_idx]
            .ravel()
            .astype(int)
        )
        d_embedding = np.column_stack(
            [np.bincount(byte_ids, grads, _PADDING_ID + 1) for grads in d_bytes.T]
        )
        d_dense_layers = [
            features.T @ d_hidden,
            d_hidden.sum(axis=0),
            hidden.T @ d_logits,
        ]
        return [d_embedding, d_filters, *d_dense_layers, d_logits.sum(keepdims=True)]

    def _convolve(self, chunks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the embedded patches and the activations, the latter shaped (half, position, chunk, filter)."""
        patches = self.embedding.take(_extract_patches(chunks), axis=0).reshape(
            -1, _WIDTH * _EMBEDDING
        )
        return patches, (patches @ self.filters).reshape(2, -1, len(chunks), _FILTERS)

    def _hidden_layer(self, features: np.ndarray) -> np.ndarray:
        return np.maximum(features @ self.hidden + self.hidden_bias, 0)


def _build_features(pooled: np.ndarray) -> np.ndarray:
    return np.hstack([np.maximum(*pooled), np.abs(np.subtract(*pooled))])


def _extract_patches(chunks: np.ndarray) -> np.ndarray:
    return sliding_window_view(chunks.T, _WIDTH, axis=0)


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))
