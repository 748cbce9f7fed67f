"""A convolutional text classifier (Kim, 2014): hashed word embeddings, filters of several widths, max pooling."""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view

from riskprint.llm.arrays import (
    sizes_to_offsets,
    lookup_indices,
    concat_ranges,
    run_start_mask,
)
from riskprint.llm.texts import (
    ALPHANUMERIC,
    hash_spans,
    release_unused_memory,
    split_words,
)

# Word hash size in bits. Only buckets seen in at least two training texts are stored; all others embed as zeros.
BUCKET_BITS = 30

# A word vector is the sum of the word and stem embeddings. The stem is a byte prefix shared by inflected forms.
STEM_BYTES = 6


@dataclass(frozen=True)
class TextCnnConfig:
    """Architecture and training hyperparameters."""

    embedding_size: int = 16
    widths: tuple[int, ...] = (1, 2, 3)
    filters_per_width: int = 16
    epochs: int = 3
    min_steps: int = 300
    batch_size: int = 32
    learning_rate: float = 0.01
    embedding_rate: float = 0.05
    dropout: float = 0.25
    seed: int = 42


@dataclass
class TextCnn:
    """Model weights. ``embeddings`` has one row per entry of ``buckets``, plus a final all-zero padding row.

    ``filters`` has one row per filter, sized to the widest window; narrower filters are zero-padded.
    """

    buckets: np.ndarray
    embeddings: np.ndarray
    filters: np.ndarray
    filter_bias: np.ndarray
    output: np.ndarray
    output_bias: np.ndarray

    def chances(self, buckets: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Predict the probability of label 1 for each text, given the output of ``word_buckets``."""
        windows, starts = self.windows(lookup_indices(buckets, self.buckets), offsets)
        pooled = np.full((len(self.filters), len(starts) - 1), -np.inf, np.float32)
        for start in range(0, len(windows), 8192):
            responses = self.responses(windows[start : start + 8192])
            texts = slice(
                starts.searchsorted(start, "right") - 1,
                starts.searchsorted(start + responses.shape[1]),
            )
            chunk_max = np.maximum.reduceat(
                responses, np.maximum(starts[texts] - start, 0), axis=1
            )
            pooled[:, texts] = np.maximum(pooled[:, texts], chunk_max)
        features = np.maximum(pooled.T + self.filter_bias, 0).astype(np.float64)
        return _sigmoid(features @ self.output + self.output_bias)

    def windows(
        self, row_ids: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return sliding windows of embedding row ids and each text's window offset. Texts are zero-padded."""
        width = self.filters.shape[1] // self.embeddings.shape[1]
        sizes = np.diff(offsets) // 2
        starts = sizes_to_offsets(sizes + width)
        padded = np.full((starts[-1] + width - 1, 2), -1, np.int32)
        padded[concat_ranges(starts[:-1] + width, sizes)] = row_ids.reshape(-1, 2)
        return sliding_window_view(padded, width, axis=0), starts

    def embedded(self, windows: np.ndarray) -> np.ndarray:
        """Return the concatenated word vectors of each window."""
        words, stems = (self.embeddings.take(windows[:, i], axis=0) for i in (0, 1))
        return (words + stems).reshape(len(windows), -1)

    def responses(self, windows: np.ndarray) -> np.ndarray:
        """Return the convolution output, with one row per filter and one column per window."""
        return self.filters @ self.embedded(windows).T


def word_buckets(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return interleaved word and stem hash buckets, ignoring case and punctuation, and the per-text offsets."""
    words = split_words(texts, ALPHANUMERIC)
    stems = ~hash_spans(
        words.data, words.starts, np.minimum(words.ends, words.starts + STEM_BYTES)
    )
    return (np.stack([words.hashes, stems], axis=1) >> 64 - BUCKET_BITS).astype(
        np.int32
    ).ravel(), 2 * words.offsets


def train(
    texts: Sequence[np.ndarray],
    labels: np.ndarray,
    weights: np.ndarray,
    config: TextCnnConfig,
) -> TextCnn:
    """Minimise weighted cross-entropy, using Adam for the filters and output layer and AdaGrad for the embeddings."""
    rng = np.random.default_rng(config.seed)
    model, width_mask = _initialize_model(texts, labels, weights, config, rng)
    release_unused_memory()
    if len(set(labels.tolist())) < 2:
        model.output[:] = 0
        return model
    weights = weights / weights.mean()
    order = model.buckets.argsort()
    vocab = np.append(model.buckets[order], 1 << BUCKET_BITS)
    vocab_rows = np.append(order, -1).astype(np.int32)

    def lookup_row_ids(buckets: np.ndarray) -> np.ndarray:
        """Map buckets to embedding row ids. Called per batch, since mapping all texts up front would double memory."""
        distinct, inverse = np.unique(buckets, return_inverse=True)
        positions = vocab.searchsorted(distinct)
        return np.where(vocab[positions] == distinct, vocab_rows[positions], -1)[
            inverse
        ]

    dense_params = (model.filters, model.filter_bias, model.output, model.output_bias)
    adam_m, adam_v = (
        [np.zeros_like(param) for param in dense_params] for _ in range(2)
    )
    adagrad_sum = np.full(len(model.embeddings), 1e-3, np.float32)
    steps = max(
        math.ceil(config.epochs * len(texts) / config.batch_size), config.min_steps
    )
    epochs = math.ceil(steps * config.batch_size / len(texts))
    shuffled_indices = np.concatenate(
        [rng.permutation(len(texts)) for _ in range(epochs)]
    )
    for step, batch in enumerate(
        shuffled_indices[: steps * config.batch_size].reshape(steps, -1), 1
    ):
        batch_texts = [texts[i] for i in batch]
        row_ids = lookup_row_ids(np.concatenate(batch_texts))
        offsets = sizes_to_offsets(list(map(len, batch_texts)))
        dropout_mask = (
            rng.random((len(batch), len(model.output))) >= config.dropout
        ) / (1 - config.dropout)
        examples = row_ids, offsets, labels[batch], weights[batch] / len(batch)
        active_ids, grad_emb, (grad_filters, *other_grads) = gradients(
            model, *examples, dropout_mask
        )

        decay = 1 - (step - 1) / steps
        step_size = (
            decay * config.learning_rate * math.sqrt(1 - 0.999**step) / (1 - 0.9**step)
        )
        for param, grad, m, v in zip(
            dense_params, (grad_filters * width_mask, *other_grads), adam_m, adam_v
        ):
            m += 0.1 * (grad - m)
            v += 0.001 * (grad**2 - v)
            param -= step_size * m / (np.sqrt(v) + 1e-8)
        adagrad_sum[active_ids] += (grad_emb**2).mean(axis=1)
        model.embeddings[active_ids] -= (
            decay
            * config.embedding_rate
            * grad_emb
            / np.sqrt(adagrad_sum[active_ids, None])
        )
    return model


def gradients(
    model: TextCnn,
    row_ids: np.ndarray,
    offsets: np.ndarray,
    labels: np.ndarray,
    weights: np.ndarray,
    dropout_mask: np.ndarray,
) -> tuple[np.ndarray, np.ndarray, tuple[np.ndarray, ...]]:
    """Return the embedding row ids a batch updates, their gradients, and the filter, output and bias gradients."""
    windows, starts = model.windows(row_ids, offsets)
    responses = model.responses(windows)
    max_idx = np.stack(
        [
            start + responses[:, start:end].argmax(axis=1)
            for start, end in zip(starts, starts[1:])
        ]
    )
    features = (
        np.maximum(responses[np.arange(len(responses)), max_idx] + model.filter_bias, 0)
        * dropout_mask
    )

    grad_logits = weights * (
        _sigmoid(features @ model.output + model.output_bias) - labels
    )
    grad_pooled = grad_logits[:, None] * model.output * dropout_mask * (features > 0)
    inputs = model.embedded(windows[max_idx.ravel()]).reshape(*max_idx.shape, -1)
    grad_inputs = (grad_pooled[:, :, None] * np.tile(model.filters, 2)).reshape(
        -1, model.embeddings.shape[1]
    )
    active_ids, inverse = np.unique(windows[max_idx].ravel(), return_inverse=True)
    grad_emb = np.stack(
        [np.bincount(inverse, column) for column in grad_inputs.T], axis=1
    )
    grad_filters = np.einsum("tf,tfi->fi", grad_pooled, inputs)
    dense_grads = (
        grad_filters,
        grad_pooled.sum(axis=0),
        grad_logits @ features,
        grad_logits.sum(keepdims=True),
    )
    return active_ids[active_ids >= 0], grad_emb[active_ids >= 0], dense_grads


def _initialize_model(
    texts: Sequence[np.ndarray],
    labels: np.ndarray,
    weights: np.ndarray,
    config: TextCnnConfig,
    rng,
) -> tuple[TextCnn, np.ndarray]:
    """Return a model warm-started to respond to words associated with label 1, and the filter width mask.

    Max pooling backpropagates only through the highest-scoring window, so a random initialization would
    need many epochs to find one discriminative word among hundreds (Li et al., 2017).
    """
    buckets, log_ratios = _evidence(texts, labels)
    dim = config.embedding_size
    widths = np.repeat(config.widths, config.filters_per_width)
    embeddings = np.zeros((len(buckets) + 1, dim))
    rng.standard_normal(out=embeddings[:-1])
    embeddings *= 0.4
    embeddings[:, 0] = 1
    embeddings *= np.append(log_ratios, 0)[:, None]

    width_mask = np.repeat(np.arange(widths.max()) < widths[:, None], dim, axis=1)
    filters = rng.standard_normal(width_mask.shape) * 0.15
    filters[:, ::dim] = 0.2
    odds = (weights @ labels + 1) / (weights @ (1 - labels) + 2)
    params = (
        embeddings,
        filters * width_mask,
        np.full(len(widths), 0.01),
        np.full(len(widths), 0.05),
        np.log([odds]),
    )
    return TextCnn(buckets, *(param.astype(np.float32) for param in params)), width_mask


def _evidence(
    texts: Sequence[np.ndarray], labels: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the buckets seen in at least two texts and their class log ratios, shrunk to zero unless significant."""

    def collect_class_buckets(label: int) -> np.ndarray:
        """Return the sorted buckets of one class, each repeated once per text that contains it."""
        sorted_texts = (
            np.sort(text)
            for text, text_label in zip(texts, labels)
            if text_label == label
        )
        buckets = np.concatenate(
            [
                np.zeros(0, np.int32),
                *(text[run_start_mask(text)] for text in sorted_texts),
            ]
        )
        buckets.sort()
        release_unused_memory()
        return buckets

    by_class = [collect_class_buckets(0), collect_class_buckets(1)]
    buckets = np.sort(
        np.concatenate([group[run_start_mask(group)] for group in by_class])
    )
    buckets = buckets[run_start_mask(buckets)]
    counts, pos_counts = (
        group.searchsorted(buckets, "right") - group.searchsorted(buckets)
        for group in by_class
    )
    counts += pos_counts
    # Sort by descending frequency so that frequently accessed embedding rows are contiguous in memory.
    by_frequency = np.argsort(-counts, kind="stable")[: np.count_nonzero(counts > 1)]
    buckets, counts, pos_counts = (
        buckets[by_frequency],
        counts[by_frequency],
        pos_counts[by_frequency],
    )

    pos_rate = (len(by_class[1]) + 1) / (len(by_class[0]) + len(by_class[1]) + 2)
    classes = ((pos_counts, pos_rate), (counts - pos_counts, 1 - pos_rate))
    significance = sum(
        observed * np.log(np.maximum(observed, 1) / (counts * rate))
        for observed, rate in classes
    )
    log_ratio = np.log(
        (pos_counts + 1)
        / (counts - pos_counts + (1 - pos_rate) / pos_rate)
        * (1 - pos_rate)
        / pos_rate
    )
    return buckets, log_ratio * _sigmoid(significance - math.log(len(buckets) + 1) + 2)


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -values))
