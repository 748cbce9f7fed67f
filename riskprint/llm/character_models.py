"""Character-level Markov models of random strings and ordinary identifiers, and their likelihood ratio."""

from __future__ import annotations

import string
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from riskprint.llm.arrays import offsets_to_row_indices, concat_ranges, unpack_binary
from riskprint.llm.texts import chunks, prepare_session

# Characters used in keys and identifiers. One extra symbol represents both unknown characters and start-of-string.
ALPHABET = string.ascii_letters + string.digits + "+/_-"
NUM_SYMBOLS = len(ALPHABET) + 1

# Interpolation weights for the uniform, unigram, bigram and trigram estimates.
ORDER_WEIGHTS = (0.02, 0.18, 0.35, 0.45)

_SYMBOL_OF_BYTE = np.array([ALPHABET.find(chr(byte)) + 1 for byte in range(256)])


class CharacterModels(NamedTuple):
    """Per-trigram log2 ratio of the last symbol's probability under the random model to the ordinary model."""

    log_ratios: np.ndarray

    def score(self, strings: pa.Array) -> np.ndarray:
        """Return each string's log-likelihood ratio in bits; positive values favour the random model."""
        data, offsets = unpack_binary(strings)
        return np.bincount(
            offsets_to_row_indices(offsets),
            self.log_ratios[_encode_trigrams(data, offsets)],
            len(strings),
        )


def fit_character_models(samples: DataFrame) -> CharacterModels:
    """Fit an interpolated trigram model on ``sample`` for each ``is_random`` class.

    Rows with a null in either column are ignored, and duplicate rows are all counted. If either class
    has no samples, all log ratios are zero.
    """
    prepare_session(samples.sparkSession)
    num_cells = 2 * NUM_SYMBOLS**3

    def count_trigrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(num_cells, np.int64)
        for batch in batches:
            for chunk in (
                batch[row_slice] for row_slice in chunks(batch["sample"], 1 << 20)
            ):
                data, offsets = unpack_binary(chunk["sample"])
                labels = chunk["is_random"].to_numpy(zero_copy_only=False)[
                    offsets_to_row_indices(offsets)
                ]
                counts += np.bincount(
                    labels * NUM_SYMBOLS**3 + _encode_trigrams(data, offsets),
                    minlength=num_cells,
                )
        yield pa.record_batch({"cell": np.flatnonzero(counts), "n": counts[counts > 0]})

    labelled = samples.select("sample", col("is_random").cast("boolean")).dropna()
    totals = (
        labelled.mapInArrow(count_trigrams, "cell long, n long")
        .groupBy("cell")
        .agg(F.sum("n").alias("n"))
        .toArrow()
    )
    counts = np.bincount(totals["cell"].to_numpy(), totals["n"].to_numpy(), num_cells)
    ordinary_counts, random_counts = counts.reshape(
        2, NUM_SYMBOLS, NUM_SYMBOLS, NUM_SYMBOLS
    )
    if not (ordinary_counts.any() and random_counts.any()):
        return CharacterModels(np.zeros(NUM_SYMBOLS**3))
    return CharacterModels(
        np.log2(
            interpolate_probabilities(random_counts)
            / interpolate_probabilities(ordinary_counts)
        ).ravel()
    )


def interpolate_probabilities(counts: np.ndarray) -> np.ndarray:
    """Return each symbol's probability given the previous two. Rare contexts back off to the next lower order."""
    estimate = np.full(NUM_SYMBOLS, 1 / NUM_SYMBOLS)
    probabilities = ORDER_WEIGHTS[0] * estimate
    for weight, ngram_counts in zip(
        ORDER_WEIGHTS[1:], (counts.sum(axis=(0, 1)), counts.sum(axis=0), counts)
    ):
        estimate = (ngram_counts + NUM_SYMBOLS * estimate) / (
            ngram_counts.sum(axis=-1, keepdims=True) + NUM_SYMBOLS
        )
        probabilities = probabilities + weight * estimate
    return probabilities


def _encode_trigrams(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Encode each character and the two preceding it in the same string as one integer."""
    symbols = _SYMBOL_OF_BYTE[data]
    positions = concat_ranges(0, np.diff(offsets))
    return sum(
        np.roll(symbols, lag) * (positions >= lag) * NUM_SYMBOLS**lag
        for lag in range(3)
    )
