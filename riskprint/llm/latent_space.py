"""Latent semantic analysis (LSA) of short passages: hashed TF-IDF reduced by a distributed randomised SVD."""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, xxhash64

from riskprint.llm.arrays import (
    sizes_to_offsets,
    offsets_to_row_indices,
    pack_binary,
    concat_ranges,
    run_offsets,
    unpack_binary,
)
from riskprint.llm.texts import (
    ALPHANUMERIC,
    Words,
    chunks,
    map_chunks,
    prepare_session,
    split_words,
    clean_text,
)
from riskprint.llm.workspace import Workspace, broadcast_if_small, workspace
from riskprint.operators.task_sums import sum_over_tasks
from riskprint.session import get_core_count, get_shuffle_parallelism

_OVERSAMPLING = 8
_MIN_PASSAGES_PER_TASK = 100_000

# Bytes of packed terms per multiplication chunk, and vectors per summation batch (sized to fit the CPU cache).
_MULTIPLIED_BYTES = 1 << 19
_VECTORS_AT_ONCE = 1 << 9


@dataclass(frozen=True)
class LsaConfig:
    """Settings for passage splitting and dimensionality reduction.

    Passages are sliding windows of ``2 * stride`` words that start every ``stride`` words.
    """

    stride: int = 12
    term_bits: int = 15
    rank: int = 128
    power_iterations: int = 2
    seed: int = 42


class Passages(NamedTuple):
    """A batch of passages, each with its ``text`` index, ``first`` word position and first ``half`` index.

    ``halves`` has one row of term ids per stride. Short rows are padded with the id after the last real term.
    """

    words: Words
    halves: np.ndarray
    text: np.ndarray
    first: np.ndarray
    half: np.ndarray

    def terms(self, indices: np.ndarray | slice = slice(None)) -> np.ndarray:
        return np.hstack(
            [self.halves[self.half[indices]], self.halves[self.half[indices] + 1]]
        )


def split_passages(texts: pa.Array, config: LsaConfig) -> Passages:
    """Split texts into overlapping passages, ignoring case and punctuation.

    Every word is covered. A text with no words produces no passages.
    """
    words = split_words(texts, ALPHANUMERIC)
    stride = config.stride
    word_counts = np.diff(words.offsets)
    half_counts = np.where(word_counts > 0, np.maximum(-(-word_counts // stride), 2), 0)
    half_offsets = sizes_to_offsets(half_counts)
    passage_counts = np.maximum(half_counts - 1, 0)
    halves = np.full(half_offsets[-1] * stride, 1 << config.term_bits, np.int32)
    halves[concat_ranges(half_offsets[:-1] * stride, word_counts)] = (
        words.hashes >> 64 - config.term_bits
    )
    text_idx = offsets_to_row_indices(sizes_to_offsets(passage_counts))
    passage_idx = concat_ranges(0, passage_counts)
    return Passages(
        words,
        halves.reshape(-1, stride),
        text_idx,
        passage_idx * stride,
        half_offsets[text_idx] + passage_idx,
    )


class LatentSpace(NamedTuple):
    """A fitted LSA model: per-term ``idf``, IDF-weighted ``term_vectors`` and the ``singular_values``."""

    reduction: LsaConfig
    idf: np.ndarray
    term_vectors: np.ndarray
    singular_values: np.ndarray

    def embed(
        self, passages: Passages, indices: np.ndarray | slice = slice(None)
    ) -> np.ndarray:
        """Return a unit vector for each passage in ``indices``, or zeros if its projection is zero."""
        vectors = np.zeros(
            (len(passages.half[indices]), self.term_vectors.shape[1]), np.float32
        )
        for terms in passages.terms(indices).T:
            vectors += self.term_vectors.take(terms, axis=0)
        return (
            vectors
            / np.maximum(np.sqrt(np.einsum("ij,ij->i", vectors, vectors)), 1e-12)[
                :, None
            ]
        )


def fit_latent_space(
    docs: DataFrame, queries: DataFrame, config: LsaConfig = LsaConfig()
) -> LatentSpace:
    """Compute IDF weights over all passages of ``docs`` and find the leading right singular vectors.

    The matrix has one L2-normalised TF-IDF row per passage of each distinct text. ``queries`` are the texts to
    search for. Their total weight is at least that of the corpus, so the model retains their rare words. The matrix
    stays on the executors; each pass multiplies a thin basis by it and by its transpose (Halko et al., 2011).
    """
    prepare_session(docs.sparkSession)
    texts = docs.select(clean_text().alias("text"))
    queries = queries.select(clean_text().alias("text"))
    frequencies, num_passages = _count_passage_frequencies(texts, config)
    idf = np.append(np.log((num_passages + 2) / (frequencies + 1)), 0).astype(
        np.float32
    )

    num_query_passages = _count_passage_frequencies(queries, config)[1]
    queries = queries.withColumn(
        "weight", lit(max(num_passages / max(num_query_passages, 1), 1.0))
    )
    # Each task contributes a full basis-sized partial sum, so cap the task count at the core count.
    num_tasks = min(
        max(math.ceil((num_passages + num_query_passages) / _MIN_PASSAGES_PER_TASK), 1),
        get_core_count(docs.sparkSession),
    )

    basis_width = min(config.rank + _OVERSAMPLING, len(idf))
    basis = np.random.default_rng(config.seed).standard_normal(
        (len(idf), basis_width), np.float32
    )
    with workspace(docs.sparkSession, "latent-space") as work:
        weighted_texts = (
            _deduplicate_texts(work, texts)
            .withColumn("weight", lit(1.0))
            .union(queries)
        )
        term_matrix = work.keep(
            _build_term_matrix(weighted_texts, idf, config)
        ).coalesce(num_tasks)
        for _ in range(config.power_iterations):
            basis = _orthonormalize(
                _gram_product(term_matrix, num_tasks, basis, idf, config)
            )
        projected_gram = basis.T @ _gram_product(
            term_matrix, num_tasks, basis, idf, config
        )
    eigenvalues, eigenvectors = np.linalg.eigh(projected_gram.astype(np.float64))
    top_idx = np.argsort(-eigenvalues)[: config.rank]
    top_idx = top_idx[eigenvalues[top_idx] >= 1e-5 * eigenvalues.max()]
    term_vectors = basis @ eigenvectors[:, top_idx].astype(np.float32)
    term_vectors *= idf[:, None]
    return LatentSpace(config, idf, term_vectors, np.sqrt(eigenvalues[top_idx]))


def _orthonormalize(matrix: np.ndarray) -> np.ndarray:
    """Return orthonormal columns with the same span, zeroing any beyond the rank. Unlike QR, this needs no copies."""
    blocks = (block.astype(np.float64) for block in np.array_split(matrix, 16))
    eigenvalues, eigenvectors = np.linalg.eigh(sum(block.T @ block for block in blocks))
    scales = (
        np.where(eigenvalues > 1e-10 * eigenvalues[-1], eigenvalues, np.inf) ** -0.5
    )
    return matrix @ (eigenvectors * scales).astype(np.float32)


def _count_passage_frequencies(
    texts: DataFrame, config: LsaConfig
) -> tuple[np.ndarray, int]:
    """Return the number of passages containing each term, and the total number of passages."""
    size = (1 << config.term_bits) + 1

    def count_partition(batches: Iterator[pa.RecordBatch]) -> np.ndarray:
        counts = np.zeros(size, np.int64)
        for batch in batches:
            for chunk_slice in chunks(batch["text"]):
                terms = np.sort(
                    split_passages(batch["text"][chunk_slice], config).terms()
                )
                counts[:-1] += np.bincount(
                    terms[np.diff(terms, prepend=np.int32(-1)) > 0], minlength=size
                )[:-1]
                counts[-1] += len(terms)
        return counts

    counts = sum_over_tasks(
        texts,
        count_partition,
        size,
        get_shuffle_parallelism(texts.sparkSession),
        np.int64,
        max_fetched_values=0,
    )
    return counts[:-1], int(counts[-1])


def _deduplicate_texts(work: Workspace, texts: DataFrame) -> DataFrame:
    """Deduplicate on ``text``. If the duplicate hashes are small enough to broadcast, only duplicated texts are shuffled."""
    hashed = texts.withColumn("digest", xxhash64("text"))
    duplicate_hashes = broadcast_if_small(
        work.keep(hashed.groupBy("digest").count().filter("count > 1").select("digest"))
    )
    unique, duplicates = (
        hashed.join(duplicate_hashes, "digest", how).select("text")
        for how in ("left_anti", "left_semi")
    )
    return unique.union(duplicates.distinct())


def _build_term_matrix(
    weighted_texts: DataFrame, idf: np.ndarray, config: LsaConfig
) -> DataFrame:
    """Pack each text's term ids into ``halves``, and one scale factor per half into ``scales``.

    The scale is the text's weight divided by the squared norm of the passage starting at that half.
    No passage starts at a text's last half, so its scale is zero and texts can be safely concatenated.
    """
    term_dtype = np.min_scalar_type(len(idf) - 1)

    def encode_batch(batch: pa.RecordBatch) -> dict:
        passages = split_passages(batch["text"], config)
        terms = np.sort(passages.terms())
        positions = np.arange(terms.shape[1], dtype=np.int32)
        prior_occurrences = positions - np.maximum.accumulate(
            positions * (np.diff(terms, prepend=np.int32(-1)) > 0), axis=1
        )
        # Square each term count n by summing the first n odd numbers.
        squared_norms = np.maximum(
            ((2 * prior_occurrences + 1) * idf[terms] ** 2).sum(axis=1), 1e-12
        )
        scales = np.zeros(len(passages.halves), np.float32)
        scales[passages.half] = (
            batch["weight"].to_numpy()[passages.text] / squared_norms
        )
        passage_counts = np.bincount(passages.text, minlength=len(batch))
        offsets = sizes_to_offsets(passage_counts + (passage_counts > 0))
        halves = pack_binary(
            passages.halves.astype(term_dtype).ravel(), offsets * config.stride
        )
        return {"halves": halves, "scales": pack_binary(scales, offsets)}

    return map_chunks(weighted_texts, encode_batch, "halves binary, scales binary")


def _gram_product(
    term_matrix: DataFrame,
    num_tasks: int,
    basis: np.ndarray,
    idf: np.ndarray,
    config: LsaConfig,
) -> np.ndarray:
    """Compute ``A' W A basis`` for the TF-IDF matrix ``A`` and weights ``W`` stored in ``term_matrix``.

    Adjacent passages share a half, so each half is multiplied once and reused for both.
    """
    shape = basis.shape
    broadcast_basis = term_matrix.sparkSession.sparkContext.broadcast(
        basis * idf[:, None]
    )
    term_dtype = np.min_scalar_type(len(idf) - 1)

    def multiply_partition(batches: Iterator[pa.RecordBatch]) -> np.ndarray:
        product = np.zeros(shape, np.float32)
        for batch in batches:
            for chunk in (
                batch[chunk_slice]
                for chunk_slice in chunks(batch["halves"], _MULTIPLIED_BYTES)
            ):
                halves = unpack_binary(chunk["halves"], term_dtype)[0].reshape(
                    -1, config.stride
                )
                vectors = np.empty((len(halves), shape[1]), np.float32)
                for row_slice, sums in _row_sums(broadcast_basis.value, halves):
                    vectors[row_slice] = sums
                projected = vectors[:-1] + vectors[1:]
                projected *= unpack_binary(chunk["scales"], np.float32)[0][:-1, None]
                vectors[:-1], vectors[-1:] = projected, 0
                vectors[1:] += projected
                _scatter_add_to_terms(product, halves, vectors)
        return np.multiply(product, idf[:, None], out=product)

    try:
        return sum_over_tasks(
            term_matrix,
            multiply_partition,
            basis.size,
            num_tasks,
            np.float32,
            max_fetched_values=0,
        ).reshape(shape)
    finally:
        broadcast_basis.destroy()


def _row_sums(
    vectors: np.ndarray, indices: np.ndarray
) -> Iterator[tuple[slice, np.ndarray]]:
    """Sum the ``vectors`` selected by each row of ``indices``, yielding ``(row_slice, sums)`` in batches."""
    batch_size = max(_VECTORS_AT_ONCE // indices.shape[1], 1)
    for row_slice in (
        slice(start, start + batch_size) for start in range(0, len(indices), batch_size)
    ):
        yield row_slice, vectors.take(indices[row_slice].T, axis=0).sum(axis=0)


def _scatter_add_to_terms(
    product: np.ndarray, halves: np.ndarray, vectors: np.ndarray
) -> None:
    """Add each half's vector in place to its terms' rows of ``product``, batching terms with equal counts."""
    order = np.argsort(halves.ravel(), kind="stable")
    terms = halves.ravel()[order]
    half_idx = order // halves.shape[1]
    term_offsets = run_offsets(terms)
    counts = np.diff(term_offsets)
    for count in np.unique(counts).tolist():
        starts = term_offsets[:-1][counts == count]
        for row_slice, sums in _row_sums(
            vectors, half_idx[starts[:, None] + np.arange(count)]
        ):
            product[terms[starts[row_slice]]] += sums
