"""Pack documents into training sequences, placing similar documents next to each other.

Each document's hashed token counts are projected onto the corpus's top principal components, and the
documents are sorted along a Hilbert curve through that space. The sorted token stream is then split
into sequences. The curve is range-partitioned, and each partition is sorted and split independently,
offset by the token count of the preceding partitions, so the result does not depend on the partitioning.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_repeat,
    array_sort,
    arrow_udf,
    col,
    collect_list,
    concat,
    lit,
    pmod,
    struct,
    when,
    xxhash64,
)

from riskprint.llm.arrays import (
    GOLDEN,
    numbers,
    sizes_to_offsets,
    offsets_to_row_indices,
    pack_binary,
    concat_ranges,
    slices_by_size,
    unpack_binary,
)
from riskprint.llm.hilbert import hilbert_keys
from riskprint.llm.texts import chunks, select_id_and_text, map_chunks
from riskprint.llm.tokenizing import id_encoder, get_token_id_dtype
from riskprint.operators.ordering import with_bin
from riskprint.operators.task_sums import sum_over_tasks
from riskprint.session import materialize, get_shuffle_parallelism

HASHED_BITS = 7
HASHED_SIZE = 1 << HASHED_BITS
CURVE_BITS = 32
TOKENS_PER_RANGE = 1 << 24
MAX_RANGES = 200_000

_ENCODE_BATCH_BYTES = 4 << 20
_PIECES_SCHEMA = "doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long, curve_key long, ids binary"


def pack_along_curve(
    docs: DataFrame,
    tokenizer: bytes,
    end_id: int,
    sequence_length: int = 2048,
    dimensions: int = 4,
) -> DataFrame:
    """Split documents into pieces, each with ``length`` token ids from ``start``, at ``offset`` in ``sequence_id``.

    ``tokenizer`` is the content of a ``tokenizers`` file. ``end_id`` is appended to every document, so an
    empty or null text yields one token. ``ids`` stores a piece as little-endian uint32 values. Sequences
    are numbered from 0, and all but the last are full. Ties on ``curve_key`` are broken by a hash of the
    document's id and text. Duplicate rows and rows with a null id are packed like any other. Texts may be
    of any length, and other columns are not read.
    """
    if sequence_length < 1 or not 1 <= dimensions <= CURVE_BITS:
        raise ValueError(
            f"sequence_length must be positive, and dimensions from 1 to {CURVE_BITS}"
        )
    spark = docs.sparkSession
    dtype = get_token_id_dtype(tokenizer)
    if not 0 <= end_id <= np.iinfo(dtype).max:
        raise ValueError(f"end_id {end_id} does not fit the ids of this tokenizer")
    tokenizer_broadcast = spark.sparkContext.broadcast(tokenizer)

    def encode(batch: pa.RecordBatch) -> dict:
        ids, offsets = id_encoder(tokenizer_broadcast.value).encode(batch["text"])
        ids = np.insert(ids, offsets[1:], end_id)
        offsets = offsets + np.arange(len(offsets))
        vectors = pack_binary(
            _hashed_vectors(ids, offsets), np.arange(len(offsets)) * HASHED_SIZE
        )
        token_columns = {
            "doc_tokens": np.diff(offsets),
            "vector": vectors,
            "ids": pack_binary(ids, offsets),
        }
        return {"doc_id": batch["doc_id"], "tie": batch["tie"], **token_columns}

    texts = select_id_and_text(docs).withColumn("tie", xxhash64("doc_id", "text"))
    schema = "doc_id long, tie long, doc_tokens long, vector binary, ids binary"
    encoded = materialize(map_chunks(texts, encode, schema, budget=_ENCODE_BATCH_BYTES))

    total_tokens, centre, axes = _fit_principal_axes(encoded, dimensions)
    # The fractional salt spreads a skewed cell, such as one with many copies of a text, across many partitions.
    keyed = encoded.withColumn(
        "place",
        _hilbert_key_column(centre, axes) + pmod("tie", lit(1 << 20)) / (1 << 20),
    )
    sort_keys = materialize(keyed.select("place", "doc_tokens"))
    num_ranges = min(
        max(math.ceil(total_tokens / TOKENS_PER_RANGE), get_shuffle_parallelism(spark)),
        MAX_RANGES,
    )
    edges = sorted(
        set(
            sort_keys.approxQuantile(
                "place",
                [i / num_ranges for i in range(1, num_ranges + 1)],
                0.2 / num_ranges,
            )
        )
    )

    range_sizes = np.zeros(len(edges) + 1, np.int64)
    for range_id, num_tokens in (
        with_bin(sort_keys, "place", edges, "range")
        .groupBy("range")
        .sum("doc_tokens")
        .collect()
    ):
        range_sizes[range_id] = num_tokens
    range_starts = sizes_to_offsets(range_sizes)

    def split_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens_seen = 0
        for batch in batches:
            for chunk in (
                batch[row_slice] for row_slice in chunks(batch["ids"], 1 << 20)
            ):
                yield _split_at_sequence_boundaries(
                    chunk,
                    range_starts[chunk["range"][0].as_py()] + tokens_seen,
                    sequence_length,
                    dtype,
                )
                tokens_seen += chunk["doc_tokens"].to_numpy().sum()

    partitioned = with_bin(
        keyed.drop("vector"), "place", edges, "range"
    ).repartitionById(len(range_sizes), "range")
    return partitioned.sortWithinPartitions("place", "tie", "doc_id").mapInArrow(
        split_partition, _PIECES_SCHEMA
    )


def assemble_sequences(
    pieces: DataFrame, pad_id: int = 0, sequence_length: int = 2048
) -> DataFrame:
    """Return one row per sequence with ``input_ids``, unpadded ``n_tokens``, and its pieces' document ids and offsets.

    A sequence is padded to ``sequence_length`` unless its length is a power of two. Empty input yields no rows.
    """

    @arrow_udf("array<int>")
    def unpack_ids(packed: pa.Array) -> pa.Array:
        ids, offsets = unpack_binary(packed, np.dtype("<i4"))
        return pa.ListArray.from_arrays(offsets, ids)

    sorted_pieces = array_sort(collect_list(struct("offset", "doc_id", "ids")))
    sequences = pieces.groupBy("sequence_id").agg(
        sorted_pieces.alias("pieces"), F.sum("length").alias("n_tokens")
    )
    n_tokens = col("n_tokens")
    padding = (
        when(n_tokens.bitwiseAND(n_tokens - 1) != 0, sequence_length - n_tokens)
        .otherwise(0)
        .cast("int")
    )
    ids = unpack_ids(
        aggregate("pieces.ids", lit(b""), lambda acc, piece: concat(acc, piece))
    )
    padded = concat(ids, array_repeat(lit(pad_id), padding)).alias("input_ids")
    piece_columns = col("pieces.doc_id").alias("doc_ids"), col("pieces.offset").alias(
        "offsets"
    )
    return sequences.select("sequence_id", padded, "n_tokens", *piece_columns)


def _hashed_vectors(ids: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Feature-hash each document's tokens, storing the square root of each bucket's relative frequency as a byte."""
    sizes = np.diff(offsets)
    vectors = np.empty((len(sizes), HASHED_SIZE), np.uint8)
    for row_slice in slices_by_size(sizes + HASHED_SIZE, 1 << 16):
        bounds = offsets[row_slice.start : row_slice.stop + 1]
        buckets = (ids[bounds[0] : bounds[-1]] * GOLDEN >> 64 - HASHED_BITS).view(
            np.int64
        )
        counts = np.bincount(
            offsets_to_row_indices(bounds) * HASHED_SIZE + buckets,
            minlength=vectors[row_slice].size,
        )
        vectors[row_slice] = np.rint(
            255 * np.sqrt(counts.reshape(-1, HASHED_SIZE) / sizes[row_slice, None])
        )
    return vectors


def _fit_principal_axes(
    encoded: DataFrame, dimensions: int
) -> tuple[int, np.ndarray, np.ndarray]:
    """Return the token count, the mean vector, and the principal axes divided by the first's standard deviation.

    Moments are accumulated as integers, so they do not depend on summation order.
    """
    gram_size = HASHED_SIZE + 1

    def compute_moments(batches: Iterator[pa.RecordBatch]) -> np.ndarray:
        gram = np.zeros((gram_size, gram_size), np.int64)
        num_tokens = 0
        for batch in batches:
            rows = np.column_stack(
                [
                    unpack_binary(batch["vector"])[0].reshape(-1, HASHED_SIZE),
                    np.ones(len(batch)),
                ]
            )
            gram += (rows.T @ rows).astype(np.int64)
            num_tokens += batch["doc_tokens"].to_numpy().sum()
        return np.append(gram, num_tokens)

    features = encoded.select("vector", "doc_tokens")
    num_tasks = encoded.rdd.getNumPartitions()
    sums = sum_over_tasks(
        features,
        compute_moments,
        gram_size * gram_size + 1,
        max(num_tasks, 1),
        np.int64,
    )
    moments = sums[:-1].reshape(gram_size, gram_size) / max(sums[-2], 1)
    centre = moments[-1, :-1]
    variances, eigenvectors = np.linalg.eigh(
        moments[:-1, :-1] - np.outer(centre, centre)
    )
    axes = eigenvectors[:, : -dimensions - 1 : -1]
    signs = np.sign(axes[np.abs(axes).argmax(axis=0), np.arange(dimensions)])
    return int(sums[-1]), centre, axes * signs / math.sqrt(max(variances[-1], 1e-9))


def _hilbert_key_column(centre: np.ndarray, axes: np.ndarray) -> Column:
    bits = CURVE_BITS // axes.shape[1]

    @arrow_udf("long")
    def compute_key(vectors: pa.Array) -> pa.Array:
        points = (unpack_binary(vectors)[0].reshape(-1, HASHED_SIZE) - centre) @ axes
        cells = np.minimum((1 + np.tanh(points / 2)) * (1 << bits - 1), (1 << bits) - 1)
        return pa.array(hilbert_keys(cells, bits))

    return compute_key("vector")


def _split_at_sequence_boundaries(
    batch: pa.RecordBatch, token_offset: int, sequence_length: int, dtype: np.dtype
) -> pa.RecordBatch:
    """Split sorted documents at sequence boundaries. ``token_offset`` is the number of tokens preceding the batch."""
    ids, offsets = unpack_binary(batch["ids"], dtype)
    doc_tokens, sort_keys = numbers(batch, "doc_tokens", "place")
    doc_offsets = offsets + token_offset
    first_sequence = doc_offsets[:-1] // sequence_length
    piece_counts = (doc_offsets[1:] - 1) // sequence_length - first_sequence + 1
    doc_indices = offsets_to_row_indices(sizes_to_offsets(piece_counts))
    sequence_ids = concat_ranges(first_sequence, piece_counts)
    piece_offsets = np.append(
        np.maximum(doc_offsets[doc_indices], sequence_ids * sequence_length),
        doc_offsets[-1],
    )
    return pa.record_batch(
        {
            "doc_id": batch["doc_id"].take(doc_indices),
            "start": piece_offsets[:-1] - doc_offsets[doc_indices],
            "length": np.diff(piece_offsets),
            "doc_tokens": doc_tokens[doc_indices],
            "sequence_id": sequence_ids,
            "offset": piece_offsets[:-1] % sequence_length,
            "curve_key": sort_keys[doc_indices].astype(np.int64),
            "ids": pack_binary(ids.astype("<u4"), piece_offsets - token_offset),
        }
    )
