"""Model inference as column functions. Weights are broadcast once, and lists are processed in Arrow batches."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf

from riskprint.functions.basic import ColumnOrName
from riskprint.functions.sequences import framed, truncate_tokens
from riskprint.model.batches import (
    Ragged,
    vectors_to_matrix,
    matrix_to_vectors,
    batch_by_width,
    deduplicate_lists,
)
from riskprint.model.network import OPENING, Network, softmax_cross_entropy
from riskprint.model.weights import Model, ModelError
from riskprint.operators.encoding import make_name_encoder
from riskprint.session import ship_package
from riskprint.tokens import CLS, FIRST_APP_TOKEN, IGNORE_INDEX, SEP, UNK
from riskprint.vocabulary import Vocabulary

BATCH_SIZE = 256

# Number of rows whose full-vocabulary logits are held in memory at a time.
LOGIT_BATCH_SIZE = 16

_MAX_ABLATIONS_PER_BATCH = 10_000


def check_vocabulary(model: Model, vocabulary: Vocabulary) -> None:
    if len(vocabulary) > model.architecture.vocab_size:
        raise ModelError(
            f"the model has vectors for {model.architecture.vocab_size:,} of {len(vocabulary):,} tokens"
        )


class Scorer:
    """Runs inference without dropout or padding, in double precision by default.

    Lists are grouped by length into batches of at most ``batch_size``. A list's embedding and
    score depend only on its own tokens, so identical lists get exactly the same score.
    """

    def __init__(
        self,
        spark: SparkSession,
        model: Model,
        batch_size: int = BATCH_SIZE,
        precision: type = np.float64,
    ):
        if batch_size < 1:
            raise ValueError("the batch size must be at least 1")
        ship_package(spark)
        self.architecture = model.architecture
        self._spark = spark
        self._batch_size = batch_size
        self._model = spark.sparkContext.broadcast(model.in_precision(precision))

    def embedding(self, tokens: ColumnOrName) -> Column:
        """Return the encoder's embedding of a token list."""
        return self._apply(_embeddings, "array<double>", self._input_ids(tokens))

    def default_probability(self, tokens: ColumnOrName) -> Column:
        """Return the predicted probability of default for a token list."""
        return self._apply(_default_probabilities, "double", self._input_ids(tokens))

    def probabilities_without(self, tokens: ColumnOrName) -> Column:
        """Return the leave-one-out default probability for each distinct app ``token`` in the truncated list.

        ``probs_without`` is the probability with all occurrences of that token removed.
        """
        return_type = "array<struct<probs_without: double, token: int>>"
        return self._apply(
            _leave_one_out_probabilities, return_type, self._input_ids(tokens)
        )

    def name_scores(self, names: ColumnOrName, vocabulary: Vocabulary) -> Column:
        """Encode and score app names in one UDF call, returning the ``apps`` and ``unknown`` counts and ``probs``."""
        encode = make_name_encoder(self._spark, vocabulary)
        return_type = "struct<apps: int, unknown: int, probs: double>"
        return self._apply(
            lambda network, batch_size, batch: _score_with_app_counts(
                network, batch_size, encode(batch)
            ),
            return_type,
            names,
        )

    def masked_predictions(
        self, input_ids: ColumnOrName, labels: ColumnOrName, top_k: int = 0
    ) -> Column:
        """Return ``pos``, ``label``, ``loss`` and ``top_tokens`` for each masked target of an unpadded example."""
        return_type = (
            "array<struct<pos: int, label: int, loss: double, top_tokens: array<int>>>"
        )
        return self._apply(
            lambda *args: _masked_predictions(*args, top_k),
            return_type,
            input_ids,
            labels,
        )

    def head_loss(self, head_output: ColumnOrName, label: ColumnOrName) -> Column:
        """Return the full-vocabulary cross-entropy for a stored output of the masked-token head."""
        return self._apply(_head_losses, "double", head_output, label)

    def head_rank(self, head_output: ColumnOrName, label: ColumnOrName) -> Column:
        """Return the label's rank for a stored head output: 1 plus the number of strictly higher logits."""
        return self._apply(_head_ranks, "int", head_output, label)

    def _input_ids(self, tokens: ColumnOrName) -> Column:
        return framed(truncate_tokens(tokens, self.architecture.max_len))

    def _apply(
        self,
        batch_fn: Callable[..., pa.Array],
        return_type: str,
        *columns: ColumnOrName,
    ) -> Column:
        broadcast_model = self._model
        batch_size = self._batch_size

        def apply_model(*arrays: pa.Array) -> pa.Array:
            return batch_fn(Network(broadcast_model.value), batch_size, *arrays)

        # Mark the UDF nondeterministic so that Spark does not duplicate this expensive call in pushed-down filters.
        return arrow_udf(apply_model, return_type).asNondeterministic()(*columns)


def _validate_inputs(network: Network, input_ids: pa.Array) -> Ragged:
    inputs = Ragged(input_ids)
    if ((inputs.values < 0) | (inputs.values >= network.architecture.vocab_size)).any():
        raise ModelError("a list holds a token that the model has no vector for")
    return inputs


def _cls_vectors(network: Network, batch_size: int, input_ids: pa.Array) -> np.ndarray:
    unique_lists, inverse_indices = deduplicate_lists(input_ids)
    inputs = _validate_inputs(network, unique_lists)
    vectors = np.empty((len(unique_lists), 1, network.architecture.hidden_size))
    for rows, width in batch_by_width(inputs.lengths, batch_size):
        vectors[rows], _ = network.encode(inputs.block(rows, width), OPENING)
    return vectors[inverse_indices]


def _embeddings(network: Network, batch_size: int, input_ids: pa.Array) -> pa.Array:
    return matrix_to_vectors(_cls_vectors(network, batch_size, input_ids)[:, 0])


def _default_probabilities(
    network: Network, batch_size: int, input_ids: pa.Array
) -> pa.Array:
    return pa.array(_chances(network, _cls_vectors(network, batch_size, input_ids)))


def _chances(network: Network, vectors: np.ndarray) -> np.ndarray:
    logits, _ = network.class_logits(vectors)
    return np.exp(-np.logaddexp(0, logits[:, 0, 0] - logits[:, 0, 1]))


def _leave_one_out_probabilities(
    network: Network, batch_size: int, input_ids: pa.Array
) -> pa.Array:
    """Score each list with each of its distinct apps removed in turn.

    In double precision, ablations of apps that occur once reuse the list's first attention
    computation. The remaining ablations are scored as separate lists.
    """
    inputs = _validate_inputs(network, input_ids)
    row_ids = inputs.row_numbers()
    app_indices = np.flatnonzero(inputs.values >= FIRST_APP_TOKEN)
    row_token_keys = (
        row_ids[app_indices] * network.architecture.vocab_size
        + inputs.values[app_indices]
    )
    _, first_indices, counts = np.unique(
        row_token_keys, return_index=True, return_counts=True
    )
    ablation_indices = app_indices[first_indices]
    use_fast_path = np.zeros(len(row_ids), bool)
    probs = np.full(len(row_ids), np.nan)
    use_fast_path[ablation_indices[counts == 1]] = (
        network.tensors["token"].dtype == np.float64
    )

    for rows, width in batch_by_width(inputs.lengths, batch_size):
        flat_indices = inputs.starts[rows, None] + np.arange(width)
        if (ablation_mask := use_fast_path[flat_indices]).any():
            vectors = network.openings_without(
                inputs.values[flat_indices], ablation_mask
            )
            with np.errstate(invalid="ignore"):
                probs[flat_indices[ablation_mask]] = _chances(
                    network, vectors[ablation_mask][:, None]
                )

    fallback_indices = ablation_indices[np.isnan(probs[ablation_indices])]
    for chunk in (
        fallback_indices[start : start + _MAX_ABLATIONS_PER_BATCH]
        for start in range(0, len(fallback_indices), _MAX_ABLATIONS_PER_BATCH)
    ):
        full_lists = Ragged(input_ids.take(row_ids[chunk]))
        keep_mask = full_lists.values != np.repeat(
            inputs.values[chunk], full_lists.lengths
        )
        offsets = np.append(0, keep_mask.cumsum())[
            np.append(full_lists.starts, len(keep_mask))
        ].astype(np.int32)
        ablated_lists = pa.ListArray.from_arrays(offsets, full_lists.values[keep_mask])
        probs[chunk] = _default_probabilities(
            network, batch_size, ablated_lists
        ).to_numpy()

    fields = [probs[ablation_indices], inputs.values[ablation_indices].astype(np.int32)]
    offsets = (
        row_ids[ablation_indices]
        .searchsorted(np.arange(len(input_ids) + 1))
        .astype(np.int32)
    )
    return pa.ListArray.from_arrays(
        offsets, pa.StructArray.from_arrays(fields, ["probs_without", "token"])
    )


def _score_with_app_counts(
    network: Network, batch_size: int, lists: pa.Array
) -> pa.Array:
    tokens = Ragged(lists)
    unknown_counts = np.bincount(
        tokens.row_numbers()[tokens.values == UNK], minlength=len(lists)
    )
    probs = _default_probabilities(
        network, batch_size, tokens.framed(CLS, SEP, network.architecture.max_len)
    )
    fields = [tokens.lengths.astype(np.int32), unknown_counts.astype(np.int32), probs]
    return pa.StructArray.from_arrays(fields, ["apps", "unknown", "probs"])


def _iter_logit_batches(
    network: Network, head_outputs: np.ndarray
) -> Iterator[tuple[slice, np.ndarray]]:
    head_outputs = head_outputs.astype(network.tensors["token"].dtype)
    for start in range(0, len(head_outputs), LOGIT_BATCH_SIZE):
        rows = slice(start, start + LOGIT_BATCH_SIZE)
        yield rows, network.token_logits(head_outputs[rows])[0]


def _top_k_tokens(logits: np.ndarray, count: int) -> np.ndarray:
    """Return each row's top ``count`` tokens by descending logit, breaking ties by lowest token ID."""
    remaining_logits = logits.copy() if count > 1 else logits
    tokens = np.empty((len(logits), count), np.int32)
    for rank in range(count):
        if rank:
            remaining_logits[np.arange(len(logits)), tokens[:, rank - 1]] = -np.inf
        tokens[:, rank] = remaining_logits.argmax(axis=1)
    return tokens


def _masked_predictions(
    network: Network, batch_size: int, input_ids: pa.Array, labels: pa.Array, top_k: int
) -> pa.Array:
    inputs = _validate_inputs(network, input_ids)
    label_lists = Ragged(labels)
    target_indices = np.flatnonzero(label_lists.values != IGNORE_INDEX)
    row_ids = label_lists.row_numbers()[target_indices]
    target_tokens = label_lists.values[target_indices]

    vectors = np.empty(
        (len(target_indices), network.architecture.hidden_size),
        network.tensors["token"].dtype,
    )
    for rows, width in batch_by_width(inputs.lengths, batch_size):
        batch_rows, positions = np.nonzero(
            label_lists.block(rows, width) != IGNORE_INDEX
        )
        if len(positions):
            encoded = network.vectors_at(
                inputs.block(rows, width), batch_rows, positions
            )
            vectors[
                target_indices.searchsorted(
                    label_lists.starts[rows[batch_rows]] + positions
                )
            ] = encoded

    losses = np.empty(len(target_indices))
    top_tokens = np.empty((len(target_indices), top_k), np.int32)
    for rows, logits in _iter_logit_batches(network, network.masked_head(vectors)[0]):
        top_tokens[rows] = _top_k_tokens(logits, top_k)
        losses[rows], _ = softmax_cross_entropy(logits, target_tokens[rows])

    fields = [
        (target_indices - label_lists.starts[row_ids]).astype(np.int32),
        target_tokens.astype(np.int32),
        losses,
        matrix_to_vectors(top_tokens),
    ]
    predictions = pa.StructArray.from_arrays(
        fields, ["pos", "label", "loss", "top_tokens"]
    )
    return pa.ListArray.from_arrays(
        row_ids.searchsorted(np.arange(len(labels) + 1)).astype(np.int32), predictions
    )


def _head_losses(
    network: Network, _batch_size: int, head_outputs: pa.Array, labels: pa.Array
) -> pa.Array:
    tokens = labels.to_numpy()
    losses = np.empty(len(labels))
    for rows, logits in _iter_logit_batches(
        network, vectors_to_matrix(head_outputs, network.architecture.token_size)
    ):
        losses[rows], _ = softmax_cross_entropy(logits, tokens[rows])
    return pa.array(losses)


def _head_ranks(
    network: Network, _batch_size: int, head_outputs: pa.Array, labels: pa.Array
) -> pa.Array:
    tokens = labels.to_numpy()
    ranks = np.empty(len(labels), np.int32)
    for rows, logits in _iter_logit_batches(
        network, vectors_to_matrix(head_outputs, network.architecture.token_size)
    ):
        ranks[rows] = 1 + (
            logits > np.take_along_axis(logits, tokens[rows, None], axis=1)
        ).sum(axis=1)
    return pa.array(ranks)
