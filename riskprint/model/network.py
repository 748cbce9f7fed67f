"""Forward and backward passes of the encoder for one batch of unpadded inputs.

Each layer returns its output and a backward function, so inference and training share one implementation.
In float64, each row of a batch is multiplied separately, which makes its result bitwise independent of the
rest of the batch. Training packs its sequences into a single row.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from functools import cache, partial

import numpy as np

from riskprint.model.batches import (
    POSITIONS_PER_BLOCK,
    iter_chunks,
    raise_mmap_threshold,
)
from riskprint.model.weights import Model
from riskprint.tokens import PAD

# Layer norm epsilon, and the frequency base of the rotary position embeddings (RoPE).
NORM_GUARD, ROTARY_BASE = 1e-12, 10_000.0

BackwardFn = Callable[[np.ndarray], np.ndarray]
LayerOutput = tuple[np.ndarray, BackwardFn]
PositionIndex = slice | np.ndarray

_ALL, OPENING = slice(None), slice(0, 1)

# An attention score this far below the maximum can still be exponentiated in float64 without underflow.
_MAX_SCORE_RANGE = 600

# Number of adjacent ablated positions that share the attention computation over the rest of the sequence.
_ABLATION_BATCH_SIZE = 8

# Sequences are ablated in batches of up to this many positions, counted across all of those ablations.
_ABLATION_POSITIONS_PER_BLOCK = 2 * POSITIONS_PER_BLOCK

_CDF_REACH, _CDF_STEPS = 9, 1024
_TANH_REACH, _TANH_DEGREE = 5.0, 5


@cache
def _normal_cdf_series() -> list[np.ndarray]:
    """Tabulate Taylor coefficients of the normal CDF on a fine grid, highest order first, as NumPy has no ``erf``."""
    grid = np.arange(-_CDF_REACH * _CDF_STEPS, _CDF_REACH * _CDF_STEPS + 1) / _CDF_STEPS
    pdf = np.exp(-grid * grid / 2) / math.sqrt(2 * math.pi)
    cdf = np.array([math.erfc(-point / math.sqrt(2)) / 2 for point in grid])
    series = [cdf, pdf, -grid * pdf / 2, (grid * grid - 1) * pdf / 6]
    return [term / _CDF_STEPS**power for power, term in enumerate(series)][::-1]


def _normal_cdf_float64(x: np.ndarray) -> np.ndarray:
    offset = np.clip(x, -_CDF_REACH, _CDF_REACH)
    offset *= _CDF_STEPS
    nearest = np.rint(offset)
    offset -= nearest
    indices = nearest.astype(np.intp)
    indices += _CDF_REACH * _CDF_STEPS
    leading_coeff, *lower_coeffs = _normal_cdf_series()
    cdf = leading_coeff.take(indices, mode="clip")
    for coeff in lower_coeffs:
        cdf *= offset
        cdf += coeff.take(indices, mode="clip", out=nearest)
    return cdf


@cache
def _fit_tanh_polynomial() -> list[float]:
    """Fit the polynomial p, highest order first, so that (1 + tanh(x p(x^2))) / 2 approximates the normal CDF."""
    grid = np.linspace(0, _TANH_REACH, 1_000)[1:]
    erf = np.array([math.erf(point / math.sqrt(2)) for point in grid])
    return np.polyfit(
        grid * grid, np.arctanh(erf) / grid, _TANH_DEGREE, w=grid * (1 - erf * erf)
    ).tolist()


def _normal_cdf_float32(x: np.ndarray) -> np.ndarray:
    """Approximate the normal CDF with tanh: accurate enough for float32, and several times faster than a lookup."""
    squares = x * x
    squares.clip(0, _TANH_REACH**2, out=squares)
    leading_coeff, *middle_coeffs, constant = _fit_tanh_polynomial()
    cdf = squares * leading_coeff
    for coeff in middle_coeffs:
        cdf += coeff
        cdf *= squares
    cdf += constant
    cdf *= x
    np.tanh(cdf, out=cdf)
    cdf += 1
    cdf *= 0.5
    return cdf


def _gelu_derivative(x: np.ndarray, cdf: np.ndarray) -> np.ndarray:
    derivative = x * x
    derivative *= -0.5
    derivative -= math.log(2 * math.pi) / 2
    np.exp(derivative, out=derivative)
    derivative *= x
    derivative += cdf
    return derivative


def gelu(x: np.ndarray, training: bool = True) -> LayerOutput:
    """Apply GELU to ``x`` in place. Only the derivatives are saved for the backward pass, and only if ``training``."""
    normal_cdf = _normal_cdf_float32 if x.dtype == np.float32 else _normal_cdf_float64
    derivatives = []
    for (values,) in iter_chunks(x):
        cdf = normal_cdf(values)
        if training:
            derivatives.append(_gelu_derivative(values, cdf))
        values *= cdf

    def backward(dy: np.ndarray) -> np.ndarray:
        for (gradients,), derivative in zip(iter_chunks(dy), derivatives, strict=True):
            gradients *= derivative
        return dy

    return x, backward


@cache
def _rotary_factors(length: int, num_pairs: int, dtype: np.dtype) -> np.ndarray:
    """Return the RoPE rotation for each position and pair of dimensions, as unit complex numbers."""
    angles = np.outer(
        np.arange(length), ROTARY_BASE ** (-np.arange(num_pairs) / num_pairs)
    )
    return np.exp(1j * angles).astype(np.result_type(dtype, np.complex64))


def _row_means(*factors: np.ndarray) -> np.ndarray:
    return (
        np.einsum(",".join(["...i"] * len(factors)) + "->...", *factors)[..., None]
        / factors[0].shape[-1]
    )


def _row_maxima(x: np.ndarray) -> np.ndarray:
    """Return the maximum over the last axis. This is several times faster than ``max`` on short rows."""
    return np.maximum.reduceat(
        x.reshape(-1), np.arange(0, x.size, x.shape[-1])
    ).reshape(*x.shape[:-1], 1)


def _split_heads(
    x: np.ndarray, run: tuple[slice, slice], lists: int, heads: int
) -> np.ndarray:
    """Return a view of a run of equal-length sequences, with shape (sequence, head, position, head_dim)."""
    return x[run].reshape(lists, -1, heads, x.shape[2] // heads).swapaxes(1, 2)


def _leave_one_out_sums(
    gaps: np.ndarray, values: np.ndarray, *weight_pairs: tuple[np.ndarray, np.ndarray]
) -> Iterator[np.ndarray]:
    """Yield weighted sums of ``values``, leaving out each of the adjacent positions in ``gaps`` in turn.

    Each result has shape (sequence, head, gap, value_dim, query). Each pair holds one set of queries' attention
    weights for the keys before a gap and for the keys that shift left after it. Only keys between the first and
    last gap can fall on either side, so all other keys are summed once.
    """
    first = gaps[0]
    last = gaps[-1]
    left_values = values[..., :-1]
    right_values = values[..., 1:]
    is_left, (num_seqs, heads, value_dim, _) = (
        np.arange(first, last) < gaps[:, None, None],
        values.shape,
    )
    between = [
        left_values[:, :, None, :, first:last] * is_left,
        right_values[:, :, None, :, first:last] * ~is_left,
    ]
    between = np.concatenate(between, axis=4).reshape(
        num_seqs, heads, len(gaps) * value_dim, -1
    )
    for left_weights, right_weights in weight_pairs:
        shared = (
            left_values[..., :first] @ left_weights[:, :, :first]
            + right_values[..., last:] @ right_weights[:, :, last:]
        )
        sums = between @ np.concatenate(
            [left_weights[:, :, first:last], right_weights[:, :, first:last]], axis=2
        )
        sums = sums.reshape(num_seqs, heads, len(gaps), value_dim, -1)
        sums += shared[:, :, None]
        yield sums


def softmax_cross_entropy(
    logits: np.ndarray, labels: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each row's cross-entropy and softmax denominator, overwriting ``logits`` with the softmax numerators."""
    logits -= logits.max(axis=1, keepdims=True)
    label_logits = logits[np.arange(len(labels)), labels]
    sum_exp = np.einsum("ij->i", np.exp(logits, out=logits))
    return np.log(sum_exp) - label_logits, sum_exp


class Network:
    """Runs a model. For training, pass ``gradient`` to accumulate gradients into and ``rng`` to enable dropout."""

    def __init__(
        self,
        model: Model,
        gradient: Model | None = None,
        rng: np.random.Generator | None = None,
    ):
        raise_mmap_threshold()
        self.architecture = model.architecture
        self.tensors = model.tensors()
        self.random = rng
        self.gradients = gradient.tensors() if gradient else None
        self._laid_out: dict[str, np.ndarray] = {}
        # RoPE rotates a head's dimensions i and i + half together. Interleave them so each pair is one complex number.
        halves = np.arange(self.architecture.hidden_size).reshape(
            self.architecture.heads, 2, -1
        )
        self._paired = halves.transpose(0, 2, 1).ravel()

    def encode(
        self,
        input_ids: np.ndarray,
        output_positions: PositionIndex = _ALL,
        lengths: np.ndarray | None = None,
    ) -> LayerOutput:
        """Return the final hidden states at ``output_positions``, the only positions the last block computes.

        Either each row is one sequence, or a single row packs sequences of ascending ``lengths``, in which case
        ``output_positions`` must be an array.
        """
        lengths = np.array(input_ids.shape[1:]) if lengths is None else lengths
        return self._chain(
            input_ids, self._embed, *self._blocks(lengths, output_positions)
        )

    def vectors_at(
        self, input_ids: np.ndarray, rows: np.ndarray, positions: np.ndarray
    ) -> np.ndarray:
        """Return the final hidden states at the given rows and positions of equal-length sequences.

        All other positions skip the last block's feed-forward layers.
        """
        lengths = np.array(input_ids.shape[1:])
        last_prefix = f"b{self.architecture.layers - 1}."
        x, _ = self._chain(input_ids, self._embed, *self._blocks(lengths, _ALL)[:-1])
        attn_output, _ = self._attention(
            last_prefix, lengths, slice(0, positions.max() + 1), x
        )
        return self._feed_forward(
            last_prefix, x[rows, positions] + attn_output[rows, positions]
        )[0]

    def openings_without(
        self, input_ids: np.ndarray, ablation_mask: np.ndarray
    ) -> np.ndarray:
        """Return each row's final first-token hidden state with each position in ``ablation_mask`` removed in turn.

        Later tokens shift left to fill the gap. Positions that are not ablated get NaN, as do rows whose attention
        scores span too wide a range to be shared between ablations.
        """
        vectors = np.full((*input_ids.shape, self.architecture.hidden_size), np.nan)
        embeddings = self._embed(input_ids)[0]
        length = input_ids.shape[1]
        layers = [
            partial(self._feed_forward, "b0."),
            *self._blocks(np.array([length - 1]), OPENING)[1:],
        ]
        batch_size = max(
            _ABLATION_POSITIONS_PER_BLOCK // (length * _ABLATION_BATCH_SIZE), 1
        )
        for batch in (
            slice(start, start + batch_size)
            for start in range(0, len(input_ids), batch_size)
        ):
            for rows, positions, x, context in self._closed_up(
                embeddings[batch], ablation_mask[batch]
            ):
                x += self._linear("b0.out", context)[0]
                del context
                vectors[batch][rows, positions] = self._chain(x, *layers)[0][:, 0]
        return vectors

    def class_logits(self, vectors: np.ndarray) -> LayerOutput:
        dropout = partial(self._dropout, rate=self.architecture.classifier_dropout)
        return self._chain(vectors, dropout, partial(self._linear, "classifier"))

    def masked_head(self, vectors: np.ndarray) -> LayerOutput:
        return self._chain(
            vectors,
            partial(self._linear, "mlm_dense"),
            self._gelu,
            partial(self._norm, "mlm_norm"),
        )

    def token_logits(self, head_outputs: np.ndarray) -> LayerOutput:
        """Compute logits over the vocabulary. The output weights are tied to the token embeddings."""
        logits = head_outputs @ self._transposed("token")
        logits += self.tensors["mlm_bias"]

        def backward(dy: np.ndarray) -> np.ndarray:
            self.gradients["token"] += dy.T @ head_outputs
            self.gradients["mlm_bias"] += dy.sum(axis=0)
            return dy @ self.tensors["token"]

        return logits, backward

    def _chain(
        self, x: np.ndarray, *layers: Callable[[np.ndarray], LayerOutput]
    ) -> LayerOutput:
        """Apply layers in order. Backward functions hold activations, so keep them only in training and until used."""
        backward_fns = []
        for layer in layers:
            x, backward_fn = layer(x)
            if self.gradients:
                backward_fns.append(backward_fn)
            del backward_fn

        def backward(dy: np.ndarray) -> np.ndarray:
            for _ in layers:
                dy = backward_fns.pop()(dy)
            return dy

        return x, backward

    def _gelu(self, x: np.ndarray) -> LayerOutput:
        return gelu(x, training=bool(self.gradients))

    def _transposed(
        self, name: str, rows: np.ndarray | slice = slice(None)
    ) -> np.ndarray:
        """Return a transposed weight matrix. Weights are fixed at inference, so cache a contiguous copy for speed."""
        if self.gradients:
            return self.tensors[name][rows].T
        if name not in self._laid_out:
            self._laid_out[name] = self.tensors[name][rows].T.copy()
        return self._laid_out[name]

    def _embed(self, input_ids: np.ndarray) -> LayerOutput:
        projection = (
            [partial(self._linear, "proj")] if "proj.weight" in self.tensors else []
        )
        return self._chain(
            input_ids,
            self._lookup,
            partial(self._norm, "emb_norm"),
            self._dropout,
            *projection,
        )

    def _blocks(
        self, lengths: np.ndarray, output_positions: PositionIndex
    ) -> list[Callable[[np.ndarray], LayerOutput]]:
        last = self.architecture.layers - 1
        return [
            partial(
                self._block, f"b{n}.", lengths, output_positions if n == last else _ALL
            )
            for n in range(last + 1)
        ]

    def _lookup(self, input_ids: np.ndarray) -> LayerOutput:
        def backward(dy: np.ndarray) -> np.ndarray:
            non_pad_mask = input_ids != PAD
            embedding_dim = dy.shape[-1]
            flat_indices = input_ids[non_pad_mask, None] * embedding_dim + np.arange(
                embedding_dim
            )
            np.add.at(
                self.gradients["token"].reshape(-1),
                flat_indices.ravel(),
                dy[non_pad_mask].ravel(),
            )
            return dy

        return self.tensors["token"].take(input_ids, axis=0), backward

    def _linear(
        self, name: str, x: np.ndarray, output_indices: np.ndarray | slice = slice(None)
    ) -> LayerOutput:
        weight = self._transposed(f"{name}.weight", output_indices).T
        rows = (
            x.reshape(-1, x.shape[-1]) if self.gradients or x.dtype == np.float32 else x
        )
        y = rows @ weight.T
        y += self.tensors[f"{name}.bias"][output_indices]

        def backward(dy: np.ndarray) -> np.ndarray:
            dy = dy.reshape(len(rows), -1)
            self.gradients[f"{name}.weight"][output_indices] += dy.T @ rows
            self.gradients[f"{name}.bias"][output_indices] += dy.sum(axis=0)
            return (dy @ weight).reshape(x.shape)

        return y.reshape(*x.shape[:-1], len(weight)), backward

    def _norm(self, name: str, x: np.ndarray) -> LayerOutput:
        weight = self.tensors[f"{name}.weight"]
        normalised = x - _row_means(x)
        inv_std = 1 / np.sqrt(_row_means(normalised, normalised) + NORM_GUARD)
        normalised *= inv_std
        y = normalised * weight
        y += self.tensors[f"{name}.bias"]

        def backward(dy: np.ndarray) -> np.ndarray:
            dy_2d = dy.reshape(-1, len(weight))
            self.gradients[f"{name}.weight"] += np.einsum(
                "ij,ij->j", dy_2d, normalised.reshape(dy_2d.shape)
            )
            self.gradients[f"{name}.bias"] += dy_2d.sum(axis=0)
            dx = dy * weight
            projection = normalised * _row_means(dx, normalised)
            dx -= _row_means(dx)
            dx -= projection
            dx *= inv_std
            return dx

        return y, backward

    def _dropout(
        self,
        x: np.ndarray,
        rate: float | None = None,
        whole: tuple[int, ...] | None = None,
    ) -> LayerOutput:
        """Apply dropout. If ``x`` is a leading slice of shape ``whole``, draw the mask for that shape and crop it."""
        rate = self.architecture.dropout if rate is None else rate
        if self.random is None or rate == 0:
            return x, lambda dy: dy
        size = math.prod(shape := whole or x.shape)
        draws = (
            self.random.bit_generator.random_raw(size // 4 + 1)
            .view(np.uint16)[:size]
            .reshape(shape)
        )
        mask = (
            (draws[tuple(map(slice, x.shape))] >= round(rate * 2**16))
            .view(np.uint8)
            .astype(x.dtype)
        )
        mask *= x.dtype.type(1 / (1 - rate))
        return x * mask, lambda dy: dy * mask

    def _block(
        self,
        prefix: str,
        lengths: np.ndarray,
        output_positions: PositionIndex,
        x: np.ndarray,
    ) -> LayerOutput:
        attn_output, attn_backward = self._attention(
            prefix, lengths, output_positions, x
        )
        y, ffn_backward = self._feed_forward(
            prefix, x[:, output_positions] + attn_output
        )

        def backward(dy: np.ndarray) -> np.ndarray:
            d_residual = ffn_backward(dy)
            dx = attn_backward(d_residual)
            dx[:, output_positions] += d_residual
            return dx

        return y, backward

    def _feed_forward(self, prefix: str, x: np.ndarray) -> LayerOutput:
        hidden, norm_backward = self._norm(f"{prefix}ln1", x)
        up_proj, down_proj = (
            partial(self._linear, prefix + name) for name in ("ffn_in", "ffn_out")
        )
        norm = partial(self._norm, f"{prefix}ln2")
        ffn_output, ffn_backward = self._chain(
            hidden, norm, up_proj, self._gelu, down_proj, self._dropout
        )
        hidden += ffn_output
        return hidden, lambda dy: norm_backward(dy + ffn_backward(dy))

    def _closed_up(
        self, x: np.ndarray, ablation_mask: np.ndarray
    ) -> Iterator[tuple[np.ndarray, ...]]:
        """Yield the rows, ablated positions, first-block inputs and attention context for each batch of ablations.

        A first-block attention score depends only on the two tokens and their distance, which shrinks by one across
        the gap. Three attention weight tensors of shape (sequence, head, key, query) therefore cover every gap.
        """
        (num_seqs, length, hidden_size), heads = x.shape, self.architecture.heads
        split_heads = partial(
            _split_heads, run=np.s_[:, :], lists=num_seqs, heads=heads
        )
        head_dim = hidden_size // heads
        rotations = np.tile(_rotary_factors(length, head_dim // 2, x.dtype), heads)

        def compute_scores(
            query_input: np.ndarray, key_input: np.ndarray
        ) -> np.ndarray:
            queries, _ = self._rotated(
                "b0.q", query_input, rotations[: query_input.shape[1]] * head_dim**-0.5
            )
            return split_heads(
                self._rotated("b0.k", key_input, rotations[: key_input.shape[1]])[0]
            ) @ split_heads(queries).swapaxes(2, 3)

        unshifted = compute_scores(x, x)
        key_shifted = compute_scores(x[:, :-1], x[:, 1:])
        query_shifted = compute_scores(x[:, 1:], x[:, :-1])
        max_scores = unshifted.max(axis=2)
        for scores, query_max in (
            (key_shifted, max_scores[..., :-1]),
            (query_shifted, max_scores[..., 1:]),
        ):
            np.maximum(query_max, scores.max(axis=2), out=query_max)
        # Every token attends to itself, so its own weight is a lower bound on its softmax denominator.
        max_scores[
            (max_scores - unshifted.diagonal(axis1=2, axis2=3)).max(axis=(1, 2))
            > _MAX_SCORE_RANGE
        ] = np.nan
        for scores, query_max in (
            (unshifted, max_scores),
            (key_shifted, max_scores[..., :-1]),
            (query_shifted, max_scores[..., 1:]),
        ):
            np.exp(np.subtract(scores, query_max[:, :, None], out=scores), out=scores)

        # Append a 1 to each value vector so that the weighted sum also yields the softmax denominator.
        values = split_heads(self._linear("b0.v", x)[0]).swapaxes(2, 3)
        values = np.ascontiguousarray(
            np.concatenate([values, np.ones_like(values[:, :, :1])], axis=2)
        )
        positions = np.arange(length - 1)

        def compute_context(
            gaps: np.ndarray, rows: np.ndarray, gap_indices: np.ndarray
        ) -> np.ndarray:
            first, last = gaps[0], gaps[-1]
            left_query_weights = unshifted[..., :-1, :last], key_shifted[..., :last]
            right_query_weights = (
                query_shifted[..., first:],
                unshifted[..., 1:, first + 1 :],
            )
            left_sums, right_sums = _leave_one_out_sums(
                gaps, values, left_query_weights, right_query_weights
            )
            np.copyto(
                right_sums[..., : last - first],
                left_sums[..., first:],
                where=gaps[:-1] < gaps[:, None, None],
            )
            sums = np.concatenate([left_sums[..., :first], right_sums], axis=4)[
                rows, :, gap_indices
            ]
            return (
                (sums[:, :, :-1] / sums[:, :, -1:])
                .reshape(len(rows), hidden_size, -1)
                .swapaxes(1, 2)
            )

        for gaps in np.split(
            np.arange(length), range(_ABLATION_BATCH_SIZE, length, _ABLATION_BATCH_SIZE)
        ):
            rows, gap_indices = np.nonzero(ablation_mask[:, gaps])
            if len(rows):
                remaining_positions = positions + (positions >= gaps[gap_indices, None])
                yield rows, gaps[gap_indices], x[
                    rows[:, None], remaining_positions
                ], compute_context(gaps, rows, gap_indices)

    def _rotated(self, name: str, x: np.ndarray, rotations: np.ndarray) -> LayerOutput:
        y, backward = self._linear(name, x, self._paired)
        rotated = (y.view(rotations.dtype) * rotations).view(y.dtype)
        return rotated, lambda dy: backward(
            (dy.view(rotations.dtype) * rotations.conj()).view(dy.dtype)
        )

    def _attention(
        self,
        prefix: str,
        lengths: np.ndarray,
        output_positions: PositionIndex,
        x: np.ndarray,
    ) -> LayerOutput:
        heads = self.architecture.heads
        starts = lengths.cumsum() - lengths
        first_tokens_only = not isinstance(output_positions, slice) and np.array_equal(
            output_positions, starts
        )
        # Attention needs the same number of queries per sequence, so arbitrary positions are gathered afterwards.
        query_index, gather_index = (
            (output_positions, _ALL)
            if first_tokens_only or isinstance(output_positions, slice)
            else (_ALL, output_positions)
        )
        head_dim = x.shape[2] // heads
        positions = np.arange(x.shape[1]) - np.repeat(starts, lengths)
        rotations = np.tile(
            _rotary_factors(int(lengths[-1]), head_dim // 2, x.dtype), heads
        )[positions]
        queries, query_backward = self._rotated(
            f"{prefix}q", x[:, query_index], rotations[query_index] * head_dim**-0.5
        )
        keys, key_backward = self._rotated(f"{prefix}k", x, rotations)
        values, value_backward = self._linear(f"{prefix}v", x)

        context, runs = np.empty_like(queries), []
        for length, first, count in zip(
            *np.unique(lengths, return_index=True, return_counts=True)
        ):
            run = np.s_[:, starts[first] : starts[first] + count * length]
            split_kv = partial(_split_heads, run=run, lists=len(x) * count, heads=heads)
            split_q = (
                partial(split_kv, run=np.s_[:, first : first + count])
                if first_tokens_only
                else split_kv
            )
            run_backward = self._attend(
                split_q(queries), split_kv(keys), split_kv(values), split_q(context)
            )
            runs.append((split_q, split_kv, run_backward))
        output, output_backward = self._linear(f"{prefix}out", context[:, gather_index])

        def backward(dy: np.ndarray) -> np.ndarray:
            d_context, (d_queries, d_keys, d_values) = np.zeros_like(context), map(
                np.empty_like, (queries, keys, values)
            )
            d_context[:, gather_index] = output_backward(dy)
            for split_q, split_kv, run_backward in runs:
                run_backward(
                    split_q(d_context),
                    split_q(d_queries),
                    split_kv(d_keys),
                    split_kv(d_values),
                )
            dx = key_backward(d_keys)
            dx += value_backward(d_values)
            dx[:, query_index] += query_backward(d_queries)
            return dx

        return output, backward

    def _attend(
        self,
        queries: np.ndarray,
        keys: np.ndarray,
        values: np.ndarray,
        context: np.ndarray,
    ) -> Callable:
        """Write the attention output for equal-length sequences into ``context``.

        Return a backward function that writes the query, key and value gradients in place.
        """
        weights = queries @ keys.swapaxes(2, 3).copy()
        weights -= _row_maxima(weights)
        np.exp(weights, out=weights)
        weights *= 1 / np.einsum("...i->...", weights)[..., None]
        masked_weights, dropout_backward = self._dropout(
            weights, whole=(*keys.shape[:3], keys.shape[2])
        )
        np.matmul(masked_weights, values, out=context)

        def backward(
            d_context: np.ndarray,
            d_queries: np.ndarray,
            d_keys: np.ndarray,
            d_values: np.ndarray,
        ) -> None:
            d_scores = dropout_backward(d_context @ values.swapaxes(2, 3).copy())
            d_scores -= np.einsum("...i,...i->...", d_scores, weights)[..., None]
            d_scores *= weights
            np.matmul(d_scores, keys, out=d_queries)
            np.matmul(d_scores.swapaxes(2, 3), queries, out=d_keys)
            np.matmul(masked_weights.swapaxes(2, 3), d_context, out=d_values)

        return backward
