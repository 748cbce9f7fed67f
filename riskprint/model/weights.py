"""Model architecture and named weight tensors."""

from __future__ import annotations

import math
import re
from collections.abc import Iterable, Mapping
from dataclasses import dataclass, replace
from typing import NamedTuple

import numpy as np

from riskprint.tokens import MAX_LEN, MODEL_VOCAB_SIZE, PAD

EMBEDDINGS = "embeddings"
ENCODER = "encoder"
MASKED_HEAD = "masked_head"
CLASSIFIER = "classifier"
BACKBONE = (EMBEDDINGS, ENCODER)

# Standard deviation used to initialise weight matrices.
INIT_STD = 0.02

Shapes = dict[str, tuple[int, ...]]


class ModelError(ValueError):
    """Raised when a saved model's tensors do not match its architecture, or a model is incompatible with its input."""


@dataclass(frozen=True)
class Architecture:
    """Hyperparameters of the rotary-attention encoder and its two output heads."""

    vocab_size: int = MODEL_VOCAB_SIZE
    max_len: int = MAX_LEN
    token_size: int = 128
    hidden_size: int = 256
    layers: int = 4
    heads: int = 4
    ffn_size: int = 1024
    dropout: float = 0.1
    classifier_dropout: float = 0.2

    def __post_init__(self) -> None:
        if self.layers < 1 or self.hidden_size % (2 * self.heads):
            raise ModelError(
                "an encoder needs a layer, and an even number of hidden values for each head"
            )

    def shapes(self, parts: Iterable[str]) -> Shapes:
        """Return the shape of every tensor in the given model parts, keyed by name."""
        token = self.token_size
        hidden = self.hidden_size
        ffn = self.ffn_size

        def layer_shapes(name: str, *weight_shape: int) -> Shapes:
            return {f"{name}.weight": weight_shape, f"{name}.bias": weight_shape[:1]}

        embeddings = {"token": (self.vocab_size, token)} | layer_shapes(
            "emb_norm", token
        )
        if token != hidden:
            embeddings |= layer_shapes("proj", hidden, token)
        encoder: Shapes = {}
        for block in range(self.layers):
            for name in ("q", "k", "v", "out"):
                encoder |= layer_shapes(f"b{block}.{name}", hidden, hidden)
            encoder |= layer_shapes(f"b{block}.ln1", hidden) | layer_shapes(
                f"b{block}.ln2", hidden
            )
            encoder |= layer_shapes(f"b{block}.ffn_in", ffn, hidden) | layer_shapes(
                f"b{block}.ffn_out", hidden, ffn
            )
        masked_head = (
            layer_shapes("mlm_dense", token, hidden)
            | layer_shapes("mlm_norm", token)
            | {"mlm_bias": (self.vocab_size,)}
        )
        classifier = layer_shapes("classifier", 2, hidden)
        shapes_by_part = {
            EMBEDDINGS: embeddings,
            ENCODER: encoder,
            MASKED_HEAD: masked_head,
            CLASSIFIER: classifier,
        }
        return {
            name: shape
            for part in parts
            for name, shape in shapes_by_part[part].items()
        }

    @classmethod
    def of_tensors(
        cls, tensors: Mapping[str, np.ndarray], heads: int = heads
    ) -> Architecture:
        """Infer the architecture from tensor names and shapes. ``max_len`` and dropout rates keep their defaults."""
        for name in ("token", "b0.ffn_in.weight"):
            if name not in tensors or tensors[name].ndim != 2:
                raise ModelError(f"the model lacks the matrix {name}")
        (vocab_size, token_size), (ffn_size, hidden_size) = (
            tensors["token"].shape,
            tensors["b0.ffn_in.weight"].shape,
        )
        layers = 1 + max(
            int(match[1]) for name in tensors if (match := re.match(r"b(\d+)\.", name))
        )
        return cls(
            vocab_size, MAX_LEN, token_size, hidden_size, layers, heads, ffn_size
        )


class TensorReport(NamedTuple):
    """Mismatches between a set of tensors and the expected architecture."""

    missing: list[str]
    misshapen: list[str]
    unexpected: list[str]


def check_tensors(
    tensors: Mapping[str, np.ndarray], architecture: Architecture, parts: Iterable[str]
) -> TensorReport:
    """Validate tensor names and shapes for the given parts. Tensors of other heads are not reported as unexpected."""
    required = architecture.shapes(parts)
    known = architecture.shapes((*BACKBONE, MASKED_HEAD, CLASSIFIER))
    return TensorReport(
        missing=[name for name in required if name not in tensors],
        misshapen=[
            name
            for name, shape in required.items()
            if name in tensors and tensors[name].shape != shape
        ],
        unexpected=sorted(set(tensors) - set(known)),
    )


@dataclass(frozen=True, eq=False)
class Model:
    """Weights of the given model parts, flattened into ``values`` so they can be updated and averaged as one vector."""

    architecture: Architecture
    parts: tuple[str, ...]
    values: np.ndarray

    @classmethod
    def of_tensors(
        cls,
        tensors: Mapping[str, np.ndarray],
        architecture: Architecture,
        parts: tuple[str, ...],
    ) -> Model:
        report = check_tensors(tensors, architecture, parts)
        if report.missing or report.misshapen:
            raise ModelError(
                f"missing tensors: {report.missing}; tensors of the wrong shape: {report.misshapen}"
            )
        return cls(
            architecture,
            parts,
            np.concatenate(
                [tensors[name].ravel() for name in architecture.shapes(parts)]
            ),
        )

    @classmethod
    def untrained(cls, architecture: Architecture, head: str, seed: int) -> Model:
        """Initialise a backbone and one head with random weight matrices, unit layer norm weights and zero biases."""
        rng = np.random.default_rng(seed)
        parts = (*BACKBONE, head)
        tensors = {}
        for name, shape in architecture.shapes(parts).items():
            if len(shape) == 2:
                tensors[name] = rng.normal(0, INIT_STD, shape)
            else:
                tensors[name] = (
                    np.ones(shape) if name.endswith(".weight") else np.zeros(shape)
                )
        tensors["token"][PAD] = 0
        return cls.of_tensors(tensors, architecture, parts).in_precision(np.float32)

    def tensors(self) -> dict[str, np.ndarray]:
        """Return every tensor as a view of ``values``, keyed by name."""
        views, offset = {}, 0
        for name, shape in self.architecture.shapes(self.parts).items():
            views[name] = self.values[offset : offset + math.prod(shape)].reshape(shape)
            offset += views[name].size
        return views

    def with_values(self, values: np.ndarray) -> Model:
        return replace(self, values=values)

    def in_precision(self, dtype: type) -> Model:
        return self.with_values(self.values.astype(dtype))

    def with_new_head(self, head: str, seed: int) -> Model:
        """Return a model with a copy of this backbone and a newly initialised head."""
        new_model = Model.untrained(self.architecture, head, seed)
        source = self.tensors()
        target = new_model.tensors()
        for name in self.architecture.shapes(BACKBONE):
            target[name][...] = source[name]
        return new_model

    def parameter_count(self, frozen: Iterable[str] = ()) -> int:
        """Count the parameters, excluding those in the ``frozen`` parts."""
        return self.values.size - sum(
            map(math.prod, self.architecture.shapes(frozen).values())
        )
