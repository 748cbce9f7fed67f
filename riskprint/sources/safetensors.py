"""Checkpoints of the same network trained elsewhere, saved as ``model.safetensors`` and ``config.json``."""

from __future__ import annotations

import json
import re
from dataclasses import replace
from typing import Any

import numpy as np

from riskprint.model.weights import Architecture, ModelError

TENSOR_FILE = "model.safetensors"
CONFIG_FILE = "config.json"

# NumPy dtypes for the safetensors floating-point types. BF16 is the upper 16 bits of an F32.
_NUMPY_DTYPES = {"F64": "<f8", "F32": "<f4", "F16": "<f2", "BF16": "<u2"}

# Regex substitutions that map checkpoint tensor names to this library's names.
_TENSOR_NAME_PATTERNS = (
    (r"^app_embeddings\.word_embeddings\.weight$", "token"),
    (r"^app_embeddings\.LayerNorm\.", "emb_norm."),
    (r"^app_embeddings\.proj\.", "proj."),
    (r"^bert\.layers\.(\d+)\.attention\.(q|k|v|out)_proj\.", r"b\1.\2."),
    (r"^bert\.layers\.(\d+)\.intermediate\.", r"b\1.ffn_in."),
    (r"^bert\.layers\.(\d+)\.output\.", r"b\1.ffn_out."),
    (r"^bert\.layers\.(\d+)\.(ln1|ln2)\.", r"b\1.\2."),
)

# Maps config keys to the Architecture fields that cannot be inferred from tensor shapes.
_CONFIG_KEY_MAP = {
    "num_attention_heads": "heads",
    "max_position_embeddings": "max_len",
    "hidden_dropout_prob": "dropout",
}


def read_checkpoint(
    content: bytes, config: dict[str, Any]
) -> tuple[dict[str, np.ndarray], Architecture]:
    """Parse a checkpoint and return its tensors, keyed by this library's names, and its architecture."""
    data_start = 8 + int.from_bytes(content[:8], "little")
    try:
        header = json.loads(content[8:data_start])
        data = memoryview(content)[data_start:]
        tensors = {
            _map_tensor_name(name): _decode_tensor(data, entry)
            for name, entry in header.items()
            if name != "__metadata__"
        }
    except (ValueError, KeyError) as error:
        raise ModelError(
            f"{TENSOR_FILE} is damaged or holds other than finite floating-point values"
        ) from error
    model_config = config.get("app_config") or config
    overrides = {
        field: model_config[key]
        for key, field in _CONFIG_KEY_MAP.items()
        if key in model_config
    }
    return tensors, replace(
        Architecture.of_tensors(tensors, overrides.get("heads", Architecture.heads)),
        **overrides,
    )


def _map_tensor_name(name: str) -> str:
    for pattern, replacement in _TENSOR_NAME_PATTERNS:
        name = re.sub(pattern, replacement, name)
    return name


def _decode_tensor(data: memoryview, entry: dict[str, Any]) -> np.ndarray:
    values = np.frombuffer(
        data[slice(*entry["data_offsets"])], _NUMPY_DTYPES[entry["dtype"]]
    )
    if entry["dtype"] == "BF16":
        values = (values.astype(np.uint32) << 16).view(np.float32)
    return np.asarray_chkfinite(values, np.float32).reshape(entry["shape"])
