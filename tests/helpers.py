"""Assertion helpers and simple row-by-row reference implementations of the library's distributed computations."""

import json
import math
from collections import defaultdict
from dataclasses import replace
from pathlib import Path

import duckdb
import numpy as np
import pyarrow.parquet as pq

from riskprint.model.weights import Architecture
from riskprint.sources.tables import UPLOAD_SOURCES

# Small enough for the training jobs to finish in seconds.
SMALL_ARCHITECTURE = Architecture(token_size=32, hidden_size=32, layers=1, ffn_size=64)


def collect_records(df):
    return df.toArrow().to_pylist()


def read_table_records(data_dir, table_name):
    return pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()


def read_upload_records(data_dir, sources=UPLOAD_SOURCES):
    return [
        upload for source in sources for upload in read_table_records(data_dir, source)
    ]


def run_duckdb_query(query, data_dir):
    with duckdb.connect() as connection:
        for table_path in Path(data_dir).glob("*.parquet"):
            connection.read_parquet(str(table_path)).create_view(table_path.stem)
        return connection.sql(query).to_arrow_table().to_pylist()


def _format_value(value):
    if isinstance(value, list):
        return f"[{','.join(map(_format_value, value))}]"
    return f"{value + 0.0:.6e}" if isinstance(value, float) else repr(value)


def _is_close(left, right, tolerance):
    if isinstance(left, list) and isinstance(right, list):
        return len(left) == len(right) and all(
            _is_close(a, b, tolerance) for a, b in zip(left, right)
        )
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=tolerance, abs_tol=tolerance / 100)
    return left == right


def assert_same_rows(actual, expected, tolerance=1e-9):
    """Assert that two lists of records are equal ignoring order, comparing floats within a relative tolerance."""

    def sort_key(record):
        return [
            _format_value(value)
            for _, _, value in sorted(
                (isinstance(v, float), k, v) for k, v in record.items()
            )
        ]

    assert len(actual) == len(expected)
    for left, right in zip(
        sorted(actual, key=sort_key), sorted(expected, key=sort_key)
    ):
        assert left.keys() == right.keys()
        assert all(_is_close(left[name], right[name], tolerance) for name in left), (
            left,
            right,
        )


def assert_binomial(successes, trials, probability):
    assert abs(successes - trials * probability) <= 5 * math.sqrt(
        trials * probability * (1 - probability)
    )


def group_records(rows, *keys):
    groups = defaultdict(list)
    for row in rows:
        groups[
            row[keys[0]] if len(keys) == 1 else tuple(row[key] for key in keys)
        ].append(row)
    return groups


def reference_app_names(
    text, name_field="appName", sort_field="lastUpdateTime", descending=True
):
    if text is None:
        return None

    def reject_constant(constant):
        raise ValueError(constant)

    try:
        entries = json.loads(text, parse_constant=reject_constant)
    except ValueError:
        return []
    if type(entries) is not list or {type(entry) for entry in entries} - {dict}:
        return []
    sort_keys = [entry.get(sort_field, 0) for entry in entries]
    key_types = set(map(type, sort_keys))
    if len(entries) > 1 and not (key_types <= {int, float} or key_types == {str}):
        return []
    sorted_indices = sorted(
        range(len(entries)), key=sort_keys.__getitem__, reverse=descending
    )
    values = [
        entries[index][name_field]
        for index in sorted_indices
        if name_field in entries[index]
    ]
    to_compact_json = json.JSONEncoder(separators=(",", ":"), ensure_ascii=False).encode
    return [
        value if value is None or type(value) is str else to_compact_json(value)
        for value in values
    ]


def reference_auc(scores, labels):
    scores = np.asarray(scores)
    labels = np.asarray(labels)
    positives = scores[labels == 1]
    negatives = np.sort(scores[labels == 0])
    if not len(positives) or not len(negatives):
        return 0.0
    doubled_ranks = negatives.searchsorted(positives, "left") + negatives.searchsorted(
        positives, "right"
    )
    return float(doubled_ranks.sum() / 2 / len(positives) / len(negatives))


def reference_ks(scores, labels):
    scores, labels = np.asarray(scores), np.asarray(labels)
    cdfs = [
        np.sort(scores[labels == c]).searchsorted(scores, "right")
        / ((labels == c).sum() + 1e-8)
        for c in (0, 1)
    ]
    return float(np.abs(cdfs[0] - cdfs[1]).max())


def auc_from_records(rows):
    return reference_auc(
        [row["probs"] for row in rows], [row["labels"] for row in rows]
    )


def reference_psi(expected, actual, bin_edges):
    expected_dist, actual_dist = (
        np.maximum(
            np.bincount(
                np.searchsorted(bin_edges, sample, "right"),
                minlength=len(bin_edges) + 1,
            )
            / len(sample),
            1e-6,
        )
        for sample in (expected, actual)
    )
    return float((actual_dist - expected_dist) @ np.log(actual_dist / expected_dist))


class ReferenceModel:
    """Reference implementation of the saved two-block transformer, run one sequence and one attention head at a time."""

    def __init__(self, data_dir):
        rows = sorted(
            read_table_records(data_dir, "model_weights"), key=lambda row: row["row_no"]
        )
        self.tensors = {
            name: np.array([r["vals"] for r in tensor_rows])
            for name, tensor_rows in group_records(rows, "tensor").items()
        }

    def linear(self, name, x):
        return x @ self.tensors[f"{name}.weight"].T + self.tensors[f"{name}.bias"][0]

    def norm(self, name, x):
        normalized = (x - x.mean(-1, keepdims=True)) / np.sqrt(
            x.var(-1, keepdims=True) + 1e-12
        )
        return (
            normalized * self.tensors[f"{name}.weight"][0]
            + self.tensors[f"{name}.bias"][0]
        )

    @staticmethod
    def gelu(x):
        return x * (1 + np.vectorize(math.erf)(x / math.sqrt(2))) / 2

    def states(self, input_ids):
        angles = np.arange(len(input_ids))[:, None] / 10.0 ** np.arange(4)
        cos, sin = np.cos(angles), np.sin(angles)
        x = self.linear("proj", self.norm("emb_norm", self.tensors["token"][input_ids]))
        for block in ("b0.", "b1."):
            heads = []
            for q, k, v in zip(
                *(np.hsplit(self.linear(block + name, x), 4) for name in "qkv")
            ):
                q, k = (
                    np.hstack([a * cos - b * sin, b * cos + a * sin])
                    for a, b in (np.hsplit(q, 2), np.hsplit(k, 2))
                )
                weights = np.exp(q @ k.T / math.sqrt(8))
                heads.append(weights @ v / weights.sum(1, keepdims=True))
            x = self.norm(
                block + "ln1", x + self.linear(block + "out", np.hstack(heads))
            )
            x = x + self.linear(
                block + "ffn_out",
                self.gelu(self.linear(block + "ffn_in", self.norm(block + "ln2", x))),
            )
        return x

    def embedding(self, tokens):
        return self.states([2, *(tokens or [])[:198], 3])[0]

    def default_probability(self, tokens):
        non_default_logit, default_logit = self.linear(
            "classifier", self.embedding(tokens)
        )
        return 1 / (1 + math.exp(non_default_logit - default_logit))

    def token_chances(self, input_ids, positions):
        hidden_states = self.norm(
            "mlm_norm", self.gelu(self.linear("mlm_dense", self.states(input_ids)))
        )[positions]
        exp_logits = np.exp(
            hidden_states @ self.tensors["token"].T + self.tensors["mlm_bias"][0]
        )
        return exp_logits / exp_logits.sum(1, keepdims=True)
