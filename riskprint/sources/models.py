"""Model persistence: a Parquet table with one row per tensor row, plus a JSON file describing the architecture."""

from __future__ import annotations

import dataclasses
import logging

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark.sql import SparkSession

from riskprint.model.batches import matrix_to_vectors
from riskprint.model.weights import Architecture, Model, ModelError, check_tensors
from riskprint.sources import files
from riskprint.sources.safetensors import CONFIG_FILE, TENSOR_FILE, read_checkpoint
from riskprint.sources.tables import TABLE_SCHEMAS, schema_of, table_path

log = logging.getLogger(__name__)

WEIGHTS_FILE = "weights.parquet"
ARCHITECTURE_FILE = "architecture.json"

# Every task holds a copy of the model, so larger models are rejected.
MAX_MODEL_BYTES = 512 << 20


def save_model(spark: SparkSession, model: Model, model_dir: str) -> None:
    tables = []
    for name, tensor in model.in_precision(np.float32).tensors().items():
        matrix = np.atleast_2d(tensor)
        tables.append(
            pa.table(
                {
                    "tensor": [name] * len(matrix),
                    "row_no": np.arange(len(matrix)),
                    "vals": matrix_to_vectors(matrix),
                }
            )
        )
    buffer = pa.BufferOutputStream()
    pq.write_table(pa.concat_tables(tables), buffer, use_dictionary=["tensor"])
    files.write_json(
        spark,
        files.join(model_dir, ARCHITECTURE_FILE),
        dataclasses.asdict(model.architecture),
    )
    files.write_bytes(
        spark, files.join(model_dir, WEIGHTS_FILE), buffer.getvalue().to_pybytes()
    )


def load_model(spark: SparkSession, path: str, parts: tuple[str, ...]) -> Model:
    """Load the given model parts from a ``save_model`` directory, a safetensors checkpoint or a weights table.

    Missing tensors, shape mismatches and non-finite values raise an error. Unexpected tensors are logged.
    """
    architecture_config = files.read_json(spark, files.join(path, ARCHITECTURE_FILE))
    if architecture_config:
        tensors = _read_tensors(spark, files.join(path, WEIGHTS_FILE))
        architecture = Architecture(**architecture_config)
    elif config := files.read_json(spark, files.join(path, CONFIG_FILE)):
        _check_model_size(spark, files.join(path, TENSOR_FILE))
        tensors, architecture = read_checkpoint(
            files.read_bytes(spark, files.join(path, TENSOR_FILE)), config
        )
    else:
        tensors = _read_tensors(spark, path)
        architecture = Architecture.of_tensors(tensors)
    report = check_tensors(tensors, architecture, parts)
    log.log(
        logging.WARNING if any(report) else logging.INFO,
        "loading %s of %s: %s",
        ", ".join(parts),
        path,
        report,
    )
    return Model.of_tensors(tensors, architecture, parts)


def load_saved_model(spark: SparkSession, data_dir: str, *parts: str) -> Model:
    """Load the given parts of the lender's saved model."""
    return load_model(spark, table_path(data_dir, "model_weights"), parts)


def _check_model_size(spark: SparkSession, path: str) -> None:
    size = files.get_disk_usage(spark, path).size
    if size == 0:
        raise FileNotFoundError(f"there is no model at {path}")
    if size > MAX_MODEL_BYTES:
        raise ModelError(
            f"{path} takes {size:,} bytes, too many to copy to every executor"
        )


def _read_tensors(spark: SparkSession, path: str) -> dict[str, np.ndarray]:
    _check_model_size(spark, path)
    table = (
        spark.read.schema(schema_of(TABLE_SCHEMAS["model_weights"]))
        .parquet(path)
        .toArrow()
        .sort_by("row_no")
    )
    tensors = {}
    for name in pc.unique(table["tensor"]).to_pylist():
        rows = table.filter(pc.equal(table["tensor"], name))
        values = pc.list_flatten(rows["vals"]).to_numpy()
        widths = pc.unique(pc.list_value_length(rows["vals"]))
        if len(widths) != 1 or not np.array_equal(rows["row_no"], np.arange(len(rows))):
            raise ModelError(
                f"tensor {name} of {path} has missing, repeated or uneven rows"
            )
        if not np.isfinite(values).all():
            raise ModelError(
                f"tensor {name} of {path} holds values that are not finite"
            )
        tensors[name] = values if len(rows) == 1 else values.reshape(len(rows), -1)
    return tensors
