"""Batch inference on padded examples with a model trained outside this library."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
from pyspark.ml.functions import predict_batch_udf
from pyspark.sql import Column
from pyspark.sql.types import ArrayType, DoubleType

from riskprint.operators.inference import BATCH_SIZE
from riskprint.tokens import MAX_LEN


def predict_with_external_model(
    make_predict_fn: Callable[[], Callable[[np.ndarray, np.ndarray], np.ndarray]],
    max_len: int = MAX_LEN,
    batch_size: int = BATCH_SIZE,
) -> Column:
    """Return a column with an external model's output for each padded example, such as logits or an embedding.

    ``make_predict_fn`` is called once per worker to load the model. The function it returns maps
    matrices of ``input_ids`` and ``attention_mask`` to a matrix with one row per example.
    """
    input_shapes = [[max_len], [max_len]]
    predict_udf = predict_batch_udf(
        make_predict_fn,
        return_type=ArrayType(DoubleType()),
        batch_size=batch_size,
        input_tensor_shapes=input_shapes,
    )
    return predict_udf("input_ids", "attention_mask")
