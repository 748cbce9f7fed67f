"""Weighted, L2-regularised logistic regression, with several models fitted in the same passes over the data.

Each model minimises its weighted mean log loss plus ``penalty`` times the sum of its squared
coefficients. The intercept is not penalised and features are not rescaled. Tasks aggregate the loss
and gradient, and L-BFGS, preconditioned with the feature covariance, takes a few dozen passes to bring
every partial derivative within the tolerance. MLlib's solver rescales features internally and takes
hundreds of passes when there are many rare features.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, coalesce, col, get, lit, transform, zip_with

from riskprint.functions.basic import ColumnOrName, array_literal, array_sum, as_column
from riskprint.model.batches import Ragged, vectors_to_matrix
from riskprint.model.lbfgs import LBFGSOptimiser
from riskprint.operators.task_sums import MaterialisedBatches
from riskprint.sources import files

L2_PENALTY = 0.0005
MAX_PASSES = 500


class Presence:
    """Multi-hot features, stored per row as the distinct indices whose value is 1."""

    GRADIENT_TOLERANCE = 1e-7

    def __init__(self, lists: pa.Array, size: int):
        indices = Ragged(lists)
        self.rows = indices.row_numbers()
        self.columns = indices.values.astype(np.intp)
        self.shape = (len(lists), size)

    def times(self, coefficients: np.ndarray) -> np.ndarray:
        return np.bincount(self.rows, coefficients[self.columns], self.shape[0])

    def weighted_sum(self, weights: np.ndarray) -> np.ndarray:
        return np.bincount(self.columns, weights[self.rows], self.shape[1])

    def second_moments(self, weights: np.ndarray) -> np.ndarray:
        """Return only the diagonal of the second-moment matrix, since the feature count can be very large."""
        return self.weighted_sum(weights)

    @staticmethod
    def moment_count(size: int) -> int:
        return size

    @staticmethod
    def solver(
        moments: np.ndarray, means: np.ndarray, scale: float, ridge: float
    ) -> Callable:
        hessian_diagonal = scale * (moments - means * means) + ridge
        return lambda gradient: gradient / hessian_diagonal

    @staticmethod
    def terms(features: ColumnOrName, coefficients: Column) -> Column:
        return transform(
            features, lambda index: coalesce(get(coefficients, index), lit(0.0))
        )


class Dense:
    """Features stored as a low-dimensional dense vector per row."""

    GRADIENT_TOLERANCE = 1e-10

    def __init__(self, vectors: pa.Array, size: int):
        self.matrix = vectors_to_matrix(vectors, size)

    def times(self, coefficients: np.ndarray) -> np.ndarray:
        return self.matrix @ coefficients

    def weighted_sum(self, weights: np.ndarray) -> np.ndarray:
        return weights @ self.matrix

    def second_moments(self, weights: np.ndarray) -> np.ndarray:
        return (self.matrix.T @ (self.matrix * weights[:, None])).ravel()

    @staticmethod
    def moment_count(size: int) -> int:
        return size * size

    @staticmethod
    def solver(
        moments: np.ndarray, means: np.ndarray, scale: float, ridge: float
    ) -> Callable:
        covariance = moments.reshape(len(means), -1) - np.outer(means, means)
        return np.linalg.inv(scale * covariance + ridge * np.eye(len(means))).dot

    @staticmethod
    def terms(features: ColumnOrName, coefficients: Column) -> Column:
        return zip_with(
            features, coefficients, lambda value, coefficient: value * coefficient
        )


FeatureKind = type[Presence] | type[Dense]


@dataclass(frozen=True, eq=False)
class LogisticModel:
    """A fitted model whose ``coefficients`` follow the feature indexing of its ``kind``."""

    kind: FeatureKind
    intercept: float
    coefficients: np.ndarray

    def log_odds(self, features: ColumnOrName) -> Column:
        """Return the log odds of label 1 as a native Spark expression. Unseen feature indices contribute 0."""
        terms = self.kind.terms(
            features, array_literal(self.coefficients.tolist(), "double")
        )
        return array_sum(terms) + self.intercept

    def save(self, spark: SparkSession, path: str) -> None:
        content = {
            "features": self.kind.__name__,
            "intercept": self.intercept,
            "coefficients": self.coefficients.tolist(),
        }
        files.write_json(spark, path, content)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> LogisticModel:
        content = files.read_json(spark, path)
        if content is None:
            raise FileNotFoundError(f"there is no whole model at {path}")
        kind = {kind.__name__: kind for kind in (Presence, Dense)}[content["features"]]
        return cls(kind, content["intercept"], np.array(content["coefficients"]))


def fit_logistic(
    df: DataFrame,
    features: ColumnOrName,
    kind: FeatureKind,
    size: int,
    label: str,
    weight_cols: Sequence[ColumnOrName],
    penalty: float = L2_PENALTY,
) -> list[LogisticModel | None]:
    """Fit one model per weight column, or ``None`` where either class has zero weight. Null weights count as 0."""
    weights = array(
        *(
            coalesce(as_column(weight_col).cast("double"), lit(0.0))
            for weight_col in weight_cols
        )
    )
    training_df = df.select(features, col(label).cast("double"), weights)
    batches = MaterialisedBatches(training_df.toDF("features", "label", "weights"))
    aggregator = _BatchAggregator(kind, size, len(weight_cols))

    moments = batches.sum(
        aggregator.moments, None, (len(weight_cols), 2 + size + kind.moment_count(size))
    )
    fits = {
        index: _FitState(kind, size, model_sums, penalty)
        for index, model_sums in enumerate(moments)
        if model_sums[:2].all()
    }
    for _ in range(MAX_PASSES):
        params_by_model = {
            index: fit.search.point
            for index, fit in fits.items()
            if not fit.search.done
        }
        if not params_by_model:
            return [
                fits[index].model() if index in fits else None
                for index in range(len(weight_cols))
            ]
        for index, model_sums in zip(
            params_by_model,
            batches.sum(
                aggregator.losses_and_gradients,
                params_by_model,
                (len(params_by_model), 2 + size),
            ),
        ):
            fits[index].advance(
                summed_loss=model_sums[0], summed_gradient=model_sums[1:]
            )
    raise ArithmeticError(f"the fit did not reach its minimum in {MAX_PASSES} passes")


class _BatchAggregator(NamedTuple):
    """Computes partial sums for one batch of examples, with one row per weight column."""

    kind: FeatureKind
    size: int
    weightings: int

    def moments(self, batch: pa.RecordBatch, _unused: None) -> np.ndarray:
        """Return each class's total weight, followed by the weighted first and second feature moments."""
        design_matrix, labels, weights = self._unpack(batch)
        return np.array(
            [
                [
                    w @ (1 - labels),
                    w @ labels,
                    *design_matrix.weighted_sum(w),
                    *design_matrix.second_moments(w),
                ]
                for w in weights
            ]
        )

    def losses_and_gradients(
        self, batch: pa.RecordBatch, params_by_model: dict[int, np.ndarray]
    ) -> np.ndarray:
        """Return the weighted log loss followed by its gradient for each unconverged model.

        The intercept comes first in both the parameters and the gradient.
        """
        design_matrix, labels, weights = self._unpack(batch)
        sums = []
        for index, params in params_by_model.items():
            log_odds = params[0] + design_matrix.times(params[1:])
            log_normaliser = np.logaddexp(0, log_odds)
            residuals = weights[index] * (np.exp(log_odds - log_normaliser) - labels)
            loss = weights[index] @ (log_normaliser - labels * log_odds)
            sums.append(
                np.concatenate(
                    [[loss, residuals.sum()], design_matrix.weighted_sum(residuals)]
                )
            )
        return np.array(sums)

    def _unpack(
        self, batch: pa.RecordBatch
    ) -> tuple[Presence | Dense, np.ndarray, np.ndarray]:
        weights = vectors_to_matrix(batch["weights"], self.weightings).T
        return (
            self.kind(batch["features"], self.size),
            batch["label"].to_numpy(),
            weights,
        )


class _FitState:
    """Optimiser state for one model, initialised to predict the overall default rate."""

    def __init__(
        self, kind: FeatureKind, size: int, moments: np.ndarray, penalty: float
    ):
        negative_weight, positive_weight = moments[:2]
        self._kind = kind
        self._penalty = penalty
        self._weight = negative_weight + positive_weight
        self._variance = negative_weight * positive_weight / self._weight**2
        self._means, second_moments = np.split(moments[2:] / self._weight, [size])
        self._solve = kind.solver(
            second_moments, self._means, self._variance, 2 * penalty
        )
        initial_params = np.concatenate(
            [[np.log(positive_weight / negative_weight)], np.zeros(size)]
        )
        self.search = LBFGSOptimiser(
            initial_params, self._precondition, kind.GRADIENT_TOLERANCE
        )

    def advance(self, summed_loss: float, summed_gradient: np.ndarray) -> None:
        penalised_params = np.concatenate([[0.0], self.search.point[1:]])
        loss = (
            summed_loss / self._weight
            + self._penalty * penalised_params @ penalised_params
        )
        self.search.tell(
            loss, summed_gradient / self._weight + 2 * self._penalty * penalised_params
        )

    def model(self) -> LogisticModel:
        return LogisticModel(
            self._kind, float(self.search.point[0]), self.search.point[1:]
        )

    def _precondition(self, gradient: np.ndarray) -> np.ndarray:
        """Return the Newton step for the initial Hessian, centring the features to decouple the intercept."""
        coefficient_step = self._solve(gradient[1:] - gradient[0] * self._means)
        return np.concatenate(
            [
                [gradient[0] / self._variance - self._means @ coefficient_step],
                coefficient_step,
            ]
        )
