import math

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from riskprint.operators import recalibration
from riskprint.operators.recalibration import (
    fit_isotonic,
    pool_adjacent_violators,
    apply_calibration,
)
from tests.helpers import collect_records


def reference_isotonic(pos, n):
    """Compute the isotonic fit at each index i: the max over start <= i of the min rate over end >= i."""
    fitted = np.zeros(len(n))
    for start in range(len(n)):
        rates = np.cumsum(pos[start:]) / np.cumsum(n[start:])
        fitted[start:] = np.maximum(
            fitted[start:], np.minimum.accumulate(rates[::-1])[::-1]
        )
    return fitted


@settings(deadline=None, database=None)
@given(
    st.lists(st.tuples(st.integers(0, 4), st.integers(0, 4)).filter(any), max_size=30)
)
def test_pool_adjacent_violators_matches_least_squares_fit(counts):
    pos, neg = np.array(counts, np.int64).reshape(-1, 2).T
    pool_starts, pooled_pos, pooled_n = pool_adjacent_violators(pos, pos + neg)
    rates = pooled_pos / pooled_n
    assert (np.diff(rates) > 0).all()
    assert np.repeat(rates, np.diff(pool_starts, append=len(pos))) == pytest.approx(
        reference_isotonic(pos, pos + neg)
    )


def test_heavily_weighted_violator_pools_long_increasing_prefix():
    pos = np.append(np.arange(1, 200_000), 0)
    n = np.append(np.full(199_999, 200_000), 10**17)
    assert pool_adjacent_violators(pos, n).tolist() == [[0], [pos.sum()], [n.sum()]]


def test_isotonic_fit_merges_pools_across_ranges_and_unions(spark, monkeypatch):
    monkeypatch.setattr(recalibration, "RANGES_PER_UNION", 5)
    rng = np.random.default_rng(0)
    scores = np.append(rng.integers(3_000, size=20_000) / 3_000, [0.5] * 10_000)
    labels = (rng.random(len(scores)) < scores / 2 + np.sin(scores * 15) / 4).astype(
        int
    )
    scored_df = spark.createDataFrame(pa.table({"probs": scores, "labels": labels}))
    unique_scores, inverse_indices = np.unique(scores, return_inverse=True)
    expected = reference_isotonic(
        np.bincount(inverse_indices, labels), np.bincount(inverse_indices)
    )
    result = apply_calibration(scored_df, fit_isotonic(scored_df)).toArrow()
    assert len(result) == len(scores)
    assert np.allclose(
        result["calibrated"],
        expected[unique_scores.searchsorted(result["probs"])],
        rtol=0,
        atol=1e-12,
    )


def test_calibration_handles_between_step_out_of_range_and_unmatched_scores(spark):
    train_rows = [
        ("a", 0.2, 0),
        ("a", 0.4, 1),
        ("a", 0.6, 0),
        ("a", 0.8, 1),
        ("a", 0.1, -1),
        (None, 0.5, 1),
    ]
    steps_df = fit_isotonic(
        spark.createDataFrame(train_rows, "model string, probs double, labels int"),
        ["model"],
    )
    cases = [
        ("a", -5.0, 0.0),
        ("a", 0.39, 0.0),
        ("a", 0.4, 0.5),
        ("a", 0.79, 0.5),
        ("a", 7.0, 1.0),
        (None, 0.0, 1.0),
    ]
    cases += [
        ("b", 0.5, None),
        *(("a", score, None) for score in (None, math.nan, math.inf, -math.inf)),
    ]
    scored_df = spark.createDataFrame(
        cases, "model string, probs double, expected double"
    )
    result = collect_records(apply_calibration(scored_df, steps_df, ["model"]))
    assert len(result) == len(cases) and all(
        row["calibrated"] == row["expected"] for row in result
    )
