import math
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col, explode, lit

from riskprint.operators import drift, epochs, ranking
from riskprint.operators.bootstrap import bootstrap_auc
from riskprint.operators.ordering import RANGE_COLUMN, exact_quantiles, value_counts
from riskprint.queries.quality import bootstrap_auc_interval
from tests.helpers import (
    auc_from_records,
    group_records,
    reference_auc,
    reference_ks,
    reference_psi,
    collect_records,
    run_duckdb_query,
)


@pytest.fixture(scope="module")
def samples():
    """Return scores and labels per model: continuous, heavily tied, constant, single-class and single-row."""
    rng = np.random.default_rng(3)
    continuous = rng.normal(size=400)
    tied = rng.integers(0, 6, 300) / 5
    return {
        None: (continuous, (continuous + rng.normal(size=400) > 1).astype(int)),
        "tied": (tied, (rng.random(300) < tied / 2).astype(int)),
        "constant": (np.array([0.0, -0.0] * 10), np.array([0, 1, 1, 0] * 5)),
        "one class": (rng.random(31), np.zeros(31, int)),
        "single": (np.array([0.7]), np.array([1])),
    }


@pytest.fixture(scope="module")
def scored(spark, samples):
    rows = [
        (model, float(score), int(label))
        for model, sample in samples.items()
        for score, label in zip(*sample)
    ]
    invalid_rows = [
        ("tied", score, 1) for score in (None, math.nan, math.inf, -math.inf)
    ]
    return spark.createDataFrame(
        rows + invalid_rows, "model string, probs double, labels bigint"
    )


@pytest.mark.parametrize(
    "measures", [[ranking.ranking_metrics], [ranking.auc_metrics, ranking.separation]]
)
def test_ranking_metrics_match_reference(scored, samples, measures):
    result = defaultdict(dict)
    for row in (
        row
        for metric_fn in measures
        for row in collect_records(metric_fn(scored, ["model"]))
    ):
        result[row["model"]] |= row
    assert result.keys() == samples.keys()
    for model, (scores, labels) in samples.items():
        assert (result[model]["n"], result[model]["positives"]) == (
            len(labels),
            labels.sum(),
        )
        assert result[model]["auc"] == pytest.approx(
            reference_auc(scores, labels), abs=1e-12
        )
        assert result[model]["ks"] == pytest.approx(
            reference_ks(scores, labels), abs=1e-12
        )
        assert result[model]["acc"] == pytest.approx(np.mean((scores > 0.5) == labels))
    assert result["constant"]["auc"] == 0.5 and result["one class"]["f1"] == 0


@pytest.mark.parametrize("lift", [1.0, -1.0, 0.0])
def test_ks_statistic_is_exact_with_pruning(spark, lift):
    rng = np.random.default_rng(5)
    labels = (rng.random(40_000) < 0.2).astype(int)
    scores = rng.normal(size=len(labels)) + lift * labels
    scored_df = spark.createDataFrame(pa.table({"probs": scores, "labels": labels}))
    (result,) = collect_records(ranking.separation(scored_df))
    assert (result["n"], result["ks"]) == (len(labels), reference_ks(scores, labels))
    assert reference_ks(scores > result["cut_off"], labels) == result["ks"]
    assert not lift or ranking.pruned_ks_curve(scored_df).count() < len(labels) / 2


def test_range_summary_pair_counts_do_not_overflow_long(spark):
    large_count = 4 * 10**12
    counts = [
        (0.1, 0, large_count, 0),
        (0.2, large_count, large_count, 0),
        (0.3, 2 * large_count, 0, 1),
        (0.4, 0, large_count, 1),
    ]
    counts = spark.createDataFrame(
        counts, f"probs double, pos long, neg long, {RANGE_COLUMN} int"
    )
    (result,) = collect_records(
        ranking.merge_range_summaries(ranking.summarise_ranges(counts, []), [])
    )
    assert result == {
        "pos": 3 * large_count,
        "neg": 3 * large_count,
        "auc": pytest.approx(5.5 / 9, rel=1e-15),
    }


def test_combined_and_separate_metrics_agree_on_empty_input(scored):
    empty_df = scored.filter("labels > 5")
    (combined,), (auc,) = collect_records(
        ranking.ranking_metrics(empty_df)
    ), collect_records(ranking.auc_metrics(empty_df))
    assert auc | {"ks": None} == combined and (auc["n"], auc["auc"]) == (0, 0)
    assert collect_records(ranking.separation(scored.limit(0))) == [
        {"n": 0, "ks": None, "cut_off": None}
    ]


def test_quantiles_match_numpy(scored, samples):
    result = collect_records(
        exact_quantiles(
            value_counts(scored, ["model"], "probs"), ["model"], "probs"
        ).orderBy("step")
    )
    for model, (scores, _) in samples.items():
        deciles = [row["probs"] for row in result if row["model"] == model]
        assert deciles == pytest.approx(
            np.quantile(scores, np.arange(11) / 10), abs=1e-12
        )


def test_psi_without_grouping_keys(scored, samples):
    scores, labels = (np.concatenate(arrays) for arrays in zip(*samples.values()))
    expected = scores[labels == 0]
    actual = scores[labels == 1]
    (result,) = collect_records(
        drift.stability(scored, [], "probs", col("labels") == 0, bins=4)
    )
    assert result["psi"] == pytest.approx(
        reference_psi(expected, actual, np.quantile(expected, [0.25, 0.5, 0.75]))
    )


def test_psi_is_zero_for_identical_samples(scored):
    duplicated_df = scored.withColumn("first", explode(lit([True, False])))
    assert {
        row["psi"]
        for row in collect_records(
            drift.stability(duplicated_df, ["model"], "probs", col("first"))
        )
    } == {0.0}


def test_histogram_assigns_edge_values_to_upper_bin(spark):
    df = spark.createDataFrame([(-0.0,), (0.0,), (-1e-300,), (2.0,)], "value double")
    assert [
        row["n"] for row in collect_records(drift.histogram(df, [], "value", [0, 1, 2]))
    ] == [1, 2, 0, 1]
    with pytest.raises(ValueError, match="rising"):
        drift.histogram(df, [], "value", [1, 0])


def test_accepts_probabilities_in_place_of_logits(spark):
    outputs_df = spark.createDataFrame(
        [(0.9, 1), (0.5, 1), (0.6, 0), (0.1, 0), (0.2, -1)], "logits double, labels int"
    )
    (result,) = collect_records(epochs.metrics_from_logits(outputs_df, []))
    assert (result["n"], result["auc"], result["precision"], result["recall"]) == (
        4,
        0.75,
        0.5,
        0.5,
    )


def test_losses_are_finite_for_extreme_logits_and_zero_weights(spark):
    rows = [
        ([2000.0, -2000.0], 1, 0.0),
        ([2000.0, -2000.0], 0, 0.0),
        ([1.0], 0, 1.0),
        ([1.0, None], 0, 1.0),
    ]
    outputs_df = spark.createDataFrame(
        rows, "logits array<float>, labels int, weight float"
    )
    assert collect_records(epochs.compute_log_losses(outputs_df, [])) == [
        {"n": 2, "loss": 2000.0, "weighted_loss": 0.0}
    ]


def test_early_stopping_ignores_subsequent_epochs(spark):
    runs = {
        "stops": [0.6, 0.7, 0.7, 0.5, 0.9],
        "recovers": [0.6, 0.5, 0.7, 0.6, 0.8],
        "flat": [0.5] * 4,
    }
    rows = [
        (run, epoch, auc)
        for run, aucs in runs.items()
        for epoch, auc in enumerate(aucs, 1)
    ]
    result = collect_records(
        epochs.apply_early_stopping(
            spark.createDataFrame(rows, "run string, epoch int, auc double"),
            "run",
            "epoch",
            "auc",
        )
    )
    last_epochs = {
        run: max(row["epoch"] for row in run_rows if row["reached"])
        for run, run_rows in group_records(result, "run").items()
    }
    assert last_epochs == {"stops": 4, "recovers": 5, "flat": 3}
    assert sorted((row["run"], row["epoch"]) for row in result if row["best"]) == [
        ("flat", 1),
        ("recovers", 5),
        ("stops", 2),
    ]


@pytest.mark.parametrize(
    ("size", "default_rate", "decimals"),
    [(300, 0.2, 1), (20_000, 0.002, 9), (20_000, 0.3, 9)],
)
def test_auc_interval_matches_row_level_bootstrap(spark, size, default_rate, decimals):
    rng = np.random.default_rng(size)
    labels = (rng.random(size) < default_rate).astype(int)
    scores = np.round(rng.normal(size=size) + labels, decimals)
    (result,) = collect_records(
        bootstrap_auc(
            spark.createDataFrame(pa.table({"probs": scores, "labels": labels})), []
        )
    )
    resampled_aucs = [
        reference_auc(scores[indices], labels[indices])
        for indices in rng.integers(size, size=(600, size))
    ]
    assert result["n"] == size and result["auc"] == pytest.approx(
        reference_auc(scores, labels), abs=1e-12
    )
    expected = np.quantile(resampled_aucs, [0.025, 0.975])
    assert [result["auc_low"], result["auc_high"]] == pytest.approx(
        expected, abs=np.std(resampled_aucs) / 2
    )


def test_out_of_time_intervals_are_deterministic_and_require_both_classes(
    spark, medium_dir
):
    first, second = (
        collect_records(bootstrap_auc_interval(spark, medium_dir).orderBy("model_name"))
        for _ in range(2)
    )
    valid_scores_sql = "FROM backtest_scores WHERE isfinite(probs) AND labels IN (0, 1) AND apply_time >= '2026-03-01'"
    aucs = {
        model: auc_from_records(rows)
        for model, rows in group_records(
            run_duckdb_query(valid_scores_sql, medium_dir), "model_name"
        ).items()
    }
    assert first == second
    assert {row["model_name"]: row["auc"] for row in first} == pytest.approx(
        {m: auc for m, auc in aucs.items() if auc}
    )
    assert all(0 <= row["auc_low"] < row["auc"] < row["auc_high"] <= 1 for row in first)
