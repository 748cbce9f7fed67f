"""Test percentiles, paired comparisons, weighted metrics and cut-offs against brute-force references."""

import math

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col, lit

from riskprint.operators import comparisons, cut_offs, ranking
from riskprint.operators.ordering import with_percentile
from tests.helpers import assert_same_rows, reference_auc, reference_ks, collect_records

PAIRED_SCORES_SCHEMA = (
    "pair string, apply_no long, labels long, probs double, baseline_probs double"
)


def frame(spark, **columns):
    return spark.createDataFrame(pa.table(columns))


@pytest.fixture(scope="module")
def rivals():
    """Return labels, continuous model scores, and rounded scores from a weaker baseline with correlated errors."""
    rng = np.random.default_rng(1)
    labels = (rng.random(600) < 0.25).astype(int)
    noise = rng.normal(size=600)
    return (
        labels,
        noise + labels,
        np.round(noise + 0.6 * labels + rng.normal(size=600) / 4),
    )


@pytest.fixture(scope="module")
def paired(spark, rivals):
    labels, candidate, baseline = rivals
    return frame(
        spark,
        apply_no=np.arange(len(labels)),
        labels=labels,
        probs=candidate,
        baseline_probs=baseline,
    )


def test_auc_gain_standard_error_matches_pairwise_reference(paired, rivals):
    labels, *scores = rivals
    candidate, baseline = (
        (1 + np.sign(probs[labels == 1, None] - probs[labels == 0])) / 2
        for probs in scores
    )

    def std_error(wins):
        return math.sqrt(
            sum(
                wins.mean(axis=axis).var(ddof=1) / wins.shape[1 - axis]
                for axis in (0, 1)
            )
        )

    gain = (candidate - baseline).mean()
    margin = 2.5758293035489 * std_error(candidate - baseline)
    expected = {
        "n": 600,
        "positives": labels.sum(),
        "auc": candidate.mean(),
        "baseline_auc": baseline.mean(),
        "gain": gain,
    }
    expected |= {
        "std_error": std_error(candidate - baseline),
        "gain_low": gain - margin,
        "gain_high": gain + margin,
    }
    assert_same_rows(
        collect_records(comparisons.compute_auc_gain(paired, [], confidence=0.99)),
        [expected | {"significant": True}],
    )
    assert (
        std_error(candidate - baseline)
        < math.hypot(std_error(candidate), std_error(baseline)) / 2
    )


def test_auc_gain_handles_identical_rankings_single_positive_and_single_class(spark):
    rows = [(None, n, n % 2, n / 10, n * 3.0) for n in range(6)]
    rows += [
        ("lone", 0, 1, 0.9, 0.1),
        ("lone", 1, 0, 0.2, 0.2),
        ("lone", 2, 0, 0.3, 0.3),
        ("good", 0, 0, 0.1, 0.2),
    ]
    result = comparisons.compute_auc_gain(
        spark.createDataFrame(rows, PAIRED_SCORES_SCHEMA), ["pair"]
    )
    result = {
        pair: tuple(metrics)
        for pair, *metrics in result.select(
            "pair", "gain", "std_error", "significant"
        ).collect()
    }
    assert result == {
        None: (0.0, 0.0, False),
        "lone": (1.0, None, None),
        "good": (None, None, None),
    }


def test_swap_sets_match_brute_force_at_each_approval_rate(paired, rivals):
    labels, *scores = rivals
    expected = []
    for step in range(1, 7):
        candidate, baseline = (
            (probs[:, None] >= probs).sum(axis=1) * 7 <= step * len(probs)
            for probs in scores
        )
        masks = {
            "approved": candidate,
            "baseline_approved": baseline,
            "swapped_in": candidate > baseline,
            "swapped_out": candidate < baseline,
        }
        rates = {
            f"{name}_default_rate": labels[mask].mean() if mask.any() else None
            for name, mask in masks.items()
        }
        expected.append(
            {
                "step": step,
                "n": len(labels),
                **{name: mask.sum() for name, mask in masks.items()},
                **rates,
            }
        )
    assert_same_rows(
        collect_records(comparisons.compute_swap_sets(paired, [], parts=7)), expected
    )


def test_baseline_join_deduplicates_applications_and_matches_within_group(spark):
    rows = [(None, 1, 7, 0.2, 0)] * 3 + [
        (None, 1, 7, 0.4, 0),
        (None, 2, 7, 0.5, 1),
        (None, 2, 8, 0.5, 1),
    ]
    rows += [
        (None, 1, None, 0.1, 0),
        (None, 2, None, 0.1, 0),
        (None, 1, 8, math.nan, 1),
        (None, 3, 7, 0.9, -1),
    ]
    rows += [
        ("b", 1, 7, 0.6, 0),
        ("b", 2, 7, 0.7, 0),
        ("no baseline", 1, 7, 0.1, 0),
        ("no baseline", 2, 7, 0.1, 0),
    ]
    scored_df = spark.createDataFrame(
        rows, "run string, epoch int, apply_no long, probs double, labels long"
    )
    baselines_df = spark.createDataFrame(
        [(None, 1), (None, 1), ("b", 2)], "run string, epoch int"
    )
    result = (
        comparisons.join_baseline_scores(scored_df, ["run"], "epoch", baselines_df)
        .orderBy("run")
        .collect()
    )
    assert result == [(None, 7, 2, 0.5, 1, 1, 0.4), ("b", 7, 1, 0.6, 0, 2, 0.7)]


def test_weighted_metrics_match_replicated_rows_regardless_of_weight_scale(
    spark, rivals
):
    labels, _, scores = rivals
    repeats = np.random.default_rng(2).integers(0, 5, len(labels))
    weights = np.where(
        repeats > 0, repeats / 4096, np.resize([0, -1, math.nan, math.inf], len(labels))
    )
    scored_df = frame(spark, probs=scores, labels=labels, weight=weights)
    (result,) = collect_records(ranking.weighted_metrics(scored_df, col("weight")))
    scores = np.repeat(scores, repeats)
    labels = np.repeat(labels, repeats)
    precision = labels[scores > 0.5].mean()
    recall = (scores[labels == 1] > 0.5).mean()
    expected = {
        "n": 600,
        "total_weight": repeats.sum() / 4096,
        "effective_n": repeats.sum() ** 2 / (repeats**2).sum(),
    }
    expected |= {
        "auc": reference_auc(scores, labels),
        "ks": reference_ks(scores, labels),
        "precision": precision,
    }
    expected |= {
        "acc": np.mean((scores > 0.5) == labels),
        "recall": recall,
        "f1": 2 / (1 / precision + 1 / recall),
    }
    assert result == pytest.approx(expected, abs=1e-6)

    (null_weight_result,) = collect_records(
        ranking.weighted_metrics(scored_df, lit(None).cast("float"))
    )
    assert null_weight_result == dict.fromkeys(expected, 0) | {
        "n": 600,
        "ks": None,
        "acc": None,
    }


def test_pruned_cut_off_search_matches_exhaustive_search(spark):
    rng = np.random.default_rng(3)
    ratios = (0.5, 3, 12)
    labels = (rng.random(30_000) < 0.2).astype(int)
    scores = np.round(rng.normal(size=len(labels)) + labels, 4)
    scored_df = frame(spark, probs=scores, labels=labels)
    candidates = np.unique(scores)
    good, bad = (
        np.sort(scores[labels == label]).searchsorted(candidates, "right")
        for label in (0, 1)
    )
    best = [(ratio, np.argmax(good - ratio * bad)) for ratio in ratios]
    expected = [
        (r, candidates[i], len(labels), good[i] + bad[i], bad[i], good[i] - r * bad[i])
        for r, i in best
    ]
    assert (
        sorted(cut_offs.find_best_cut_offs(scored_df, [], ratios).collect()) == expected
    )
    assert (
        cut_offs.pruned_profit_curve(scored_df, [], [3]).count() < len(candidates) / 2
    )


def test_cut_off_selection_and_evaluation_handle_ties_and_unprofitable_models(spark):
    schema = "model string, probs double, labels long"
    rows = [
        (None, 0.1, 0),
        (None, 0.2, 1),
        (None, 0.3, 0),
        ("hopeless", 0.1, 1),
        ("hopeless", 0.2, 0),
    ]
    rows += [("retired", 0.5, 0), ("retired", None, 0), ("retired", 0.1, -1)]
    cut_offs_df = cut_offs.find_best_cut_offs(
        spark.createDataFrame(rows, schema), ["model"], [1, 1.0]
    )
    assert cut_offs_df.orderBy("model").collect() == [
        (None, 1, 0.1, 3, 1, 0, 1),
        ("hopeless", 1, None, 2, 0, 0, 0),
        ("retired", 1, 0.5, 1, 1, 0, 1),
    ]
    holdout = [
        (None, 0.1, 1),
        (None, 0.1, 1),
        (None, 0.0, 0),
        (None, 0.11, 0),
        ("hopeless", 0.0, 0),
        ("new", 0.0, 0),
    ]
    assert cut_offs.evaluate_cut_offs(
        spark.createDataFrame(holdout, schema), cut_offs_df, ["model"]
    ).orderBy("model").collect() == [
        (None, 1, 0.1, 4, 3, 2, -1),
        ("hopeless", 1, None, 1, 0, 0, 0),
        ("retired", 1, 0.5, 0, 0, 0, 0),
    ]


def test_tied_values_get_midrank_percentile(spark):
    rows = [
        ("a", value, "own")
        for value in (-1.0, 0.0, -0.0, 5.0, None, math.nan, math.inf)
    ] + [(None, 0.0, "own")]
    result_df = with_percentile(
        spark.createDataFrame(rows, "model string, score float, n string"),
        ["model"],
        "score",
    )
    expected = [
        (None, 0, 0.5),
        ("a", -1, 0.125),
        ("a", 0, 0.5),
        ("a", 0, 0.5),
        ("a", 5, 0.875),
    ]
    assert (
        result_df.filter("n = 'own'").drop("n").orderBy("model", "score").collect()
        == expected
    )


def test_rejects_invalid_arguments(paired):
    with pytest.raises(ValueError, match="confidence"):
        comparisons.compute_auc_gain(paired, [], confidence=1)
    with pytest.raises(ValueError, match="parts"):
        comparisons.compute_swap_sets(paired, [], parts=1)
    with pytest.raises(ValueError, match="loss ratios"):
        cut_offs.find_best_cut_offs(paired, [], [2, 0])
    with pytest.raises(ValueError, match="whose scores"):
        cut_offs.evaluate_cut_offs(paired, paired, [])
