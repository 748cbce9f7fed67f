from collections import Counter
from datetime import datetime

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import array, col, lit

from riskprint.operators.sketches import (
    approximate_ranking_metrics,
    distinct_apps_by_month,
)
from riskprint.queries import quality, quality_sql, stability, vocabulary
from tests.helpers import (
    group_records,
    reference_auc,
    reference_ks,
    reference_app_names,
    reference_psi,
    collect_records,
    run_duckdb_query,
    read_upload_records,
)


@pytest.fixture(scope="module")
def uploads(large_dir):
    return [
        {
            "month": row["uploaded_at"] and f"{row['uploaded_at']:%Y-%m}",
            "names": reference_app_names(row["app_name"]) or [],
        }
        for row in read_upload_records(large_dir)
    ]


@pytest.fixture(scope="module")
def live_scores(large_dir):
    return group_records(
        run_duckdb_query(
            "SELECT DISTINCT * FROM score_log WHERE isfinite(probs)", large_dir
        ),
        "model_name",
    )


def assert_quantile_ranks(quantiles, probabilities, sample):
    sample = np.sort(sample)
    probabilities = np.asarray(probabilities)
    assert list(quantiles) == sorted(quantiles)
    assert (
        sample.searchsorted(quantiles, "left")
        <= (probabilities + 0.001) * len(sample) + 1
    ).all()
    assert (
        sample.searchsorted(quantiles, "right")
        >= (probabilities - 0.001) * len(sample) - 1
    ).all()


def test_approx_frequent_apps_finds_all_heavy_hitters_within_error_bound(
    spark, large_dir, uploads
):
    counts = Counter(
        name for upload in uploads for name in upload["names"] if name is not None
    )
    estimates = {
        row["app"]: row["occurrences"]
        for row in collect_records(vocabulary.approx_frequent_apps(spark, large_dir))
    }
    assert {
        name for name, count in counts.items() if count >= 0.001 * counts.total()
    } <= estimates.keys()
    for name, estimate in estimates.items():
        assert counts[name] >= 0.0005 * counts.total() >= abs(estimate - counts[name])


def test_approx_distinct_app_counts_are_within_five_percent(spark, large_dir, uploads):
    uploads_by_month = group_records(
        [upload for upload in uploads if upload["month"]], "month"
    )
    seen_apps = set()
    actual = collect_records(
        vocabulary.approx_distinct_apps(spark, large_dir).orderBy("month")
    )
    assert [row["month"] for row in actual] == sorted(uploads_by_month)
    for row in actual:
        apps = {
            name
            for upload in uploads_by_month[row["month"]]
            for name in upload["names"]
        } - {None}
        seen_apps |= apps
        assert row["uploads"] == len(uploads_by_month[row["month"]])
        assert [row["apps"], row["apps_so_far"]] == pytest.approx(
            [len(apps), len(seen_apps)], rel=0.05
        )


def test_distinct_estimates_are_independent_of_duplicates_and_partitioning(spark):
    app_lists_df = spark.range(200_000).select(
        array(col("id").cast("string"), lit("")).alias("names"),
        lit("2026-01-05").alias("at"),
    )
    baseline, duplicated = (
        collect_records(distinct_apps_by_month(df, "names", "at"))[0]
        for df in (app_lists_df, app_lists_df.union(app_lists_df).repartition(3))
    )
    assert (
        baseline["apps"]
        == duplicated["apps"]
        == duplicated["apps_so_far"]
        == pytest.approx(200_001, rel=0.05)
    )


def test_approx_quantiles_are_within_rank_error_bound(spark, large_dir, live_scores):
    quantiles_by_model = group_records(
        collect_records(
            stability.approx_score_quantiles(spark, large_dir).orderBy("pct")
        ),
        "model_name",
    )
    assert quantiles_by_model.keys() == live_scores.keys()
    for model, rows in quantiles_by_model.items():
        assert [(row["pct"], row["n"]) for row in rows] == [
            (pct, len(live_scores[model])) for pct in range(1, 100)
        ]
        assert_quantile_ranks(
            [row["score"] for row in rows],
            np.arange(1, 100) / 100,
            [row["probs"] for row in live_scores[model]],
        )


def test_psi_is_exact_for_approximate_bin_edges(spark, large_dir, live_scores):
    psi_by_model = {
        row["model_name"]: row
        for row in collect_records(stability.approx_score_psi(spark, large_dir))
    }
    for model, rows in live_scores.items():
        expected, actual = (
            [
                r["probs"]
                for r in rows
                if (r["scored_at"] < datetime(2026, 3, 1)) == is_baseline
            ]
            for is_baseline in (True, False)
        )
        assert (model in psi_by_model) == bool(expected and actual)
        if model in psi_by_model:
            assert (
                psi_by_model[model]["n_expected"],
                psi_by_model[model]["n_actual"],
            ) == (len(expected), len(actual))
            assert_quantile_ranks(
                psi_by_model[model]["edges"], np.arange(1, 10) / 10, expected
            )
            assert psi_by_model[model]["psi"] == pytest.approx(
                reference_psi(expected, actual, psi_by_model[model]["edges"])
            )


def test_approx_auc_and_ks_are_close_to_exact_values(spark, large_dir):
    expected = run_duckdb_query(
        f"{quality_sql.WITH_MODEL_METRICS} SELECT model_name, positives, negatives, auc, ks FROM models ORDER BY 1",
        large_dir,
    )
    actual = collect_records(
        quality.approx_auc_ks(spark, large_dir).orderBy("model_name")
    )
    assert actual == [pytest.approx(row, abs=0.001) for row in expected]


@pytest.mark.parametrize(
    "distort",
    [lambda x: 0.5 + x * 1e-12, np.round, lambda x: np.where(np.abs(x) < 0.5, 0, x)],
)
def test_approx_auc_and_ks_handle_concentrated_and_tied_scores(spark, distort):
    rng = np.random.default_rng(5)
    labels = (rng.random(200_000) < 0.1).astype(int)
    scores = distort(rng.normal(size=len(labels)) + labels)
    (metrics,) = collect_records(
        approximate_ranking_metrics(
            spark.createDataFrame(pa.table({"probs": scores, "labels": labels})), []
        )
    )
    assert [metrics["auc"], metrics["ks"]] == pytest.approx(
        [reference_auc(scores, labels), reference_ks(scores, labels)], abs=0.001
    )
