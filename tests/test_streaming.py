"""Test that each streaming job's final output is independent of arrival order, batching and restarts."""

import os
from datetime import datetime, timedelta

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from riskprint.functions.basic import day_of, is_before
from riskprint.operators.labels import OOT_CUTOFF
from riskprint.plans.scoring import CLASSIFIER_PARTS, score_uploads
from riskprint.queries import streams_sql
from riskprint.sources.models import load_saved_model
from riskprint.sources.tables import UPLOAD_SOURCES, read_table, table_path
from riskprint.sources.vocabularies import load_saved_vocabulary
from riskprint.streaming import outcomes, scores, uploads
from riskprint.streaming.runtime import TriggerConfig
from tests.helpers import assert_same_rows, collect_records, run_duckdb_query


@pytest.fixture
def after_a_restart(messy_dir, tmp_path):
    """Run a job on a random half of each table, simulate a crash before the batch commit, and restart with the rest."""

    def run_with_restart(table_names, start_job):
        job_dir = tmp_path / "job"
        landing_dirs = [tmp_path / name for name in table_names]
        for run_index in range(2):
            for name, landing_dir in zip(table_names, landing_dirs):
                table = pq.read_table(table_path(messy_dir, name))
                landing_dir.mkdir(exist_ok=True)
                mask = (
                    np.random.default_rng(1).integers(2, size=len(table)) == run_index
                )
                pq.write_table(table.filter(mask), landing_dir / f"{run_index}.parquet")
                if run_index:
                    os.utime(landing_dir / f"{run_index}.parquet", (1e9, 1e9))
            result_df = start_job(
                [str(landing_dir) for landing_dir in landing_dirs], str(job_dir)
            ).finish()
            if not run_index:
                for commit_file in ("0", ".0.crc"):
                    (job_dir / "progress" / "commits" / commit_file).unlink(
                        missing_ok=True
                    )
        return result_df

    return run_with_restart


@pytest.mark.parametrize(
    ("job", "statement"),
    [
        (uploads.encode, streams_sql.STREAM_ENCODE_UPLOADS_SQL),
        (uploads.count_candidates, streams_sql.STREAM_VOCABULARY_CANDIDATES_SQL),
        (uploads.watch_quality, streams_sql.STREAM_DAILY_UPLOAD_QUALITY_SQL),
    ],
    ids=["encode", "candidates", "quality"],
)
def test_upload_jobs(spark, messy_dir, after_a_restart, job, statement):
    vocabulary = load_saved_vocabulary(spark, messy_dir)
    result_df = after_a_restart(
        UPLOAD_SOURCES,
        lambda sources, job_dir: job(spark, sources, vocabulary, job_dir),
    )
    assert_same_rows(collect_records(result_df), run_duckdb_query(statement, messy_dir))


def test_upload_scores(spark, messy_dir, after_a_restart):
    vocabulary = load_saved_vocabulary(spark, messy_dir)
    model = load_saved_model(spark, messy_dir, *CLASSIFIER_PARTS)
    result_df = after_a_restart(
        ["uploads_extra"],
        lambda sources, job_dir: uploads.score(
            spark, sources, vocabulary, model, job_dir
        ),
    )
    batch_df = score_uploads(
        read_table(spark, messy_dir, "uploads_extra"), vocabulary, model
    )
    assert_same_rows(
        collect_records(result_df.drop("uploaded_on")),
        collect_records(batch_df.select("apply_no", "probs")),
    )


def test_current_outcomes(spark, messy_dir, after_a_restart):
    result_df = after_a_restart(
        ["loan_labels"],
        lambda sources, job_dir: outcomes.track_outcomes(spark, *sources, job_dir),
    )
    outcomes_df = result_df.select(
        "order_id",
        "dpd5_ever",
        day_of("apply_time").alias("applied_on"),
        day_of("label_time").alias("stated_on"),
    )
    assert_same_rows(
        collect_records(outcomes_df),
        run_duckdb_query(streams_sql.STREAM_LABEL_UPSERT_SQL, messy_dir),
    )


def test_latest_scores(spark, messy_dir, after_a_restart):
    result_df = after_a_restart(
        ["score_log"],
        lambda sources, job_dir: scores.track_latest_scores(spark, *sources, job_dir),
    )
    assert_same_rows(
        collect_records(result_df),
        run_duckdb_query(streams_sql.STREAM_LATEST_SCORES_SQL, messy_dir),
    )


def test_daily_drift_keeps_initial_baseline_after_restart(
    spark, messy_dir, after_a_restart
):
    backtest_df = read_table(spark, messy_dir, "backtest_scores")
    baselines = iter(
        [backtest_df.filter(is_before("apply_time", OOT_CUTOFF)), backtest_df]
    )
    result_df = after_a_restart(
        ["score_log"],
        lambda sources, job_dir: scores.monitor_drift(
            spark, *sources, next(baselines), job_dir
        ),
    )
    assert_same_rows(
        collect_records(result_df),
        run_duckdb_query(streams_sql.STREAM_DAILY_PSI_SQL, messy_dir),
    )


def test_labelled_scores(spark, messy_dir, after_a_restart):
    result_df = after_a_restart(
        ["score_log", "loan_labels"],
        lambda sources, job_dir: outcomes.label_scores(spark, *sources, job_dir),
    )
    assert_same_rows(
        collect_records(result_df),
        run_duckdb_query(streams_sql.STREAM_SCORE_LABEL_JOIN_SQL, messy_dir),
    )


def test_streaming_join_matches_only_within_inclusive_window_bounds(spark, tmp_path):
    scored_at = datetime(2026, 2, 20, 12)
    window = timedelta(days=45)
    epsilon = timedelta(microseconds=1)
    delays = [
        (1, -epsilon),
        (2, timedelta(0)),
        (3, window),
        (4, window + epsilon),
        (5, -epsilon),
        (5, window + epsilon),
    ]
    rows_by_source = {
        "statements": [
            {"order_id": n, "dpd5_ever": np.int32(1), "label_time": scored_at + delay}
            for n, delay in delays
        ],
        "scores": [
            {
                "score_id": n,
                "apply_no": n,
                "model_name": "m",
                "scored_at": scored_at,
                "probs": 0.1,
            }
            for n in range(1, 6)
        ],
    }
    for name in rows_by_source:
        (tmp_path / name).mkdir()
    job = outcomes.label_scores(
        spark,
        *(str(tmp_path / name) for name in ("scores", "statements", "job")),
        TriggerConfig(interval="1 second"),
    )
    try:
        for name, rows in rows_by_source.items():
            pq.write_table(pa.Table.from_pylist(rows), tmp_path / "arriving")
            (tmp_path / "arriving").rename(tmp_path / name / "0.parquet")
            job.query.processAllAvailable()
        assert sorted(row.score_id for row in job.read().collect()) == [2, 3]
    finally:
        job.query.stop()
