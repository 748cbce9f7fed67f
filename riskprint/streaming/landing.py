"""Streaming job entry points for a data directory with one landing directory per lender table."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from datetime import date

from pyspark.sql import SparkSession

from riskprint.functions.basic import is_before
from riskprint.operators.labels import OOT_CUTOFF
from riskprint.plans.scoring import CLASSIFIER_PARTS
from riskprint.sources.models import load_model
from riskprint.sources.tables import (
    UPLOAD_SOURCES,
    read_table,
    table_path,
    upload_paths,
)
from riskprint.sources.vocabularies import load_vocabulary
from riskprint.streaming import outcomes, scores, uploads
from riskprint.streaming.runtime import TriggerConfig, RunningJob
from riskprint.vocabulary import Vocabulary


@dataclass(frozen=True)
class StreamingJobs:
    """Each method starts or resumes one job in ``job_dir``. Vocabulary and model default to those in ``data_dir``."""

    spark: SparkSession
    data_dir: str
    upload_sources: tuple[str, ...] = UPLOAD_SOURCES
    vocabulary_path: str | None = None
    model_path: str | None = None
    baseline_end: date = OOT_CUTOFF
    pace: TriggerConfig = TriggerConfig()

    def encode_uploads(self, job_dir: str) -> RunningJob:
        return uploads.encode(
            self.spark, self._uploads(), self._vocabulary(), job_dir, self.pace
        )

    def score_uploads(self, job_dir: str) -> RunningJob:
        model = load_model(
            self.spark, self.model_path or self._path("model_weights"), CLASSIFIER_PARTS
        )
        return uploads.score(
            self.spark, self._uploads(), self._vocabulary(), model, job_dir, self.pace
        )

    def vocabulary_candidates(self, job_dir: str) -> RunningJob:
        return uploads.count_candidates(
            self.spark, self._uploads(), self._vocabulary(), job_dir, self.pace
        )

    def upload_quality(self, job_dir: str) -> RunningJob:
        return uploads.watch_quality(
            self.spark, self._uploads(), self._vocabulary(), job_dir, self.pace
        )

    def latest_scores(self, job_dir: str) -> RunningJob:
        return scores.track_latest_scores(
            self.spark, self._path("score_log"), job_dir, self.pace
        )

    def score_drift(self, job_dir: str) -> RunningJob:
        backtest_df = read_table(self.spark, self.data_dir, "backtest_scores")
        baseline_df = backtest_df.filter(is_before("apply_time", self.baseline_end))
        return scores.monitor_drift(
            self.spark, self._path("score_log"), baseline_df, job_dir, self.pace
        )

    def current_outcomes(self, job_dir: str) -> RunningJob:
        return outcomes.track_outcomes(
            self.spark, self._path("loan_labels"), job_dir, self.pace
        )

    def labelled_scores(self, job_dir: str) -> RunningJob:
        return outcomes.label_scores(
            self.spark,
            self._path("score_log"),
            self._path("loan_labels"),
            job_dir,
            self.pace,
        )

    def _path(self, table_name: str) -> str:
        return table_path(self.data_dir, table_name)

    def _uploads(self) -> list[str]:
        return upload_paths(self.data_dir, self.upload_sources)

    def _vocabulary(self) -> Vocabulary:
        return load_vocabulary(
            self.spark, self.vocabulary_path or self._path("saved_vocab")
        )


JOBS: dict[str, Callable[[StreamingJobs, str], RunningJob]] = {
    "encode-uploads": StreamingJobs.encode_uploads,
    "score-uploads": StreamingJobs.score_uploads,
    "vocabulary-candidates": StreamingJobs.vocabulary_candidates,
    "upload-quality": StreamingJobs.upload_quality,
    "latest-scores": StreamingJobs.latest_scores,
    "score-drift": StreamingJobs.score_drift,
    "current-outcomes": StreamingJobs.current_outcomes,
    "labelled-scores": StreamingJobs.labelled_scores,
}
