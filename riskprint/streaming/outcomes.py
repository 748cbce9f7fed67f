"""Streaming jobs over loan outcome labels, which arrive weeks after the scores and are sometimes revised."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    floor,
    lit,
    make_dt_interval,
    unix_date,
    when,
)

from riskprint.functions.basic import day_of
from riskprint.functions.scores import has_known_outcome
from riskprint.operators.joins import distinct_join_keys, salted_join
from riskprint.operators.labels import OUTCOME, current_outcomes
from riskprint.session import scratch_folder
from riskprint.sources import files
from riskprint.sources.keyed_table import KeyedTable
from riskprint.sources.tables import TABLE_SCHEMAS, schema_of, write_table
from riskprint.streaming.runtime import (
    TriggerConfig,
    RunningJob,
    start_upsert_stream,
    read_file_stream,
    start,
)
from riskprint.streaming.scores import read_score_stream

_SCORE_SCHEMA = {**TABLE_SCHEMAS["score_log"], "period": "int"}
_STATEMENT_SCHEMA = {
    "apply_no": "bigint",
    "labels": "bigint",
    "label_time": "timestamp_ntz",
    "period": "int",
}
_MATCH_SCHEMA = {
    "score_id": "bigint",
    "labels": "bigint",
    "apply_no": "bigint",
    "model_name": "string",
    "probs": "double",
}


def track_outcomes(
    spark: SparkSession,
    source: str,
    output_dir: str,
    trigger_config: TriggerConfig = TriggerConfig(),
) -> RunningJob:
    """Upsert the latest label for each loan. A late-arriving older label never overwrites a newer one."""
    labels_df = read_file_stream(
        spark, [source], TABLE_SCHEMAS["loan_labels"], trigger_config
    )
    return start_upsert_stream(
        current_outcomes(labels_df), ["order_id"], output_dir, trigger_config
    )


def label_scores(
    spark: SparkSession,
    score_source: str,
    label_source: str,
    output_dir: str,
    trigger_config: TriggerConfig = TriggerConfig(),
    days: int = 45,
) -> RunningJob:
    """Maintain one row per score and distinct outcome reported for its application within ``days`` after scoring."""
    joiner = _IncrementalJoiner(spark, output_dir, days)
    scores_df = read_score_stream(spark, score_source, trigger_config).withColumn(
        "period", joiner.period_of("scored_at")
    )
    known_outcomes_df = read_file_stream(
        spark, [label_source], TABLE_SCHEMAS["loan_labels"], trigger_config
    ).filter(has_known_outcome(OUTCOME))
    labels_df = known_outcomes_df.select(
        col("order_id").alias("apply_no"),
        col(OUTCOME).cast("bigint").alias("labels"),
        "label_time",
        joiner.period_of("label_time").alias("period"),
    )
    events_df = scores_df.unionByName(labels_df, allowMissingColumns=True).dropna(
        subset=["apply_no", "period"]
    )
    return RunningJob(
        start(
            events_df.writeStream.foreachBatch(joiner.take), output_dir, trigger_config
        ),
        joiner.matches.read,
    )


class _IncrementalJoiner:
    """Incrementally joins each micro-batch of scores and labels with those of all previous batches.

    Spark's stream-stream join would put all rows of an application in one task and pair every score
    with every label. Instead, both sides are stored in tables, keyed by periods of ``days``. Each batch
    is read once, scans only the periods it can match, and shuffles only the stored rows with its own join
    keys, salting the skewed ones. Every write is an upsert, so replaying a batch is idempotent.
    """

    def __init__(self, spark: SparkSession, output_dir: str, days: int):
        self.days = days
        self.scores = KeyedTable(
            spark,
            files.join(output_dir, "scores"),
            schema_of(_SCORE_SCHEMA),
            ["period", "score_id"],
        )
        label_keys = ["period", "apply_no", "labels", "label_time"]
        self.statements = KeyedTable(
            spark,
            files.join(output_dir, "statements"),
            schema_of(_STATEMENT_SCHEMA),
            label_keys,
        )
        self.matches = KeyedTable(
            spark,
            files.join(output_dir, "table"),
            schema_of(_MATCH_SCHEMA),
            ["score_id", "labels"],
        )

    def period_of(self, timestamp_col: str) -> Column:
        return floor(unix_date(day_of(timestamp_col)) / self.days).cast("int")

    def take(self, batch_df: DataFrame, _batch_id: int) -> None:
        with scratch_folder(batch_df.sparkSession, "arrivals") as staging_dir:
            self._merge(write_table(batch_df.distinct(), staging_dir))

    def _merge(self, batch_df: DataFrame) -> None:
        is_score = col("labels").isNull()
        period = col("period")
        new_scores_df = batch_df.filter(is_score).select(*_SCORE_SCHEMA)
        new_labels_df = batch_df.filter(~is_score).select(*_STATEMENT_SCHEMA)
        period_aggs = [
            collect_set(when(condition, period)) for condition in (is_score, ~is_score)
        ]
        score_periods, label_periods = batch_df.agg(*period_aggs).first()

        def read_join_candidates(
            table: KeyedTable,
            incoming_df: DataFrame,
            batch_periods: list[int],
            period_offset: int,
        ) -> DataFrame:
            period_filter = period.isin(
                *batch_periods,
                *(batch_period + period_offset for batch_period in batch_periods),
            )
            return table.read(distinct_join_keys(incoming_df, "apply_no")).filter(
                period_filter
            )

        labels_df = new_labels_df
        if not self.statements.is_new():
            labels_df = labels_df.unionByName(
                read_join_candidates(self.statements, new_scores_df, score_periods, 1)
            )
        matched_df = self._match(new_scores_df, labels_df)
        if not self.scores.is_new():
            matched_df = matched_df.unionByName(
                self._match(
                    read_join_candidates(self.scores, new_labels_df, label_periods, -1),
                    new_labels_df,
                )
            )
        self.matches.upsert(matched_df.distinct())
        self.statements.upsert(new_labels_df)
        self.scores.upsert(new_scores_df)

    def _match(self, scores_df: DataFrame, labels_df: DataFrame) -> DataFrame:
        """Join each score with the outcomes reported within its time window.

        A window is as long as a period, so it cannot lie strictly inside one. If it contains any label from
        a period, it must contain that period's earliest or latest label, so only those two timestamps are joined.
        """
        label_bounds_df = labels_df.groupBy("apply_no", "labels", "period").agg(
            F.min("label_time").alias("first"), F.max("label_time").alias("last")
        )
        window_bounds = (
            col("scored_at"),
            col("scored_at") + make_dt_interval(lit(self.days)),
        )
        joined_df = salted_join(
            scores_df.drop("period"), label_bounds_df.drop("period"), "apply_no"
        )
        return joined_df.filter(
            col("first").between(*window_bounds) | col("last").between(*window_bounds)
        ).select(*_MATCH_SCHEMA)
