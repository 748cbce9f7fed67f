"""Toxicity filtering with a convolutional classifier and per-language thresholds.

The network is trained on a bounded sample of labelled documents. Calibration and scoring process all their
input rows on the executors, without shuffling any text. A score depends only on the text.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_max,
    arrow_udf,
    broadcast,
    coalesce,
    col,
    collect_list,
    floor,
    least,
    lit,
    pmod,
    sequence,
    struct,
    transform,
    xxhash64,
)

from riskprint.llm.arrays import pack_binary
from riskprint.llm.text_cnn import TextCnnConfig, TextCnn, train, word_buckets
from riskprint.llm.texts import (
    chunks,
    select_id_and_text,
    map_chunks,
    prepare_session,
    release_unused_memory,
    clean_text,
)
from riskprint.llm.workspace import Workspace, broadcast_if_small, workspace
from riskprint.operators.joins import lookup_table

DEFAULT_THRESHOLD = 0.5

# Candidate thresholds are multiples of 1 / THRESHOLD_STEPS.
THRESHOLD_STEPS = 100

# Penalty, in misclassified rows, for moving a threshold all the way to 0 or 1, so a few rows cannot move it far.
THRESHOLD_REGULARIZATION = 4.0


class ToxicityFilter(NamedTuple):
    """A trained network and a lookup table with the ``threshold`` of each calibrated ``language``."""

    network: TextCnn
    thresholds: DataFrame


def fit_toxicity_filter(
    docs: DataFrame,
    labels: DataFrame,
    config: TextCnnConfig = TextCnnConfig(),
    max_per_class: int = 5_000,
    max_words: int = 5_000_000,
    calibration_fraction: float = 0.15,
) -> ToxicityFilter:
    """Fit a filter on the documents whose ``doc_id`` has a ``toxic`` value of 0 or 1 in ``labels``.

    ``calibration_fraction`` of them, selected by id hash, are held out to calibrate the thresholds per ``lang``.
    The network is trained on a sample of the rest: at most ``max_per_class`` untruncated texts per class and
    ``max_words`` words in total, weighted to preserve the original class proportions.

    Null ids and other label values are ignored, and a document with both labels is toxic. Rows are deduplicated
    by id: training uses the text that sorts first, and calibration uses the highest score in each language.
    Unless both classes are present, every text gets the same score, which is below 0.5 unless most
    examples are toxic.
    """
    valid_labels = labels.filter(col("doc_id").isNotNull() & col("toxic").isin(0, 1))
    doc_labels = valid_labels.groupBy(col("doc_id").cast("long").alias("doc_id")).agg(
        F.max("toxic").cast("int").alias("toxic")
    )
    is_holdout = (
        pmod(xxhash64("doc_id", lit("calibration")), lit(1000))
        < 1000 * calibration_fraction
    )
    with workspace(docs.sparkSession, "toxicity") as ws:
        doc_labels = ws.keep(
            doc_labels.join(docs.select("doc_id"), "doc_id", "left_semi")
        )
        network = train(
            *_collect_training_sample(
                ws, docs, doc_labels.filter(~is_holdout), max_per_class, max_words
            ),
            config,
        )
        release_unused_memory()
        holdout_df = docs.select("doc_id", "text", "lang").join(
            broadcast_if_small(doc_labels.filter(is_holdout)), "doc_id"
        )
        scored_df = holdout_df.withColumn("score", _score_column(docs, network))
        scored_df = scored_df.groupBy(
            "doc_id", col("lang").alias("language"), "toxic"
        ).agg(F.max("score").alias("score"))
        return ToxicityFilter(network, lookup_table(calibrate_thresholds(scored_df)))


def calibrate_thresholds(scored_df: DataFrame) -> DataFrame:
    """Return the ``score`` threshold per ``language``, including null, that minimises regularized errors on ``toxic``.

    Ties are broken by proximity to 0.5, then in favour of the higher threshold.
    """
    score_bin = least(floor(col("score") * THRESHOLD_STEPS), lit(THRESHOLD_STEPS - 1))
    # Raising the threshold past a toxic row adds an error, and past a clean row removes one.
    deltas_df = scored_df.groupBy("language", score_bin.alias("step")).agg(
        F.sum(2 * col("toxic") - 1).alias("change")
    )
    per_language_df = deltas_df.groupBy("language").agg(
        collect_list(struct("step", "change")).alias("changes")
    )

    def evaluate_cutoff(cutoff: Column) -> Column:
        bins_below = F.filter("changes", lambda x: x["step"] < cutoff)
        errors = aggregate(bins_below, lit(0.0), lambda acc, x: acc + x["change"])
        distance = F.abs(cutoff - DEFAULT_THRESHOLD * THRESHOLD_STEPS) / (
            DEFAULT_THRESHOLD * THRESHOLD_STEPS
        )
        return struct(
            (-errors - THRESHOLD_REGULARIZATION * distance).alias("merit"),
            (cutoff / THRESHOLD_STEPS).alias("value"),
        )

    best = array_max(
        transform(sequence(lit(1), lit(THRESHOLD_STEPS - 1)), evaluate_cutoff)
    )
    return per_language_df.select("language", best["value"].alias("threshold"))


def score_toxicity(docs: DataFrame, model: ToxicityFilter) -> DataFrame:
    """Return the full-text ``score``, the ``threshold`` and a ``rejected`` flag for each row of ``docs``.

    A score equal to the threshold is rejected. Empty and null texts score the same as a text with no
    discriminative words, and uncalibrated languages use a threshold of 0.5. Texts may be of any length, and
    only ``doc_id``, ``text`` and ``lang`` are read.
    """
    df, threshold = _with_threshold(docs.select("doc_id", "text", "lang"), model)
    scored_df = df.select(
        "doc_id",
        _score_column(docs, model.network).alias("score"),
        threshold.alias("threshold"),
    )
    return scored_df.withColumn("rejected", col("score") >= col("threshold"))


def drop_toxic(docs: DataFrame, model: ToxicityFilter) -> DataFrame:
    """Return the rows of ``docs`` that score below their threshold, preserving all columns."""
    df, threshold = _with_threshold(
        docs.select("text", "lang", struct("*").alias("row")), model
    )
    return df.filter(_score_column(docs, model.network) < threshold).select("row.*")


def _with_threshold(df: DataFrame, model: ToxicityFilter) -> tuple[DataFrame, Column]:
    joined_df = df.join(
        model.thresholds, col("lang").eqNullSafe(col("language")), "left"
    )
    return joined_df, coalesce("threshold", lit(DEFAULT_THRESHOLD))


def _score_column(docs: DataFrame, network: TextCnn) -> Column:
    prepare_session(docs.sparkSession)
    network_bc = docs.sparkSession.sparkContext.broadcast(network)

    @arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        chunk_scores = [
            network_bc.value.chances(*word_buckets(texts[chunk]))
            for chunk in chunks(texts, 1 << 20)
        ]
        return pa.array(np.concatenate([np.zeros(0), *chunk_scores]))

    return score(clean_text())


def _collect_training_sample(
    ws: Workspace, docs: DataFrame, marks: DataFrame, max_per_class: int, max_words: int
) -> tuple[list[np.ndarray], np.ndarray, np.ndarray]:
    """Collect the word buckets, labels and weights of a bounded sample, ordered deterministically by id."""

    def featurize(batch: pa.RecordBatch) -> dict:
        buckets, offsets = word_buckets(batch["text"])
        features = {
            "size": np.diff(offsets) // 2,
            "words": pack_binary(buckets, offsets),
        }
        return {"doc_id": batch["doc_id"], "toxic": batch["toxic"], **features}

    hash_order = [xxhash64("doc_id"), "doc_id"]
    clean_df, toxic_df = (
        marks.filter(col("toxic") == label).orderBy(hash_order).limit(max_per_class)
        for label in (0, 1)
    )
    texts_df = select_id_and_text(docs).join(
        broadcast(ws.keep(clean_df.union(toxic_df))), "doc_id"
    )
    texts_df = texts_df.groupBy("doc_id", "toxic").agg(F.min("text").alias("text"))
    candidates_df = map_chunks(
        texts_df, featurize, "doc_id long, toxic int, size long, words binary"
    )
    candidates_df = ws.keep(candidates_df.filter(col("size") <= max_words // 2))

    word_budget = [max_words // 2] * 2
    selected_ids = []
    for _, doc_id, label, size in sorted(
        candidates_df.select(*hash_order, "toxic", "size").collect()
    ):
        word_budget[label] -= size
        if word_budget[label] >= 0:
            selected_ids.append(doc_id)
    selected_df = docs.sparkSession.createDataFrame(
        pa.table({"doc_id": pa.array(selected_ids, pa.int64())})
    )
    sample_df = candidates_df.join(
        broadcast(selected_df), "doc_id", "left_semi"
    ).select("doc_id", "toxic", "words")
    sample = sorted(sample_df.toLocalIterator(prefetchPartitions=True))

    labels = np.array([row.toxic for row in sample], np.int64)
    totals = dict(marks.groupBy("toxic").count().collect())
    weights = (
        np.array([totals.get(0, 0), totals.get(1, 0)])[labels]
        / np.bincount(labels, minlength=2)[labels]
    )
    return [np.frombuffer(row.words, np.int32) for row in sample], labels, weights
