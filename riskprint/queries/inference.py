"""Inference with the saved model: embeddings, scores and masked-token predictions.

Each list is truncated to its 198 most recent tokens.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from riskprint.model.weights import BACKBONE, EMBEDDINGS, MASKED_HEAD, Model
from riskprint.operators import drift, masked_tokens
from riskprint.operators.explanations import explain_flagged_lists
from riskprint.operators.inference import Scorer
from riskprint.operators.labels import OOT, TRAIN, build_labelled_lists
from riskprint.plans import scoring
from riskprint.plans.pretraining import validate_model
from riskprint.plans.replay import replay_calls
from riskprint.session import new_scratch_path
from riskprint.sources.models import load_saved_model
from riskprint.sources.tables import (
    read_statements_and_lists,
    read_table,
    read_uploads,
    create_report_df,
    scan_uploads,
    repartition_input,
    write_table,
)
from riskprint.sources.vocabularies import load_saved_vocabulary
from riskprint.tokens import FIRST_APP_TOKEN, TOKENS_COL


def _load_classifier(spark: SparkSession, data_dir: str) -> Model:
    return load_saved_model(spark, data_dir, *scoring.CLASSIFIER_PARTS)


def extract_list_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Embed each list with the saved encoder, for clustering and similarity search."""
    return scoring.embed_lists(
        read_table(spark, data_dir, "encoded_lists"),
        load_saved_model(spark, data_dir, *BACKBONE),
    )


def score_encoded_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the saved classifier's probability of default for each encoded list."""
    lists_df = read_table(spark, data_dir, "encoded_lists")
    return scoring.score_lists(
        lists_df, _load_classifier(spark, data_dir), new_scratch_path(spark, "scores")
    )


def score_raw_uploads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return each upload's probability of default, scored directly from its raw JSON."""
    uploads_df = read_uploads(spark, data_dir)
    scored_df = scoring.score_uploads(
        uploads_df,
        load_saved_vocabulary(spark, data_dir),
        _load_classifier(spark, data_dir),
    )
    return write_table(
        scored_df.select("apply_no", "apps", "unknown", "probs"),
        new_scratch_path(spark, "scores"),
    )


def replay_live_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rescore each live call with the saved model and its point-in-time upload, and report decision changes."""
    calls_df = read_table(spark, data_dir, "score_log")
    uploads_df = scan_uploads(spark, data_dir)
    return replay_calls(
        calls_df,
        uploads_df,
        load_saved_vocabulary(spark, data_dir),
        _load_classifier(spark, data_dir),
    )


def explain_flagged_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank apps by leave-one-out score for each list that the saved classifier flags as a default."""
    lists_df = repartition_input(read_table(spark, data_dir, "encoded_lists"))
    return explain_flagged_lists(
        lists_df,
        Scorer(spark, _load_classifier(spark, data_dir)),
        load_saved_vocabulary(spark, data_dir),
    )


def evaluate_out_of_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the saved classifier's scores on the out-of-time set and return their AUC and KS."""
    labelled_df = build_labelled_lists(
        *read_statements_and_lists(spark, data_dir), splits=(OOT,)
    )
    metrics = scoring.evaluate(
        labelled_df,
        _load_classifier(spark, data_dir),
        new_scratch_path(spark, "scores"),
    )
    return create_report_df(
        spark, [metrics], "n bigint, positives bigint, auc double, ks double"
    )


def saved_model_score_psi(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the PSI of the saved classifier's scores between the training and out-of-time sets."""
    lists_df = build_labelled_lists(*read_statements_and_lists(spark, data_dir)).select(
        "split", TOKENS_COL
    )
    scores_df = scoring.score_lists(
        lists_df, _load_classifier(spark, data_dir), new_scratch_path(spark, "scores")
    )
    column_mapping = {
        "n_expected": "n_train",
        "n_actual": "n_oot",
        "mean_expected": "train_mean",
        "mean_actual": "oot_mean",
    }
    return (
        drift.stability(scores_df, [], "probs", col("split") == TRAIN)
        .select(*column_mapping, "psi")
        .withColumnsRenamed(column_mapping)
    )


def predict_masked_app(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mask each list's most recent app and return the top five predictions and the probability of the true app."""
    scorer = Scorer(spark, load_saved_model(spark, data_dir, *BACKBONE, MASKED_HEAD))
    lists_df = repartition_input(read_table(spark, data_dir, "encoded_lists"))
    return masked_tokens.guess_newest_app(lists_df, scorer, candidates=5)


def validate_masked_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the fixed validation masks and return each list with the saved model's mean masked-token loss."""
    model = load_saved_model(spark, data_dir, *BACKBONE, MASKED_HEAD)
    examples_df, _ = validate_model(
        read_table(spark, data_dir, "encoded_lists"),
        model,
        new_scratch_path(spark, "validation"),
    )
    return examples_df


def masked_token_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each checkpoint's masked-token cross-entropy over the full vocabulary from its stored head outputs."""
    scorer = Scorer(spark, load_saved_model(spark, data_dir, EMBEDDINGS, MASKED_HEAD))
    return masked_tokens.stored_losses(
        read_table(spark, data_dir, "masked_states"), scorer, ["epoch_no"]
    )


def masked_token_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each checkpoint's top-1 and top-10 masked-token hits by app frequency band."""
    scorer = Scorer(spark, load_saved_model(spark, data_dir, EMBEDDINGS, MASKED_HEAD))
    frequency_bands = {
        0: "special",
        FIRST_APP_TOKEN: "head",
        100: "middle",
        1_000: "tail",
    }
    return masked_tokens.stored_accuracy(
        read_table(spark, data_dir, "masked_states"),
        scorer,
        ["epoch_no"],
        frequency_bands,
    )
