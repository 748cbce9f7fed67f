"""App frequency and vocabulary coverage queries. App names are matched exactly, and duplicates are counted."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from riskprint.operators import app_counts as counting
from riskprint.operators import sketches
from riskprint.operators.encoding import APP_NAME_COLUMN, parse_uploads_unordered
from riskprint.plans.preprocessing import VOCABULARY_FILE, migrate_lists
from riskprint.session import materialize, new_scratch_path
from riskprint.sources import files
from riskprint.sources.tables import read_uploads, create_report_df, table_path
from riskprint.sources.vocabularies import (
    load_vocabulary,
    save_vocabulary,
    load_saved_vocabulary,
)
from riskprint.tokens import TOKENS_COL
from riskprint.vocabulary import Vocabulary


def _read_app_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    return parse_uploads_unordered(read_uploads(spark, data_dir))


def app_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count occurrences, uploads and distinct loan applications per app."""
    return counting.compute_app_reach(_read_app_lists(spark, data_dir))


def build_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the frequency-ranked vocabulary, round-trip it through YAML and return it with occurrence counts."""
    occurrences = counting.most_frequent_apps(
        counting.count_app_occurrences(_read_app_lists(spark, data_dir))
    )
    path = files.join(new_scratch_path(spark, "vocabulary"), VOCABULARY_FILE)
    save_vocabulary(spark, Vocabulary(tuple(occurrences)), path)
    app_to_token = load_vocabulary(spark, path).as_mapping()
    entries = [
        {"token": token, "app": app, "occurrences": occurrences.get(app)}
        for app, token in app_to_token.items()
    ]
    return create_report_df(spark, entries, "token int, app string, occurrences bigint")


def vocabulary_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Diff a newly built vocabulary against the saved one, marking each app as added, dropped, moved or unchanged."""
    counts_df = materialize(
        counting.count_app_occurrences(_read_app_lists(spark, data_dir))
    )
    return counting.compare_vocabularies(
        load_saved_vocabulary(spark, data_dir),
        counting.fit_vocabulary(counts_df),
        counts_df,
    )


def vocabulary_coverage_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute vocabulary size and occurrence coverage over a grid of minimum counts and size limits."""
    counts_df = counting.count_app_occurrences(_read_app_lists(spark, data_dir))
    return counting.sweep_vocabulary_coverage(
        counts_df, min_counts=(1, 20, 200, 1_000), max_sizes=(1_000, 10_000, 50_000)
    )


def unknown_share_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the saved vocabulary's out-of-vocabulary rate and top five unknown apps for each upload month."""
    return counting.unknown_apps_by_month(
        _read_app_lists(spark, data_dir),
        load_saved_vocabulary(spark, data_dir),
        "uploaded_at",
    )


def reencode_for_new_vocab(spark: SparkSession, data_dir: str) -> DataFrame:
    """Re-encode stored lists with a vocabulary fitted on current uploads, counting known apps that become unknown."""
    new_vocab = counting.fit_vocabulary(
        counting.count_app_occurrences(_read_app_lists(spark, data_dir))
    )
    old_vocab = load_saved_vocabulary(spark, data_dir)
    output_dir = new_scratch_path(spark, "reencoded")
    migrated_df = migrate_lists(
        spark, table_path(data_dir, "encoded_lists"), old_vocab, new_vocab, output_dir
    )
    return migrated_df.select("apply_no", TOKENS_COL, "lost")


def approx_frequent_apps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find apps that account for roughly 0.1% or more of all occurrences, without counting every rare name."""
    return sketches.frequent_apps(_read_app_lists(spark, data_dir), APP_NAME_COLUMN)


def approx_distinct_apps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate monthly and cumulative distinct app counts, for sizing the vocabulary."""
    return sketches.distinct_apps_by_month(
        _read_app_lists(spark, data_dir), APP_NAME_COLUMN, "uploaded_at"
    )
