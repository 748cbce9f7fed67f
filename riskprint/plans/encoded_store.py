"""A table of the latest encoded app list per application, maintained by upserting batches of uploads."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct

from riskprint.operators.encoding import APP_NAME_COLUMN, encode_uploads
from riskprint.operators.joins import distinct_join_keys
from riskprint.session import materialize
from riskprint.sources.keyed_table import KeyedTable
from riskprint.sources.tables import UPLOAD_SCHEMA, schema_of
from riskprint.tokens import TOKENS_COL
from riskprint.vocabulary import Vocabulary

log = logging.getLogger(__name__)


def open_store(spark: SparkSession, path: str) -> KeyedTable:
    """Open the store at ``path``. Rows retain their raw text to break timestamp ties with future uploads."""
    return KeyedTable(
        spark,
        path,
        schema_of({**UPLOAD_SCHEMA, TOKENS_COL: "array<int>"}),
        ["apply_no"],
    )


def merge_uploads(
    store: KeyedTable, uploads_df: DataFrame, vocabulary: Vocabulary
) -> int:
    """Upsert the latest upload per application and return the number of uploads skipped for a null ``apply_no``.

    Uploads are ranked by timestamp, then by raw text, with nulls lowest, so the merge is idempotent
    and independent of batch order. Only uploads that insert or update a row are parsed and written.
    """
    grouped = uploads_df.filter(col("apply_no").isNotNull()).groupBy("apply_no")
    latest_df = grouped.agg(
        F.max(struct("uploaded_at", APP_NAME_COLUMN)).alias("newest")
    ).select("apply_no", "newest.*")
    upserts_df = (
        latest_df
        if store.is_new()
        else _filter_newer_uploads(materialize(latest_df), store)
    )
    store.upsert(encode_uploads(upserts_df, vocabulary))
    null_key_count = uploads_df.filter(col("apply_no").isNull()).count()
    log.info(
        "merged a batch into %s, leaving out %s uploads without a number",
        store.path,
        null_key_count,
    )
    return null_key_count


def _filter_newer_uploads(incoming_df: DataFrame, store: KeyedTable) -> DataFrame:
    """Return the uploads that are new to the store or supersede the stored row.

    Only the incoming keys are looked up, and the stored text is read only when timestamps tie.
    """

    def read_stored_column(column: str, keys_df: DataFrame) -> DataFrame:
        # Wrap the value in a struct so that a null sorts lowest and is distinguishable from a missing row.
        return store.read(distinct_join_keys(keys_df, "apply_no")).select(
            "apply_no", struct(column).alias("stored")
        )

    joined_df = materialize(
        incoming_df.join(
            read_stored_column("uploaded_at", incoming_df), "apply_no", "left"
        )
    )
    newer_df = joined_df.filter(
        col("stored").isNull() | (struct("uploaded_at") > col("stored"))
    ).drop("stored")
    tied_df = joined_df.filter(struct("uploaded_at") == col("stored")).drop("stored")
    if tied_df.isEmpty():
        return newer_df
    greater_text_df = tied_df.join(
        read_stored_column(APP_NAME_COLUMN, tied_df), "apply_no"
    ).filter(struct(APP_NAME_COLUMN) > col("stored"))
    return newer_df.unionByName(greater_text_df.drop("stored"))
