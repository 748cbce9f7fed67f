"""Schemas, readers and writers for the lender's Parquet tables."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from riskprint.sources import files
from riskprint.sources.publishing import publishing

FIXED_UPLOAD_SOURCES = ("uploads_ok", "uploads_em")
UPLOAD_SOURCES = (*FIXED_UPLOAD_SOURCES, "uploads_extra")

# Row number column that some exports leave in the upload tables.
EXPORT_ROW_NUMBER_COL = "rn"

UPLOAD_SCHEMA = {
    "apply_no": "bigint",
    "app_name": "string",
    "uploaded_at": "timestamp_ntz",
}

TABLE_SCHEMAS: dict[str, dict[str, str]] = {
    **dict.fromkeys(UPLOAD_SOURCES, UPLOAD_SCHEMA),
    "encoded_lists": {"apply_no": "bigint", "app_name_encoded": "array<int>"},
    "loan_labels": {
        "order_id": "bigint",
        "apply_time": "timestamp_ntz",
        "channel": "string",
        "dpd5_ever": "int",
        "label_time": "timestamp_ntz",
    },
    "saved_vocab": {"app": "string", "token": "bigint"},
    "model_weights": {"tensor": "string", "row_no": "bigint", "vals": "array<float>"},
    "backtest_scores": {
        "apply_no": "bigint",
        "model_name": "string",
        "apply_time": "timestamp_ntz",
        "channel": "string",
        "probs": "double",
        "labels": "bigint",
    },
    "score_log": {
        "score_id": "bigint",
        "apply_no": "bigint",
        "model_name": "string",
        "scored_at": "timestamp_ntz",
        "probs": "double",
    },
    "eval_logits": {
        "apply_no": "bigint",
        "run_name": "string",
        "epoch_no": "int",
        "logits": "array<float>",
        "labels": "bigint",
        "weight": "float",
    },
    "masked_states": {
        "apply_no": "bigint",
        "epoch_no": "int",
        "pos": "int",
        "labels": "bigint",
        "head_output": "array<float>",
    },
}

# Session config for the number of partitions each input is repartitioned into before parsing, masking or scoring.
INPUT_TASKS_KEY = "spark.riskprint.inputTasks"

TIME_TYPES = ("timestamp_ntz", "timestamp", "date")
KEY_TYPES = ("int", "bigint", "string")
LABEL_TYPES = ("tinyint", "smallint", "int", "bigint", "float", "double")

# Maps each column a job requires to its accepted data type or types.
RequiredColumns = Mapping[str, str | tuple[str, ...]]


class SchemaError(ValueError):
    """Raised when a table is missing a required column or a column has the wrong type."""


def table_path(data_dir: str, name: str) -> str:
    return files.join(data_dir, f"{name}.parquet")


def upload_paths(data_dir: str, sources: Sequence[str] = UPLOAD_SOURCES) -> list[str]:
    return [table_path(data_dir, source) for source in sources]


def schema_of(columns: Mapping[str, str]) -> str:
    return ", ".join(f"`{name}` {dtype}" for name, dtype in columns.items())


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Lazily read one of the lender's tables with its declared schema."""
    return spark.read.schema(schema_of(TABLE_SCHEMAS[name])).parquet(
        table_path(data_dir, name)
    )


def read_statements_and_lists(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    """Read the loan labels and encoded app lists, the two sides of the label join."""
    return read_table(spark, data_dir, "loan_labels"), read_table(
        spark, data_dir, "encoded_lists"
    )


def scan_uploads(
    spark: SparkSession, data_dir: str, sources: Sequence[str] = UPLOAD_SOURCES
) -> DataFrame:
    """Read the upload sources in a single scan."""
    return spark.read.schema(schema_of(UPLOAD_SCHEMA)).parquet(
        *upload_paths(data_dir, sources)
    )


def read_uploads(
    spark: SparkSession, data_dir: str, sources: Sequence[str] = UPLOAD_SOURCES
) -> DataFrame:
    """Read the upload sources in a single scan and, if configured, repartition them for parsing."""
    return repartition_input(scan_uploads(spark, data_dir, sources))


def read_validated(
    spark: SparkSession, path: str, required_columns: RequiredColumns
) -> DataFrame:
    """Read a table with all its columns, validating its schema against ``required_columns``."""
    if not files.exists(spark, path):
        raise FileNotFoundError(f"there is no table at {path}")
    df = spark.read.parquet(path)
    actual_types = dict(df.dtypes)
    for name, expected_type in required_columns.items():
        if name not in actual_types:
            raise SchemaError(f"{path} has no column {name}")
        if actual_types[name] not in (
            (expected_type,) if isinstance(expected_type, str) else expected_type
        ):
            raise SchemaError(
                f"column {name} of {path} is {actual_types[name]}, not {expected_type}"
            )
    return df


def union_sources(
    spark: SparkSession, paths: Sequence[str], required_columns: RequiredColumns
) -> DataFrame:
    """Union upload tables by column name. Their schemas must match once the export row number is dropped."""
    source_dfs = [
        read_validated(spark, path, required_columns).drop(EXPORT_ROW_NUMBER_COL)
        for path in paths
    ]
    for path, df in zip(paths, source_dfs):
        if dict(df.dtypes) != dict(source_dfs[0].dtypes):
            raise SchemaError(
                f"{path} has the columns {df.dtypes}, but {paths[0]} has {source_dfs[0].dtypes}"
            )
    return reduce(DataFrame.unionByName, source_dfs)


def create_report_df(
    spark: SparkSession, records: Sequence[Mapping[str, Any]], schema: str
) -> DataFrame:
    """Create a DataFrame from precomputed records, ignoring keys that are not in the schema."""
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(StructType.fromDDL(schema)))
    )


def repartition_input(df: DataFrame) -> DataFrame:
    """Optionally repartition a batch or streaming input before expensive per-row processing.

    By default, partitions follow the file splits and nothing is shuffled. For inputs with a few large row
    groups, which Spark cannot split, set ``spark.riskprint.inputTasks`` to the desired partition count.
    """
    num_partitions = df.sparkSession.conf.get(INPUT_TASKS_KEY, None)
    return df.repartition(int(num_partitions)) if num_partitions else df


def check_existing_table(
    spark: SparkSession, path: str, partition_cols: Sequence[str] = ()
) -> bool:
    """Return whether a table written by Spark exists at ``path``.

    Any other content raises ``FileExistsError``, so a mistyped output path cannot replace an input directory.
    """
    entries = files.list_names(spark, path)
    for name in entries:
        if not name.startswith(
            ("part-", "_", ".", *(f"{column}=" for column in partition_cols))
        ):
            raise FileExistsError(
                f"{path} is not an earlier output of this job: it holds {name}"
            )
    return bool(entries)


def write_table(df: DataFrame, path: str, partition_by: str | None = None) -> DataFrame:
    """Write ``df`` as Parquet and read it back. An existing table is replaced only after the write completes."""
    spark = df.sparkSession
    partition_cols = [partition_by] if partition_by else []
    writer = df.write.mode("append").partitionBy(*partition_cols)
    if check_existing_table(spark, path, partition_cols):
        with publishing(spark, path) as (staging_path,):
            writer.parquet(staging_path)
    else:
        writer.parquet(path)
    return spark.read.schema(df.schema).parquet(path).select(*df.columns)
