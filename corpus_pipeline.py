"""Five-stage pipeline that converts raw documents into packed training sequences.

Each stage takes a SparkSession, the documents output by the previous stage, and the directory containing
the corpus tables. Every stage except packing preserves the input columns, including any extra ones.

Texts are processed without truncation. Null text is treated as empty but remains null in the output, and
all empty texts are duplicates of one another. Identical rows are also deduplicated to a single row. Rows
with a null id are evaluated on their text in every stage except near-duplicate removal, which always
keeps them. A null language is treated as a separate language, extra columns are not inspected, and empty
input produces empty output.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, length, struct, when

from riskprint.llm.character_models import fit_character_models
from riskprint.llm.curve_packing import pack_along_curve
from riskprint.llm.decontamination import drop_contaminated
from riskprint.llm.near_duplicates import drop_near_duplicates
from riskprint.llm.queries import END_OF_DOCUMENT, PACKING_TOKENIZER
from riskprint.llm.secret_samples import build_labelled_samples
from riskprint.llm.secret_scan import SecretScanner, redact_secrets
from riskprint.llm.tables import read_corpus_table
from riskprint.llm.tokenizing import read_tokenizer_file
from riskprint.llm.toxicity import drop_toxic, fit_toxicity_filter
from riskprint.llm.workspace import workspace
from riskprint.session import build_session
from riskprint.sources.tables import write_table


def remove_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents whose toxicity score is at or above the threshold for their language."""
    return drop_toxic(
        docs, fit_toxicity_filter(docs, read_corpus_table(spark, data_dir, "labels"))
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Deduplicate documents, keeping the one with the lowest id in each near-duplicate cluster."""
    return drop_near_duplicates(docs)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Drop documents that contain a benchmark item or a paraphrase of one."""
    return drop_contaminated(docs, read_corpus_table(spark, data_dir, "benchmark"))


def remove_secrets(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replace secrets with a placeholder, keeping all rows. Update ``n_chars``, if present, for redacted rows."""
    scanner = SecretScanner(fit_character_models(build_labelled_samples(docs)))
    redacted = redact_secrets(docs.select("text", struct("*").alias("row")), scanner)
    is_unchanged = col("text").eqNullSafe(col("row.text"))
    updated_row = col("row").withField("text", col("text"))
    if "n_chars" in docs.columns:
        updated_row = updated_row.withField(
            "n_chars", length("text").cast(docs.schema["n_chars"].dataType)
        )
    return redacted.select(
        when(is_unchanged, col("row")).otherwise(updated_row).alias("row")
    ).select("row.*")


def pack(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Pack documents into 2,048-token sequences, returning each segment with its token ids and their checksum."""
    segments = pack_along_curve(
        docs, read_tokenizer_file(spark, PACKING_TOKENIZER), END_OF_DOCUMENT
    )
    return segments.withColumn("ids_crc32", crc32("ids"))


STAGES = [
    ("toxicity", remove_toxic),
    ("near_duplicates", remove_near_duplicates),
    ("decontamination", remove_benchmark_leaks),
    ("secrets", remove_secrets),
    ("packing", pack),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, materializing intermediate results as Parquet between stages."""
    *cleaning_stages, (_, packing_stage) = STAGES
    with workspace(spark, "corpus") as scratch:
        docs, materialized_dfs = read_corpus_table(spark, data_dir, "documents"), []
        for _, stage in cleaning_stages:
            docs = scratch.keep(stage(spark, docs, data_dir))
            scratch.release(*materialized_dfs)
            materialized_dfs = [docs]
        # Packing materializes its own tokens, so the result remains valid after the workspace is cleaned up.
        return packing_stage(spark, docs, data_dir)


if __name__ == "__main__":
    parser = argparse.ArgumentParser(
        description="From raw documents to packed training sequences."
    )
    parser.add_argument(
        "data_dir", help="folder with the tables documents, labels and benchmark"
    )
    parser.add_argument("output", help="where the pieces of the sequences are saved")
    given = parser.parse_args()
    write_table(run(build_session(), given.data_dir), given.output)
