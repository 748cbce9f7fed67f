"""Vocabulary persistence: app-to-token mappings stored as YAML files or Parquet tables."""

from __future__ import annotations

from types import ModuleType

from pyspark.sql import SparkSession

from riskprint.sources import files
from riskprint.sources.tables import TABLE_SCHEMAS, schema_of, table_path
from riskprint.vocabulary import MAX_VOCABULARY_SIZE, Vocabulary


def _import_yaml() -> ModuleType:
    try:
        import yaml
    except ImportError as error:
        raise ImportError("vocabulary files in YAML need the PyYAML package") from error
    return yaml


def save_vocabulary(spark: SparkSession, vocabulary: Vocabulary, path: str) -> None:
    """Write UTF-8 YAML in token order. Names are quoted so that ``null`` or ``007`` load back as strings."""
    yaml = _import_yaml()

    class QuotingDumper(getattr(yaml, "CSafeDumper", yaml.SafeDumper)):
        pass

    QuotingDumper.add_representer(
        str,
        lambda dumper, name: dumper.represent_scalar(
            "tag:yaml.org,2002:str", name, '"'
        ),
    )
    text = yaml.dump(
        vocabulary.as_mapping(),
        Dumper=QuotingDumper,
        allow_unicode=True,
        sort_keys=False,
    )
    files.write_bytes(spark, path, text.encode())


def load_vocabulary(spark: SparkSession, path: str) -> Vocabulary:
    """Load a vocabulary from a YAML file, or from a Parquet file or directory with ``app`` and ``token`` columns."""
    if not (path.endswith(".parquet") or files.is_directory(spark, path)):
        yaml = _import_yaml()
        loader = getattr(yaml, "CSafeLoader", yaml.SafeLoader)
        return Vocabulary.from_mapping(
            yaml.load(files.read_bytes(spark, path), Loader=loader)
        )
    df = spark.read.schema(schema_of(TABLE_SCHEMAS["saved_vocab"])).parquet(path)
    # Collecting one row past the limit is enough to detect an oversized table.
    entries = df.limit(MAX_VOCABULARY_SIZE + 1).toArrow()
    if entries.num_rows > MAX_VOCABULARY_SIZE:
        raise ValueError(f"{path} holds more than {MAX_VOCABULARY_SIZE:,} tokens")
    return Vocabulary.from_mapping(
        dict(zip(entries["app"].to_pylist(), entries["token"].to_pylist()))
    )


def load_saved_vocabulary(spark: SparkSession, data_dir: str) -> Vocabulary:
    """Load the vocabulary of the lender's saved model."""
    return load_vocabulary(spark, table_path(data_dir, "saved_vocab"))
