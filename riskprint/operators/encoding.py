"""Parse uploads into app names and encode the names as tokens. No step aggregates or shuffles rows."""

from __future__ import annotations

from collections.abc import Callable

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, coalesce, get, lit, transform

from riskprint.functions.app_lists import AppListSchema, app_names
from riskprint.functions.basic import array_literal
from riskprint.functions.sequences import known_count
from riskprint.tokens import FIRST_APP_TOKEN, TOKENS_COL, UNK
from riskprint.vocabulary import Vocabulary

# Holds an upload's raw JSON before parsing and its app names afterwards.
APP_NAME_COLUMN = "app_name"


def parse_uploads(
    uploads: DataFrame,
    schema: AppListSchema = AppListSchema(),
    json_col: str = APP_NAME_COLUMN,
    output: str | None = None,
) -> DataFrame:
    """Parse each upload's ordered app names into ``output``, overwriting ``json_col`` by default."""
    return uploads.withColumn(output or json_col, app_names(json_col, schema))


def parse_uploads_unordered(
    uploads: DataFrame, schema: AppListSchema = AppListSchema()
) -> DataFrame:
    """Replace each upload's JSON with its app names, avoiding the cost of sorting them."""
    return uploads.withColumn(
        APP_NAME_COLUMN, app_names(APP_NAME_COLUMN, schema, ordered=False)
    )


def encode_lists(
    lists: DataFrame,
    vocabulary: Vocabulary,
    names_col: str = APP_NAME_COLUMN,
    output: str = TOKENS_COL,
) -> DataFrame:
    """Add each list's tokens. Null and out-of-vocabulary names, and apps named after a special token, map to ``UNK``.

    Spark's built-in map lookup does a linear scan for every name, and a join would need a shuffle to
    reassemble the lists. One Arrow hash lookup per batch avoids both and also works on streaming DataFrames.
    """
    encode_udf = arrow_udf(
        make_name_encoder(lists.sparkSession, vocabulary), "array<int>"
    )
    return lists.withColumn(output, encode_udf(names_col))


def make_name_encoder(
    spark: SparkSession, vocabulary: Vocabulary
) -> Callable[[pa.Array], pa.Array]:
    """Return an executor-side function that encodes a batch of name lists as tokens; the vocabulary is broadcast once."""
    broadcast_apps = spark.sparkContext.broadcast(
        pa.array(vocabulary.apps, pa.string())
    )

    def encode(batch: pa.Array) -> pa.Array:
        indices = pc.index_in(
            batch.values, value_set=broadcast_apps.value.cast(batch.values.type)
        )
        tokens = pc.add(indices, pa.scalar(FIRST_APP_TOKEN, pa.int32())).fill_null(UNK)
        return pa.ListArray.from_arrays(batch.offsets, tokens, mask=batch.is_null())

    return encode


def encode_uploads(
    uploads: DataFrame, vocabulary: Vocabulary, schema: AppListSchema = AppListSchema()
) -> DataFrame:
    """Add each upload's tokens, leaving its raw JSON unchanged."""
    return encode_lists(
        parse_uploads(uploads, schema, output="_names"), vocabulary, "_names"
    ).drop("_names")


def reencode_lists(
    lists: DataFrame, old_vocabulary: Vocabulary, new_vocabulary: Vocabulary
) -> DataFrame:
    """Remap token lists to a new vocabulary; ``lost`` counts the known apps in each list that become unknown."""
    new_tokens = new_vocabulary.as_mapping()
    token_lookup = array_literal(
        [UNK] * FIRST_APP_TOKEN
        + [new_tokens.get(app, UNK) for app in old_vocabulary.apps],
        "int",
    )
    remapped = lists.withColumn(
        "_new",
        transform(
            TOKENS_COL, lambda token: coalesce(get(token_lookup, token), lit(UNK))
        ),
    )
    return (
        remapped.withColumn("lost", known_count(TOKENS_COL) - known_count("_new"))
        .drop(TOKENS_COL)
        .withColumnRenamed("_new", TOKENS_COL)
    )
