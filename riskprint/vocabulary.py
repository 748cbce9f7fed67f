"""The mapping between app names and token IDs."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from riskprint.tokens import FIRST_APP_TOKEN, SPECIAL_TOKEN_NAMES

# Every task holds a copy of the vocabulary, so its size is capped when it is built or loaded.
MAX_VOCABULARY_SIZE = 2_000_000


@dataclass(frozen=True)
class Vocabulary:
    """Known app names ordered by token ID. Their IDs start after the special tokens."""

    apps: tuple[str, ...]

    def __post_init__(self) -> None:
        if len(self) > MAX_VOCABULARY_SIZE:
            raise ValueError(
                f"a vocabulary may hold at most {MAX_VOCABULARY_SIZE:,} tokens"
            )

    def __len__(self) -> int:
        return FIRST_APP_TOKEN + len(self.apps)

    @classmethod
    def from_mapping(cls, tokens: Mapping[str, int]) -> Vocabulary:
        """Build a vocabulary, validating that ``tokens`` starts with the special tokens and has contiguous IDs."""
        names = tuple(sorted(tokens, key=tokens.__getitem__))
        if not all(isinstance(name, str) for name in names):
            raise ValueError("a vocabulary's names must all be text")
        if [tokens[name] for name in names] != list(range(len(names))):
            raise ValueError(
                "a vocabulary's tokens must run from 0 without gaps or repeats"
            )
        if names[:FIRST_APP_TOKEN] != SPECIAL_TOKEN_NAMES:
            raise ValueError(
                f"a vocabulary must start with {', '.join(SPECIAL_TOKEN_NAMES)}"
            )
        return cls(names[FIRST_APP_TOKEN:])

    def as_mapping(self) -> dict[str, int]:
        """Return the mapping from name to token ID, ordered by ID."""
        return {
            name: token_id
            for token_id, name in enumerate(SPECIAL_TOKEN_NAMES + self.apps)
        }

    def all_tokens(self, spark: SparkSession) -> DataFrame:
        """Return a DataFrame with columns ``app`` and ``token``. The size limit makes it safe to broadcast."""
        names = pa.array(SPECIAL_TOKEN_NAMES + self.apps)
        token_ids = pa.array(range(len(self)), pa.int32())
        return spark.createDataFrame(pa.table({"app": names, "token": token_ids}))

    def known_apps(self, spark: SparkSession) -> DataFrame:
        """Return ``all_tokens`` without the special tokens."""
        return self.all_tokens(spark).filter(col("token") >= FIRST_APP_TOKEN)
