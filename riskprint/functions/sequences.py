"""Build model inputs from token lists: truncation, special tokens, padding and masking. Null lists count as empty."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_remove,
    array_repeat,
    array_size,
    coalesce,
    concat,
    lit,
    size,
    sort_array,
    transform,
    when,
)

from riskprint.functions.basic import ColumnOrName, deterministic_uniform
from riskprint.tokens import (
    CLS,
    FIRST_APP_TOKEN,
    MAX_LEN,
    MODEL_VOCAB_SIZE,
    PAD,
    SEP,
    UNK,
    SpecialTokens,
)

# Fractions of targets replaced with the mask token and with a random app token; the rest are left unchanged.
MASKED_SHARE, RANDOM_SHARE = 0.8, 0.1


@dataclass(frozen=True)
class MaskingConfig:
    """Masked language modelling settings. Random replacement tokens are sampled from ``[first_app, vocab_size)``."""

    probability: float = 0.15
    vocab_size: int = MODEL_VOCAB_SIZE
    max_len: int = MAX_LEN
    seed: int = 42
    special: SpecialTokens = SpecialTokens()
    first_app: int = FIRST_APP_TOKEN

    def __post_init__(self) -> None:
        if not 0 < self.probability <= 1:
            raise ValueError("the masking probability must be above 0 and at most 1")
        if self.vocab_size <= self.first_app:
            raise ValueError(
                "masking needs at least one app token to draw stand-ins from"
            )
        if any(self.first_app <= token < self.vocab_size for token in self.special):
            raise ValueError("a special token lies among the app tokens")

    def is_target(self, row_key: ColumnOrName, position: Column) -> Column:
        """Check whether this position of the given row is selected as a prediction target."""
        return deterministic_uniform(row_key, position) < self.probability

    def shown(self, row_key: ColumnOrName, position: Column, token: Column) -> Column:
        """Return the input token for a target position: the mask token, a random app token or the original."""
        strategy_draw, token_draw = (
            deterministic_uniform(row_key, position, lit(salt)) for salt in (1, 2)
        )
        random_token = (token_draw * (self.vocab_size - self.first_app)).cast(
            "int"
        ) + self.first_app
        return (
            when(strategy_draw < MASKED_SHARE, self.special.mask)
            .when(strategy_draw < MASKED_SHARE + RANDOM_SHARE, random_token)
            .otherwise(token)
        )


def list_length(tokens: ColumnOrName) -> Column:
    return coalesce(array_size(tokens), lit(0))


def known_tokens(tokens: ColumnOrName) -> Column:
    """Keep only in-vocabulary app tokens."""
    return F.filter(tokens, lambda token: token >= FIRST_APP_TOKEN)


def known_count(tokens: ColumnOrName) -> Column:
    return list_length(known_tokens(tokens))


def token_count(tokens: ColumnOrName, token: int) -> Column:
    return list_length(tokens) - list_length(array_remove(tokens, token))


def unknown_count(tokens: ColumnOrName) -> Column:
    return token_count(tokens, UNK)


def truncate_tokens(tokens: ColumnOrName, max_len: int = MAX_LEN) -> Column:
    """Keep the first (most recent) ``max_len - 2`` tokens, leaving room for the start and end tokens."""
    if max_len < 2:
        raise ValueError("a model input needs room for its opening and closing token")
    return F.slice(coalesce(tokens, array().cast("array<int>")), 1, max_len - 2)


def distinct_app_tokens(tokens: ColumnOrName, max_len: int = MAX_LEN) -> Column:
    """Return the distinct known tokens after truncation, sorted ascending so that equal sets get equal scores."""
    return sort_array(array_distinct(known_tokens(truncate_tokens(tokens, max_len))))


def framed(
    tokens: ColumnOrName, start_token: int = CLS, end_token: int = SEP
) -> Column:
    return concat(array(lit(start_token)), tokens, array(lit(end_token))).cast(
        "array<bigint>"
    )


def pad_sequence(
    values: ColumnOrName, max_len: int = MAX_LEN, filler: int = PAD
) -> Column:
    return concat(
        values, array_repeat(lit(filler).cast("bigint"), max_len - size(values))
    )


def length_mask(length: Column, max_len: int = MAX_LEN) -> Column:
    """Build an attention mask covering the first ``length`` positions, regardless of their token ids."""
    return pad_sequence(array_repeat(lit(1).cast("bigint"), length), max_len, 0)


def padding_mask(input_ids: ColumnOrName, pad_token: int = PAD) -> Column:
    """Build an attention mask from the token ids. Padding tokens within the sequence are masked out too."""
    return transform(input_ids, lambda token: (token != pad_token).cast("bigint"))
