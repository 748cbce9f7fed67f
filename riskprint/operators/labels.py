"""Join loan outcomes to app lists, split the pairs by time and assign sample weights.

Every statement with a known outcome is joined to every list of the same application, so duplicate
keys on either side fan out. Null application numbers never match.
"""

from __future__ import annotations

import operator
from dataclasses import dataclass
from datetime import date
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    count_if,
    inline,
    isnull,
    least,
    lit,
    struct,
    try_divide,
    when,
    year,
)

from riskprint.functions.basic import is_before, month_of, total
from riskprint.functions.scores import has_known_outcome
from riskprint.functions.sequences import known_count
from riskprint.operators.joins import salted_join
from riskprint.tokens import TOKENS_COL

OUTCOME, WEIGHT = "dpd5_ever", "set_wgt_time"
TRAIN = "train"
VAL = "val"
OOT = "oot"
UNDATED = "undated"
OOT_CUTOFF = date(2026, 3, 1)


@dataclass(frozen=True)
class LabellingConfig:
    """Split cutoffs and sample weighting for the labelled datasets.

    Applications on or after ``oot_cutoff`` are out-of-time. If ``val_cutoff`` is set, those between
    the two cutoffs are held out for validation. A training row's weight is its known-app count
    divided by ``full_count``, capped at 1, since short lists carry little signal. With ``time_weight``,
    the weight is multiplied by ``yearly_decay`` for each calendar year before that of ``oot_cutoff``.
    If ``sample_weight`` is false, every training row has weight 1.
    """

    oot_cutoff: date = OOT_CUTOFF
    val_cutoff: date | None = None
    label_column: str = OUTCOME
    sample_weight: bool = True
    time_weight: bool = True
    full_count: int = 200
    yearly_decay: float = 0.5

    def __post_init__(self) -> None:
        if self.val_cutoff is not None and self.val_cutoff >= self.oot_cutoff:
            raise ValueError(
                f"cutoffs must be in rising order, but {self.val_cutoff} is not before {self.oot_cutoff}"
            )

    @property
    def splits(self) -> tuple[str, ...]:
        return (TRAIN, OOT) if self.val_cutoff is None else (TRAIN, VAL, OOT)

    def periods(self) -> dict[str, Column]:
        """Return the ``apply_time`` filter condition for each split."""
        is_train = is_before("apply_time", self.val_cutoff or self.oot_cutoff)
        is_in_time = is_before("apply_time", self.oot_cutoff)
        return {
            TRAIN: is_train,
            VAL: is_in_time & ~is_train,
            OOT: ~is_in_time,
            UNDATED: isnull("apply_time"),
        }

    def count_weight(self) -> Column:
        return least(known_count(TOKENS_COL) / self.full_count, lit(1.0))

    def year_weight(self) -> Column:
        return F.pow(lit(self.yearly_decay), self.oot_cutoff.year - year("apply_time"))

    def weight(self) -> Column:
        if not self.sample_weight:
            return lit(1.0)
        return (
            self.count_weight() * self.year_weight()
            if self.time_weight
            else self.count_weight()
        )


def build_labelled_lists(
    statements: DataFrame,
    lists: DataFrame,
    config: LabellingConfig = LabellingConfig(),
    splits: tuple[str, ...] | None = None,
) -> DataFrame:
    """Join labels to lists for ``splits`` (default: all dated splits), adding ``split`` and training-row weights."""
    split_conditions = config.periods()
    label = col(config.label_column)
    in_requested_splits = reduce(
        operator.or_, (split_conditions[split] for split in splits or config.splits)
    )
    split = coalesce(
        *(when(condition, name) for name, condition in split_conditions.items())
    ).alias("split")
    labels_df = statements.filter(
        has_known_outcome(label) & in_requested_splits
    ).select("order_id", "apply_time", split, label.cast("int"))
    joined_df = salted_join(
        labels_df,
        lists.select(col("apply_no").alias("order_id"), TOKENS_COL),
        "order_id",
    )
    return joined_df.withColumn(WEIGHT, when(col("split") == TRAIN, config.weight()))


def current_outcomes(statements: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Return each loan's latest statement, plus any ``extra_aggs`` computed over all its statements.

    Ties are broken by higher outcome, then by later application time. Nulls rank lowest.
    """
    latest = F.max(struct("label_time", OUTCOME, "apply_time")).alias("latest")
    loans_df = (
        statements.filter(col("order_id").isNotNull())
        .groupBy("order_id")
        .agg(latest, *extra_aggs)
    )
    return loans_df.select("*", "latest.*").drop("latest")


def compute_label_maturity(statements: DataFrame) -> DataFrame:
    """Count total, currently ``decided`` and ever ``revised`` loans per application ``month``, with the default rate.

    A loan is revised if any two of its statements have different outcomes, treating null as a distinct value.
    """
    is_partially_null = count(OUTCOME).between(1, count("*") - 1)
    loans_df = current_outcomes(
        statements,
        ((F.min(OUTCOME) != F.max(OUTCOME)) | is_partially_null).alias("revised"),
    )
    return (
        loans_df.filter(col("apply_time").isNotNull())
        .groupBy(month_of("apply_time").alias("month"))
        .agg(
            count("*").alias("loans"),
            count_if(has_known_outcome(OUTCOME)).alias("decided"),
            count_if("revised").alias("revised"),
            avg(when(has_known_outcome(OUTCOME), col(OUTCOME))).alias("default_rate"),
        )
    )


def _count_by_application(
    statements: DataFrame, lists: DataFrame, conditions: dict[str, Column]
) -> DataFrame:
    """Count ``list_rows`` and statements matching each condition per application, to size the join without running it."""
    statement_flags_df = statements.select(
        "order_id", *(condition.alias(name) for name, condition in conditions.items())
    )
    list_flags_df = lists.select(
        col("apply_no").alias("order_id"), lit(True).alias("list_rows")
    )
    combined_df = statement_flags_df.unionByName(
        list_flags_df, allowMissingColumns=True
    )
    return combined_df.groupBy("order_id").agg(
        *(count_if(name).alias(name) for name in (*conditions, "list_rows"))
    )


def compute_split_sizes(
    statements: DataFrame, lists: DataFrame, config: LabellingConfig = LabellingConfig()
) -> DataFrame:
    """Return the pair count ``n``, ``applications``, ``positives`` and ``positive_pct`` per split, including undated."""
    splits = (*config.splits, UNDATED)
    label = col(config.label_column)
    count_conditions = {}
    split_conditions = config.periods()
    for split in splits:
        count_conditions[f"{split}_rows"] = split_conditions[split]
        count_conditions[f"{split}_defaults"] = split_conditions[split] & (label == 1)

    def aggregate_split(split: str) -> Column:
        pair_count = col(f"{split}_rows") * col("list_rows")
        return struct(
            lit(split).alias("split"),
            total(pair_count).alias("n"),
            count_if(pair_count > 0).alias("applications"),
            total(col(f"{split}_defaults") * col("list_rows")).alias("positives"),
        )

    counts_df = _count_by_application(
        statements.filter(col("order_id").isNotNull() & has_known_outcome(label)),
        lists,
        count_conditions,
    )
    sizes_df = counts_df.agg(
        array(*map(aggregate_split, splits)).alias("splits")
    ).select(inline("splits"))
    return sizes_df.withColumn(
        "positive_pct", try_divide(100.0 * col("positives"), "n")
    )


def audit_label_join(
    statements: DataFrame, lists: DataFrame, label_column: str = OUTCOME
) -> DataFrame:
    """Count the applications, rows and pairs that the label join keeps, drops or fans out, by ``outcome``."""
    counts_df = _count_by_application(
        statements,
        lists,
        {"label_rows": lit(True), "decided": has_known_outcome(label_column)},
    )
    is_null_key = col("order_id").isNull()
    pair_count = when(~is_null_key, col("decided") * col("list_rows"))
    outcome = (
        when(is_null_key, "null_key")
        .when(col("label_rows") == 0, "no_label")
        .when(col("list_rows") == 0, "no_list")
        .when(pair_count == 0, "undecided")
        .when(pair_count == 1, "single")
        .otherwise("multiplied")
    )
    return counts_df.groupBy(outcome.alias("outcome")).agg(
        count("order_id").alias("applications"),
        F.sum("label_rows").alias("label_rows"),
        F.sum("list_rows").alias("list_rows"),
        total(pair_count).alias("pairs"),
    )
