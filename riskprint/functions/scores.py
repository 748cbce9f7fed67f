"""Column expressions for probabilities, losses, binning and the population stability index (PSI)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_repeat,
    array_size,
    exp,
    expr,
    get,
    greatest,
    lit,
    log,
    log1p,
    size,
    when,
    zip_with,
)

from riskprint.functions.basic import ColumnOrName, array_sum, as_column, is_finite

DECISION_THRESHOLD = 0.5

# Lower bound on bin proportions, which keeps the PSI term of an empty bin finite.
MIN_BIN_PROPORTION = 1e-6


def has_known_outcome(label: ColumnOrName) -> Column:
    """Check whether the label is a known outcome: 1 for a default, 0 for a good loan."""
    return as_column(label).isin(0, 1)


def _split_logits(logits: ColumnOrName) -> tuple[Column, Column]:
    return get(logits, 0).cast("double"), get(logits, 1).cast("double")


def is_valid_logit_pair(logits: ColumnOrName) -> Column:
    good_logit, default_logit = _split_logits(logits)
    return (array_size(logits) == 2) & is_finite(good_logit) & is_finite(default_logit)


def default_probability(logits: ColumnOrName) -> Column:
    """Return the numerically stable softmax probability of class 1, or null unless given two finite logits."""
    good_logit, default_logit = _split_logits(logits)
    less_likely_odds = exp(-F.abs(default_logit - good_logit))
    probability = when(default_logit >= good_logit, 1.0).otherwise(less_likely_odds) / (
        1 + less_likely_odds
    )
    return when(is_valid_logit_pair(logits), probability)


def predict_label(
    probability: ColumnOrName, threshold: float = DECISION_THRESHOLD
) -> Column:
    """Return 1 if the probability of default is strictly above the threshold, else 0."""
    return (as_column(probability) > threshold).cast("int")


def sigmoid(log_odds: Column) -> Column:
    return 1 / (1 + exp(-log_odds))


def log_loss(log_odds: Column, label: ColumnOrName) -> Column:
    """Compute the negative log-likelihood of the label directly from the log-odds."""
    wrong_class_log_odds = when(as_column(label) == 1, -log_odds).otherwise(log_odds)
    return greatest(wrong_class_log_odds, lit(0.0)) + log1p(exp(-F.abs(log_odds)))


def cross_entropy(logits: ColumnOrName, label: ColumnOrName) -> Column:
    good_logit, default_logit = _split_logits(logits)
    return log_loss(default_logit - good_logit, label)


def bin_index(value_col: str, edges_col: str, num_bins: int) -> Column:
    """Return the bin index: the number of the row's inner edges at or below its value, or null if it has no edges."""
    return expr(
        " + ".join(
            [
                "0",
                *(
                    f"int(get(`{edges_col}`, {i}) <= `{value_col}`)"
                    for i in range(num_bins - 1)
                ),
            ]
        )
    )


def histogram_counts(
    bin_col: str, num_bins: int, weight_col: str | None = None
) -> Column:
    """Aggregate function: return an array of row counts per bin, optionally weighted by ``weight_col``."""
    weight = f"`{weight_col}`" if weight_col else "1"
    return array(
        *(
            expr(f"coalesce(sum(if(`{bin_col}` = {i}, {weight}, 0)), 0)")
            for i in range(num_bins)
        )
    )


def stability_term(expected_proportion: Column, actual_proportion: Column) -> Column:
    """Compute one bin's contribution to the PSI. A null proportion is treated as an empty bin."""
    expected, actual = (
        greatest(p, lit(MIN_BIN_PROPORTION))
        for p in (expected_proportion, actual_proportion)
    )
    return (actual - expected) * log(actual / expected)


def population_stability_index(
    expected_counts: ColumnOrName, actual_counts: ColumnOrName
) -> Column:
    """Compute the PSI of two arrays of bin counts, or null if either sample is empty."""

    def to_proportions(counts: ColumnOrName) -> Column:
        total = array_sum(counts)
        return when(
            total > 0,
            zip_with(
                counts, array_repeat(total, size(counts)), lambda count, n: count / n
            ),
        )

    return array_sum(
        zip_with(
            to_proportions(expected_counts),
            to_proportions(actual_counts),
            stability_term,
        )
    )
