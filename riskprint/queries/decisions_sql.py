"""DuckDB reference SQL for the model, checkpoint and cut-off selection queries."""

from riskprint.queries.quality_sql import (
    PROBABILITIES_CTE,
    VALID_SCORES_CTE,
    SELECT_BEST_EPOCH_SQL,
)

CHALLENGERS_CTE = f"""{VALID_SCORES_CTE}, in_service AS (
    SELECT model_name FROM score_log GROUP BY ALL ORDER BY count(DISTINCT score_id) DESC, model_name LIMIT 1
), scores AS (
    SELECT apply_no, model_name, max(probs) AS score, max(max(labels)) OVER (PARTITION BY apply_no) AS outcome
    FROM judged GROUP BY apply_no, model_name
), paired AS (
    SELECT a.model_name, b.model_name AS baseline, a.outcome, a.score AS own, b.score AS theirs
    FROM scores a JOIN scores b USING (apply_no)
    WHERE b.model_name IN (FROM in_service) AND a.model_name <> b.model_name
)"""


def build_auc_gain_query(group_cols: str) -> str:
    """Build the AUC gain query for each group of ``paired``, with placement values from midranks (Sun and Xu, 2014)."""

    def midrank_sql(score_col: str, partition_cols: str) -> str:
        window = f"(PARTITION BY {partition_cols} ORDER BY {score_col})"
        return f"(rank() OVER {window} + count(*) OVER {window}) / 2"

    def placement_sql(score_col: str) -> str:
        other_class_count = f"count(*) OVER (PARTITION BY {group_cols}) - count(*) OVER (PARTITION BY {group_cols}, outcome)"
        fraction_below = f"({midrank_sql(score_col, group_cols)} - {midrank_sql(score_col, f'{group_cols}, outcome')}) / nullif({other_class_count}, 0)"
        return f"if(outcome = 1, {fraction_below}, 1 - {fraction_below})"

    return f"""
SELECT * EXCLUDE (margin), gain - margin AS gain_low, gain + margin AS gain_high, abs(gain) > margin AS significant
FROM (
    SELECT {group_cols}, count(*) AS n, count(*) FILTER (outcome = 1) AS positives, avg(a) FILTER (outcome = 1) AS auc,
           avg(b) FILTER (outcome = 1) AS baseline_auc, avg(a - b) FILTER (outcome = 1) AS gain,
           sqrt(var_samp(a - b) FILTER (outcome = 1) / positives
               + var_samp(a - b) FILTER (outcome = 0) / (n - positives)) AS std_error,
           1.959963984540054 * std_error AS margin
    FROM (SELECT {group_cols}, outcome, {placement_sql("own")} AS a, {placement_sql("theirs")} AS b FROM paired) GROUP BY {group_cols}
)"""


CHALLENGER_AUC_GAIN_SQL = (
    f"WITH {CHALLENGERS_CTE} {build_auc_gain_query('model_name, baseline')}"
)

CHALLENGER_SWAP_SETS_SQL = f"""
WITH {CHALLENGERS_CTE}, ranked AS (
    SELECT *, count(*) OVER (PARTITION BY model_name) AS size,
           count(*) OVER (PARTITION BY model_name ORDER BY own) AS own_rank,
           count(*) OVER (PARTITION BY model_name ORDER BY theirs) AS their_rank
    FROM paired
), decided AS (
    SELECT *, own_rank * 100 <= approval_pct * size AS a, their_rank * 100 <= approval_pct * size AS b
    FROM (SELECT *, unnest(range(10, 100, 10))::INT AS approval_pct FROM ranked)
)
SELECT model_name, baseline, approval_pct, count(*) AS n,
       count(*) FILTER (a) AS approved, avg(outcome) FILTER (a) AS approved_default_rate,
       count(*) FILTER (b) AS baseline_approved, avg(outcome) FILTER (b) AS baseline_approved_default_rate,
       count(*) FILTER (a AND NOT b) AS swapped_in, avg(outcome) FILTER (a AND NOT b) AS swapped_in_default_rate,
       count(*) FILTER (b AND NOT a) AS swapped_out, avg(outcome) FILTER (b AND NOT a) AS swapped_out_default_rate
FROM decided GROUP BY model_name, baseline, approval_pct
"""

EPOCH_AUC_GAIN_SQL = f"""
WITH chosen AS (FROM ({SELECT_BEST_EPOCH_SQL}) WHERE best), {PROBABILITIES_CTE}, scores AS (
    SELECT run_name, apply_no, epoch_no, max(probs) AS score,
           max(max(labels)) OVER (PARTITION BY run_name, apply_no) AS outcome
    FROM judged GROUP BY run_name, apply_no, epoch_no
), paired AS (
    SELECT run_name, a.epoch_no, b.epoch_no AS baseline, a.outcome, a.score AS own, b.score AS theirs
    FROM scores a JOIN (FROM scores SEMI JOIN chosen USING (run_name, epoch_no)) b USING (run_name, apply_no)
    WHERE a.epoch_no <> b.epoch_no
) {build_auc_gain_query("run_name, epoch_no, baseline")}
"""

WEIGHTED_EPOCH_METRICS_SQL = f"""
WITH {PROBABILITIES_CTE}, weighted AS (
    SELECT run_name, epoch_no, probs, (probs > 0.5)::INT AS flagged,
           CASE WHEN isfinite(weight) THEN greatest(weight::DOUBLE, 0) ELSE 1 END AS w,
           w * labels AS pos, w * (1 - labels) AS neg
    FROM judged
), placed AS (
    SELECT *, sum(neg) OVER rising - sum(neg) OVER (PARTITION BY run_name, epoch_no, probs) / 2 AS outranked,
           sum(pos) OVER rising / (sum(pos) OVER whole + 1e-8) - sum(neg) OVER rising / (sum(neg) OVER whole + 1e-8)
               AS gap
    FROM weighted
    WINDOW whole AS (PARTITION BY run_name, epoch_no), rising AS (PARTITION BY run_name, epoch_no ORDER BY probs)
)
SELECT run_name, epoch_no, count(*) AS n, sum(w) AS total_weight,
       coalesce(sum(w) ** 2 / nullif(sum(w * w), 0), 0) AS effective_n,
       coalesce(sum(pos * outranked) / nullif(sum(pos) * sum(neg), 0), 0) AS auc,
       CASE WHEN sum(w) > 0 THEN max(abs(gap)) END AS ks, sum(if(flagged = 1, pos, neg)) / nullif(sum(w), 0) AS acc,
       coalesce(2 * sum(pos * flagged) / nullif(sum(w * flagged + pos), 0), 0) AS f1,
       coalesce(sum(pos * flagged) / nullif(sum(w * flagged), 0), 0) AS precision,
       coalesce(sum(pos * flagged) / nullif(sum(pos), 0), 0) AS recall
FROM placed GROUP BY run_name, epoch_no
"""

PROFITABLE_CUT_OFFS_SQL = f"""
WITH {VALID_SCORES_CTE}, loans AS (
    SELECT *, if(labels = 1, -loss_ratio, 1) AS earned, apply_time < '2026-03-01' AS earlier
    FROM (SELECT *, unnest([1, 2, 3, 5, 10, 20])::DOUBLE AS loss_ratio FROM judged)
), candidates AS (
    SELECT *, sum(earned) OVER (PARTITION BY model_name, loss_ratio ORDER BY probs) AS so_far FROM loans WHERE earlier
), chosen AS (
    SELECT model_name, loss_ratio, first(probs ORDER BY so_far DESC, probs) FILTER (so_far > 0) AS cut_off
    FROM candidates GROUP BY ALL
), decided AS (
    SELECT *, earlier AND probs <= cut_off AS taken, NOT earlier AND probs <= cut_off AS taken_later
    FROM loans JOIN chosen USING (model_name, loss_ratio)
)
SELECT model_name, loss_ratio, cut_off, count(*) FILTER (earlier) AS n, count(*) FILTER (taken) AS approved,
       count(*) FILTER (taken AND labels = 1) AS defaults, sum(if(taken, earned, 0)) AS profit,
       count(*) FILTER (NOT earlier) AS oot_n, count(*) FILTER (taken_later) AS oot_approved,
       count(*) FILTER (taken_later AND labels = 1) AS oot_defaults, sum(if(taken_later, earned, 0)) AS oot_profit
FROM decided GROUP BY model_name, loss_ratio, cut_off
"""

LIVE_SCORE_PERCENTILES_SQL = """
SELECT *, (rank() OVER rising - 1 + count(*) OVER rising) / 2 / count(*) OVER (PARTITION BY model_name) AS percentile
FROM (SELECT DISTINCT score_id, model_name, probs FROM score_log WHERE isfinite(probs))
WINDOW rising AS (PARTITION BY model_name ORDER BY probs)
"""
