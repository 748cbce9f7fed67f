"""DuckDB reference SQL for the exact model quality queries."""

from riskprint.queries.stability_sql import edges

VALID_SCORES_CTE = (
    "judged AS (FROM backtest_scores WHERE isfinite(probs) AND labels IN (0, 1))"
)

PROBABILITIES_CTE = """
logit_pairs AS (
    SELECT *, len(logits) = 2 AND isfinite(logits[1]) AND isfinite(logits[2]) AS usable,
           CASE WHEN usable THEN logits[1]::DOUBLE END AS l0, CASE WHEN usable THEN logits[2]::DOUBLE END AS l1,
           greatest(l0, l1) AS top
    FROM eval_logits
), chances AS (
    SELECT *, exp(l1 - top) / (exp(l0 - top) + exp(l1 - top)) AS probs FROM logit_pairs
), judged AS (FROM chances WHERE usable AND labels IN (0, 1))"""


def build_metrics_query(relation: str, group_cols: str) -> str:
    """Build a query for per-group classification metrics of ``relation``; AUC uses the positives' rank sum."""
    return f"""
SELECT {group_cols}, count(*) AS n, sum(labels)::BIGINT AS positives, sum(1 - labels)::BIGINT AS negatives,
       coalesce((sum(middle_rank * labels) - positives * (positives + 1) / 2) / nullif(positives * negatives, 0),
           0) AS auc,
       max(abs(gap)) AS ks, avg((flagged = labels)::INT) AS acc,
       coalesce(2 * sum(flagged * labels) / nullif(sum(flagged + labels), 0), 0) AS f1,
       coalesce(avg(labels) FILTER (flagged = 1), 0) AS precision,
       coalesce(avg(flagged) FILTER (labels = 1), 0) AS recall
FROM (
    SELECT {group_cols}, labels, (probs > 0.5)::INT AS flagged, (rank() OVER rising + count(*) OVER rising) / 2 AS middle_rank,
           sum(labels) OVER rising / (sum(labels) OVER whole + 1e-8) - sum(1 - labels) OVER rising
               / (sum(1 - labels) OVER whole + 1e-8) AS gap
    FROM {relation} WINDOW whole AS (PARTITION BY {group_cols}), rising AS (PARTITION BY {group_cols} ORDER BY probs)
) GROUP BY {group_cols}"""


WITH_EPOCH_METRICS = f"WITH {PROBABILITIES_CTE}, epochs AS ({build_metrics_query('judged', 'run_name, epoch_no')})"
WITH_MODEL_METRICS = f"WITH {VALID_SCORES_CTE}, models AS ({build_metrics_query('judged', 'model_name')})"

LOGITS_TO_PROBABILITIES_SQL = f"""
WITH {PROBABILITIES_CTE}
SELECT apply_no, run_name, epoch_no, probs, (probs > 0.5)::INT AS pred FROM chances
"""

CLASSIFICATION_METRICS_SQL = f"""
{WITH_EPOCH_METRICS}
SELECT run_name, epoch_no, n, auc, acc, f1, precision, recall FROM epochs
"""

WEIGHTED_LOG_LOSS_SQL = f"""
WITH {PROBABILITIES_CTE}, losses AS (
    SELECT run_name, epoch_no, top + ln(exp(l0 - top) + exp(l1 - top)) - if(labels = 1, l1, l0) AS row_loss,
           CASE WHEN isfinite(weight) THEN weight::DOUBLE ELSE 1 END AS row_weight
    FROM judged
)
SELECT run_name, epoch_no, count(*) AS n, avg(row_loss) AS loss,
       sum(row_weight * row_loss) / greatest(sum(row_weight), 1e-8) AS weighted_loss
FROM losses GROUP BY ALL
"""

SELECT_BEST_EPOCH_SQL = f"""{WITH_EPOCH_METRICS},
stalls AS (
    SELECT *, auc <= max(auc) OVER (PARTITION BY run_name ORDER BY epoch_no
           ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS stalled
    FROM epochs
), stops AS (
    SELECT *, CASE WHEN stalled AND lag(stalled)
           OVER (PARTITION BY run_name ORDER BY epoch_no) THEN epoch_no END AS stop FROM stalls
), course AS (
    SELECT *, coalesce(epoch_no <= min(stop) OVER (PARTITION BY run_name), true) AS reached FROM stops
)
SELECT run_name, epoch_no, auc, reached,
       row_number() OVER (PARTITION BY run_name ORDER BY reached DESC, auc DESC, epoch_no) = 1 AS best
FROM course
"""

ROC_AUC_SQL = (
    f"{WITH_MODEL_METRICS} SELECT model_name, positives, negatives, auc FROM models"
)

KS_STATISTIC_SQL = f"{WITH_MODEL_METRICS} SELECT model_name, n, ks FROM models"

CUMULATIVE_SCORE_CURVE_SQL = f"""
WITH {VALID_SCORES_CTE}, scores AS (SELECT model_name, probs, count(*) AS n, sum(labels) AS pos, sum(1 - labels) AS neg
      FROM judged GROUP BY ALL)
SELECT model_name, probs, n, (sum(pos) OVER rising)::BIGINT AS cum_pos, (sum(neg) OVER rising)::BIGINT AS cum_neg,
       1 - cum_pos / nullif(sum(pos) OVER whole, 0) AS tpr, 1 - cum_neg / nullif(sum(neg) OVER whole, 0) AS fpr
FROM scores WINDOW whole AS (PARTITION BY model_name), rising AS (PARTITION BY model_name ORDER BY probs)
"""

THRESHOLD_SWEEP_SQL = f"""
WITH {VALID_SCORES_CTE}, decisions AS (
    SELECT model_name, labels, threshold_pct::INT AS threshold_pct, probs > threshold_pct / 100 AS flagged
    FROM (SELECT *, unnest(range(1, 100)) AS threshold_pct FROM judged)
)
SELECT model_name, threshold_pct,
       count(*) FILTER (flagged AND labels = 1) AS tp, count(*) FILTER (flagged AND labels = 0) AS fp,
       count(*) FILTER (NOT flagged AND labels = 0) AS tn, count(*) FILTER (NOT flagged AND labels = 1) AS fn,
       tp / greatest(tp + fp, 1) AS precision, tp / greatest(tp + fn, 1) AS recall,
       2 * tp / greatest(2 * tp + fp + fn, 1) AS f1
FROM decisions GROUP BY model_name, threshold_pct
"""

SCORE_BAND_GAINS_SQL = f"""
WITH {VALID_SCORES_CTE}, scores AS (SELECT model_name, labels, probs AS value FROM judged),
bands AS (
    SELECT model_name, len(list_filter(edges, lambda edge: edge <= value))::INT AS band, count(*) AS n,
           sum(labels)::BIGINT AS positives, avg(value) AS mean_probs, avg(labels) AS default_rate
    FROM scores JOIN ({edges("scores", "model_name")}) USING (model_name) GROUP BY ALL
)
SELECT *, sum(positives) OVER (PARTITION BY model_name ORDER BY band DESC)
          / nullif(sum(positives) OVER (PARTITION BY model_name), 0) AS caught_share
FROM bands
"""

SCORE_CALIBRATION_SQL = f"""
WITH {VALID_SCORES_CTE}, binned AS (
    SELECT *, len(list_filter(range(1, 10), lambda tenth: tenth / 10 <= probs)) AS bin_no FROM judged
)
SELECT model_name, count(*) AS n, avg(probs) AS mean_probs, avg(labels) AS default_rate,
       avg((probs - labels) ** 2) AS brier, avg(abs(bin_gap)) AS calibration_error
FROM (SELECT *, avg(probs - labels) OVER (PARTITION BY model_name, bin_no) AS bin_gap FROM binned)
GROUP BY model_name
"""

COMPARE_MODELS_PAIRED_SQL = f"""
WITH {VALID_SCORES_CTE},
outcomes AS (SELECT apply_no, max(labels) AS labels FROM judged GROUP BY ALL),
scores AS (SELECT apply_no, model_name, max(probs) AS score FROM judged GROUP BY ALL),
common AS (
    SELECT a.model_name AS model_a, b.model_name AS model_b, a.score AS score_a, b.score AS score_b, labels
    FROM scores a JOIN scores b USING (apply_no) JOIN outcomes USING (apply_no) WHERE a.model_name < b.model_name
), decisions AS (
    SELECT model_a, model_b, count(*) FILTER (score_a > 0.5 AND score_b <= 0.5) AS only_a,
           count(*) FILTER (score_b > 0.5 AND score_a <= 0.5) AS only_b
    FROM common GROUP BY ALL
)
SELECT model_a, model_b, a.n, a.auc AS auc_a, b.auc AS auc_b, only_a, only_b FROM decisions
JOIN ({build_metrics_query("(SELECT *, score_a AS probs FROM common)", "model_a, model_b")}) a USING (model_a, model_b)
JOIN ({build_metrics_query("(SELECT *, score_b AS probs FROM common)", "model_a, model_b")}) b USING (model_a, model_b)
"""

METRICS_BY_CHANNEL_MONTH_SQL = f"""
WITH {VALID_SCORES_CTE}, dated AS (SELECT *, strftime(apply_time, '%Y-%m') AS month FROM judged WHERE apply_time IS NOT NULL),
grains AS (
    SELECT model_name, 'channel_month' AS grain, channel, month, probs, labels FROM dated
    UNION ALL SELECT model_name, 'channel', channel, NULL, probs, labels FROM dated
    UNION ALL SELECT model_name, 'month', NULL, month, probs, labels FROM dated
)
SELECT model_name, grain, channel, month, n, positives, auc, ks, acc, f1
FROM ({build_metrics_query("grains", "model_name, grain, channel, month")})
"""

METRICS_BY_KNOWN_APPS_SQL = f"""
WITH {VALID_SCORES_CTE}, sizes AS (
    SELECT apply_no, coalesce(max(len(list_filter(app_name_encoded, lambda token: token >= 5))), 0) AS known
    FROM encoded_lists GROUP BY apply_no
), sized AS (
    SELECT *, coalesce(list_max(list_filter([0, 1, 20, 40, 200], lambda floor: floor <= known)), -1) AS min_known
    FROM judged LEFT JOIN sizes USING (apply_no)
)
SELECT model_name, min_known, n, positives, auc, ks FROM ({build_metrics_query("sized", "model_name, min_known")})
"""

LIVE_SCORE_PERFORMANCE_SQL = f"""
WITH first_scores AS (
    FROM score_log WHERE apply_no IS NOT NULL AND isfinite(probs)
    QUALIFY row_number() OVER (PARTITION BY model_name, apply_no ORDER BY scored_at, score_id) = 1
), outcomes AS (
    SELECT order_id AS apply_no, dpd5_ever AS labels FROM loan_labels
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY label_time DESC NULLS LAST, dpd5_ever DESC NULLS LAST) = 1
), applications AS (
    SELECT model_name, strftime(scored_at, '%Y-%m') AS month, probs, labels
    FROM first_scores LEFT JOIN outcomes USING (apply_no)
)
SELECT model_name, month, scored, coalesce(n, 0) AS labelled, coalesce(positives, 0) AS positives, auc, ks
FROM (SELECT model_name, month, count(*) AS scored FROM applications GROUP BY ALL)
LEFT JOIN ({build_metrics_query("(FROM applications WHERE labels IN (0, 1))", "model_name, month")}) USING (model_name, month)
"""

# Max-min formula for isotonic regression: fit(i) = max over j <= i of min over k >= i of the default rate on [j, k].
RECALIBRATE_LIVE_SCORES_SQL = f"""
WITH {VALID_SCORES_CTE}, points AS (
    SELECT model_name, probs, sum(labels) AS pos, count(*) AS n,
           sum(sum(labels)) OVER rising AS cum_pos, sum(count(*)) OVER rising AS cum_n
    FROM judged WHERE apply_time < '2026-03-01' GROUP BY model_name, probs
    WINDOW rising AS (PARTITION BY model_name ORDER BY probs)
), stretches AS (
    SELECT low.model_name, high.probs, min((high.cum_pos - low.cum_pos + low.pos) / (high.cum_n - low.cum_n + low.n))
               OVER (PARTITION BY low.model_name, low.probs ORDER BY high.probs DESC) AS least_rate
    FROM points AS low JOIN points AS high ON low.model_name = high.model_name AND low.probs <= high.probs
), fitted AS (
    SELECT model_name, probs, max(least_rate) AS rate FROM stretches GROUP BY ALL
), calls AS (
    SELECT DISTINCT score_id, model_name, CASE WHEN isfinite(probs) THEN probs END AS probs FROM score_log
)
SELECT score_id, calls.model_name, calls.probs,
       CASE WHEN calls.probs IS NOT NULL THEN coalesce(rate, lowest_rate) END AS calibrated
FROM calls ASOF LEFT JOIN fitted ON calls.model_name = fitted.model_name AND calls.probs >= fitted.probs
LEFT JOIN (SELECT model_name, min(rate) AS lowest_rate FROM fitted GROUP BY ALL) AS lowest
    ON calls.model_name = lowest.model_name
"""
