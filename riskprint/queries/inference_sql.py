"""DuckDB reference SQL for the queries over stored masked-token head outputs."""

TARGET_OUTCOMES_CTE = """
output_layer AS (
    SELECT row_no AS token, vals::DOUBLE[] AS vector, bias FROM model_weights JOIN (
        SELECT generate_subscripts(vals, 1) - 1 AS row_no, unnest(vals)::DOUBLE AS bias
        FROM model_weights WHERE tensor = 'mlm_bias'
    ) USING (row_no) WHERE tensor = 'token'
), stored AS MATERIALIZED (
    SELECT row_number() OVER () AS target_no, epoch_no, labels, head_output::DOUBLE[] AS output FROM masked_states
    WHERE labels BETWEEN 0 AND 10004 AND len(head_output) = 16
      AND len(list_filter(head_output, lambda x: isfinite(x))) = 16
), logits AS NOT MATERIALIZED (
    SELECT target_no, token = labels AS is_label, list_dot_product(output, vector) + bias AS logit
    FROM stored, output_layer
), peaks AS (
    SELECT target_no, max(logit) AS top, max(logit) FILTER (is_label) AS own FROM logits GROUP BY target_no
), outcomes AS (
    SELECT epoch_no, labels, row_loss, place FROM stored JOIN (
        SELECT target_no, top - own + ln(sum(exp(logit - top))) AS row_loss, 1 + count(*) FILTER (logit > own) AS place
        FROM logits JOIN peaks USING (target_no) GROUP BY target_no, top, own
    ) USING (target_no)
)"""

MASKED_TOKEN_LOSS_SQL = f"""
WITH {TARGET_OUTCOMES_CTE}
SELECT epoch_no, count(row_loss) AS targets, avg(row_loss) AS loss
FROM (SELECT DISTINCT epoch_no FROM masked_states) LEFT JOIN outcomes USING (epoch_no) GROUP BY epoch_no
"""

MASKED_TOKEN_ACCURACY_SQL = f"""
WITH {TARGET_OUTCOMES_CTE}
SELECT epoch_no, CASE WHEN labels < 5 THEN 'special' WHEN labels < 100 THEN 'head' WHEN labels < 1000 THEN 'middle'
       ELSE 'tail' END AS band,
       count(*) AS targets, count(*) FILTER (place = 1) AS top1, count(*) FILTER (place <= 10) AS top10,
       avg(1 / place) AS mrr
FROM outcomes GROUP BY ALL
"""
