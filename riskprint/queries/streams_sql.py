"""DuckDB reference SQL for the streaming jobs' output tables after all input is processed."""

from riskprint.queries.stability_sql import (
    BACKTEST_VALUES_CTE,
    CUTOFF,
    LIVE_SCORES_CTE,
    stability,
)
from riskprint.queries.uploads_sql import WITH_LISTS, WITH_SAVED_ENCODING

STREAM_ENCODE_UPLOADS_SQL = f"""{WITH_SAVED_ENCODING}
SELECT apply_no, uploaded_at::DATE AS uploaded_on, app_name_encoded FROM encoded
"""

STREAM_VOCABULARY_CANDIDATES_SQL = f"""{WITH_LISTS}
SELECT app, count(*) AS occurrences, count(*) >= 200 AS eligible,
       min(uploaded_at)::DATE AS first_seen, max(uploaded_at)::DATE AS last_seen
FROM listed ANTI JOIN saved_vocab USING (app) WHERE app IS NOT NULL GROUP BY app
"""

STREAM_DAILY_UPLOAD_QUALITY_SQL = f"""{WITH_SAVED_ENCODING}
SELECT uploaded_at::DATE AS uploaded_on, count(*) AS uploads, count(*) FILTER (len(tokens) = 0) AS empty_lists,
       count(*) FILTER (len(tokens) > 198) AS long_lists, sum(len(tokens))::BIGINT AS apps,
       sum(len(list_filter(tokens, lambda token: token = 1)))::BIGINT AS unknown
FROM (SELECT uploaded_at, coalesce(app_name_encoded, []) AS tokens FROM encoded WHERE uploaded_at IS NOT NULL)
GROUP BY ALL
"""

STREAM_LABEL_UPSERT_SQL = """
SELECT order_id, dpd5_ever, apply_time::DATE AS applied_on, label_time::DATE AS stated_on
FROM loan_labels WHERE order_id IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY order_id ORDER BY label_time DESC NULLS LAST, dpd5_ever DESC NULLS LAST, apply_time DESC NULLS LAST
) = 1
"""

STREAM_LATEST_SCORES_SQL = f"""
WITH {LIVE_SCORES_CTE}
SELECT apply_no, model_name, score_id, probs, count(*) OVER (PARTITION BY apply_no, model_name) AS scores
FROM live WHERE apply_no IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY apply_no, model_name ORDER BY scored_at DESC, score_id DESC) = 1
"""

STREAM_DAILY_PSI_SQL = f"""
WITH {LIVE_SCORES_CTE}, {BACKTEST_VALUES_CTE},
expected AS (FROM scores WHERE apply_time < {CUTOFF}),
actual AS (SELECT model_name, scored_at::DATE AS scored_on, probs AS value FROM live),
{stability("model_name", "model_name, scored_on")}
SELECT model_name, scored_on, count(*) AS n, psi
FROM actual LEFT JOIN stability USING (model_name, scored_on) GROUP BY ALL
"""

STREAM_SCORE_LABEL_JOIN_SQL = """
SELECT DISTINCT score_id, dpd5_ever::BIGINT AS labels, apply_no, model_name, probs
FROM score_log JOIN loan_labels ON order_id = apply_no AND label_time BETWEEN scored_at AND scored_at + INTERVAL 45 DAY
WHERE isfinite(probs) AND dpd5_ever IN (0, 1)
"""
