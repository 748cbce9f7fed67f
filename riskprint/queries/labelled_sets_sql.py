"""DuckDB reference SQL for the labelled dataset queries."""

from riskprint.queries.examples_sql import (
    ATTENTION_MASK,
    TOKENS_WITH_CLS_SEP,
    INPUT_IDS,
)
from riskprint.queries.stability_sql import CUTOFF, stability
from riskprint.queries.uploads_sql import WITH_NEW_ENCODING


def labelled(lists: str = "encoded_lists") -> str:
    """Build the CTEs ``pairs`` (labels joined to app lists) and ``sets`` (dated pairs with sample weights)."""
    return f"""
pairs AS (
    SELECT order_id, apply_time, dpd5_ever, app_name_encoded,
           CASE WHEN apply_time < {CUTOFF} THEN 'train' WHEN apply_time >= {CUTOFF} THEN 'oot'
               ELSE 'undated' END AS split
    FROM loan_labels JOIN {lists} ON order_id = apply_no WHERE dpd5_ever IN (0, 1)
), sets AS (
    SELECT *, coalesce(len(list_filter(app_name_encoded, lambda token: token >= 5)), 0)::INT AS known,
           least(known / 200, 1) AS count_weight, pow(0.5, 2026 - year(apply_time)) AS year_weight,
           CASE WHEN split = 'train' THEN count_weight * year_weight END AS set_wgt_time
    FROM pairs WHERE split <> 'undated'
)"""


WITH_SETS = f"WITH {labelled()}"

FINETUNE_PREPARE_SETS_SQL = f"{WITH_SETS} SELECT order_id, split, dpd5_ever, app_name_encoded, set_wgt_time FROM sets"

THREE_WAY_TIME_SPLIT_SQL = f"""{WITH_SETS}
SELECT order_id, CASE WHEN split = 'train' AND apply_time >= TIMESTAMP '2026-01-01' THEN 'val' ELSE split END AS split,
       dpd5_ever, app_name_encoded
FROM sets
"""

SAMPLE_WEIGHTS_SQL = f"""{WITH_SETS}
SELECT order_id, known, count_weight, year_weight, set_wgt_time FROM sets WHERE split = 'train'
"""

LABELLED_EXAMPLES_SQL = f"""{WITH_SETS}
SELECT order_id, split, {INPUT_IDS} AS input_ids, {ATTENTION_MASK} AS attention_mask,
       dpd5_ever::BIGINT AS labels, set_wgt_time::FLOAT AS weight
FROM sets
"""

RAW_UPLOADS_TO_EXAMPLES_SQL = f"""{WITH_NEW_ENCODING}, {labelled("encoded")}
SELECT order_id, split, {INPUT_IDS} AS input_ids, len({TOKENS_WITH_CLS_SEP})::INT AS attended, dpd5_ever::BIGINT AS labels FROM sets
"""

SPLIT_STATISTICS_SQL = f"""{WITH_SETS}
SELECT split, count(order_id) AS n, count(DISTINCT order_id) AS applications,
       count(*) FILTER (dpd5_ever = 1) AS positives, 100 * avg(dpd5_ever) AS positive_pct
FROM unnest(['train', 'oot', 'undated']) splits(split) LEFT JOIN pairs USING (split) GROUP BY split
"""

LABEL_JOIN_AUDIT_SQL = """
WITH stated AS (
    SELECT order_id AS number, count(*) AS label_rows, count(*) FILTER (dpd5_ever IN (0, 1)) AS decided
    FROM loan_labels GROUP BY ALL
), listed AS (
    SELECT apply_no AS number, count(*) AS list_rows FROM encoded_lists GROUP BY ALL
)
SELECT CASE WHEN number IS NULL THEN 'null_key' WHEN label_rows IS NULL THEN 'no_label'
       WHEN list_rows IS NULL THEN 'no_list'
            WHEN decided = 0 THEN 'undecided' WHEN decided * list_rows = 1 THEN 'single'
                ELSE 'multiplied' END AS outcome,
       count(number) AS applications, coalesce(sum(label_rows), 0)::BIGINT AS label_rows,
       coalesce(sum(list_rows), 0)::BIGINT AS list_rows, coalesce(sum(decided * list_rows), 0)::BIGINT AS pairs
FROM stated FULL JOIN listed USING (number) GROUP BY outcome
"""

LABEL_MATURITY_BY_MONTH_SQL = """
WITH loans AS (
    SELECT *, count(DISTINCT coalesce(dpd5_ever::VARCHAR, 'none')) OVER (PARTITION BY order_id) AS outcomes
    FROM loan_labels WHERE order_id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY order_id ORDER BY label_time DESC NULLS LAST, dpd5_ever DESC NULLS LAST, apply_time DESC NULLS LAST
    ) = 1
)
SELECT strftime(apply_time, '%Y-%m') AS month, count(*) AS loans, count(*) FILTER (dpd5_ever IN (0, 1)) AS decided,
       count(*) FILTER (outcomes > 1) AS revised, avg(dpd5_ever) FILTER (dpd5_ever IN (0, 1)) AS default_rate
FROM loans WHERE apply_time IS NOT NULL GROUP BY month
"""

LIST_FEATURE_PSI_SQL = f"""{WITH_SETS},
measured AS (
    SELECT split, unnest(['length', 'known', 'unknown_share']) AS feature,
           unnest([len(app_name_encoded), known,
               len(list_filter(app_name_encoded, lambda token: token = 1)) / len(app_name_encoded)]) AS value
    FROM sets WHERE len(app_name_encoded) > 0
), expected AS (FROM measured WHERE split = 'train'), actual AS (FROM measured WHERE split = 'oot'),
{stability("feature")}
SELECT feature, avg(value) FILTER (split = 'train') AS train_mean, avg(value) FILTER (split = 'oot') AS oot_mean, psi
FROM unnest(['length', 'known', 'unknown_share']) features(feature)
LEFT JOIN measured USING (feature) LEFT JOIN stability USING (feature) GROUP BY ALL
"""

APP_SHARE_DRIFT_SQL = f"""{WITH_SETS},
counts AS (
    SELECT token, count(*) FILTER (split = 'train') AS train_count, count(*) FILTER (split = 'oot') AS oot_count
    FROM (SELECT split, unnest(app_name_encoded) AS token FROM sets) GROUP BY token
), shares AS (
    SELECT *, greatest(train_count / nullif(sum(train_count) OVER (), 0), 1e-6) AS e,
           greatest(oot_count / nullif(sum(oot_count) OVER (), 0), 1e-6) AS a
    FROM counts
)
SELECT shares.token, app, train_count, oot_count, (a - e) * ln(a / e) AS psi_term
FROM shares LEFT JOIN saved_vocab USING (token)
"""

APP_DEFAULT_RATES_SQL = f"""{WITH_SETS}, training AS (FROM sets WHERE split = 'train')
SELECT present.token, app, count(*) AS n, sum(dpd5_ever)::BIGINT AS positives, avg(dpd5_ever) AS default_rate,
       avg(dpd5_ever) / (SELECT nullif(avg(dpd5_ever), 0) FROM training) AS lift
FROM (SELECT dpd5_ever, unnest(list_distinct(app_name_encoded)) AS token FROM training) present
LEFT JOIN saved_vocab USING (token) WHERE present.token >= 5 GROUP BY present.token, app
"""
