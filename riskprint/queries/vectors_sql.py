"""DuckDB reference SQL for the exact application vector queries."""

from riskprint.queries.stability_sql import CUTOFF

APPLICATION_VECTORS = """
token_values AS (
    SELECT row_no AS token, generate_subscripts(vals, 1) AS place, unnest(vals)::DOUBLE AS value
    FROM model_weights WHERE tensor = 'token' AND row_no >= 5
), means AS (
    SELECT apply_no, place, count(*) AS tokens, avg(value) AS value
    FROM (SELECT apply_no, unnest(app_name_encoded) AS token FROM encoded_lists WHERE apply_no IS NOT NULL)
    JOIN token_values USING (token) GROUP BY apply_no, place
), vectors AS (SELECT apply_no, tokens, list(value ORDER BY place) AS vector FROM means GROUP BY apply_no, tokens)"""

MEAN_APPLICATION_VECTORS_SQL = f"WITH {APPLICATION_VECTORS} FROM vectors"

SIMILAR_DEFAULTERS_SQL = f"""
WITH {APPLICATION_VECTORS},
past AS (
    SELECT order_id AS apply_no, max(dpd5_ever) AS defaulted FROM loan_labels
    WHERE dpd5_ever IN (0, 1) AND apply_time < {CUTOFF} GROUP BY ALL
), direction AS (
    SELECT place, avg(value) FILTER (defaulted = 1) - avg(value) FILTER (defaulted = 0) AS lean
    FROM means JOIN past USING (apply_no) GROUP BY place
), candidates AS (
    SELECT apply_no, list_cosine_similarity(list(value ORDER BY place), list(lean ORDER BY place)) AS similarity
    FROM means JOIN direction USING (place)
    WHERE lean IS NOT NULL AND apply_no IN (SELECT order_id FROM loan_labels WHERE apply_time >= {CUTOFF})
    GROUP BY apply_no HAVING bool_or(value <> 0) AND bool_or(lean <> 0)
)
SELECT (row_number() OVER (ORDER BY similarity DESC, apply_no))::INT AS rank_no, apply_no, similarity
FROM candidates QUALIFY rank_no <= 100
"""
