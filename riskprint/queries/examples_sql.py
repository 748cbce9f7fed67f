"""DuckDB reference SQL for the unlabelled example queries that involve no random sampling."""

TOKENS_WITH_CLS_SEP = "([2] || coalesce(app_name_encoded, [])[1:198] || [3])::BIGINT[]"
INPUT_IDS = f"list_resize({TOKENS_WITH_CLS_SEP}, 200, 0)"
ATTENTION_MASK = f"list_resize(list_transform({TOKENS_WITH_CLS_SEP}, lambda token: 1::BIGINT), 200, 0)"

PAD_EXAMPLES_SQL = f"SELECT apply_no, {INPUT_IDS} AS input_ids, {ATTENTION_MASK} AS attention_mask FROM encoded_lists"

DEFAULT_ATTENTION_MASK_SQL = f"""
SELECT apply_no, list_transform({INPUT_IDS}, lambda token: (token <> 0)::BIGINT) AS attention_mask,
       list_sum(attention_mask)::INT AS attended, (len({TOKENS_WITH_CLS_SEP}) - attended)::INT AS hidden
FROM encoded_lists
"""

POSITION_PROFILE_SQL = """
WITH counts AS (
    SELECT pos::INT AS pos, token, count(*) AS n
    FROM (SELECT unnest(app_name_encoded) AS token, generate_subscripts(app_name_encoded, 1) AS pos FROM encoded_lists)
    GROUP BY ALL
)
SELECT pos, sum(n)::BIGINT AS lists, coalesce(sum(n) FILTER (token = 1), 0)::BIGINT AS unknown,
       first(token ORDER BY n DESC, token) FILTER (token >= 5) AS top_token,
       sum(sum(n)) OVER (ORDER BY pos) / sum(sum(n)) OVER () AS kept_share
FROM counts GROUP BY pos
"""
