"""DuckDB reference SQL for the upload queries."""

UPLOADS_CTE = """
uploads AS MATERIALIZED (
    SELECT row_number() OVER () AS upload_no, * FROM (
        SELECT 'uploads_ok' AS source, apply_no, app_name AS text, uploaded_at FROM uploads_ok
        UNION ALL SELECT 'uploads_em', apply_no, app_name, uploaded_at FROM uploads_em
        UNION ALL SELECT 'uploads_extra', apply_no, app_name, uploaded_at FROM uploads_extra
    )
)"""

SPECIAL_NAMES = "('[PAD]', '[UNK]', '[CLS]', '[SEP]', '[MASK]')"


def build_parsed_lists_cte(
    name_field: str = "appName",
    sort_field: str = "lastUpdateTime",
    direction: str = "DESC",
) -> str:
    """Build the ``lists`` CTE: one row per upload with its parse ``status`` and app ``names``.

    DuckDB's JSON parser accepts trailing commas, NaN and Infinity, so these are rejected with a regex.
    """
    return rf"""{UPLOADS_CTE},
arrays AS MATERIALIZED (
    SELECT upload_no, json_extract(text, '$[*]') AS items
    FROM (SELECT upload_no, CASE WHEN json_valid(text) THEN text END AS text FROM uploads)
    WHERE json_type(text) = 'ARRAY'
      AND NOT regexp_matches(regexp_replace(text, '"([^"\\]|\\.)*"', '0', 'g'), '(?i),\s*[\]}}]|nan|inf')
      AND len(list_filter(json_type(text, '$[*]'), lambda kind: kind <> 'OBJECT')) = 0
), entries AS MATERIALIZED (
    SELECT upload_no, place,
           fields[list_position(keys, '{name_field}')] AS name, fields[list_position(keys, '{sort_field}')] AS time
    FROM (
        SELECT upload_no, place, list_reverse(json_keys(item)) AS keys,
               list_reverse(json_extract(item, '$.*')) AS fields
        FROM (SELECT upload_no, unnest(items) AS item, generate_subscripts(items, 1) AS place FROM arrays)
    )
), ordered AS (
    SELECT upload_no, count(*) AS entries, count(*) - count(name ->> '$') AS nameless,
           count(*) - count(time) AS untimed,
           count(*) = 1 OR bool_and(time IS NULL OR json_type(time) IN ('BIGINT', 'UBIGINT', 'DOUBLE'))
               OR bool_and(json_type(time) IS NOT DISTINCT FROM 'VARCHAR') AS sortable,
           list(name ->> '$' ORDER BY coalesce(try_cast(time::VARCHAR AS DOUBLE), 0) {direction},
                CASE WHEN json_type(time) = 'VARCHAR' THEN time ->> '$' END {direction}, place)
               FILTER (name IS NOT NULL) AS names
    FROM entries GROUP BY upload_no
), lists AS MATERIALIZED (
    SELECT uploads.*, entries, nameless, untimed,
           CASE WHEN text IS NULL THEN 'missing' WHEN text = '' THEN 'blank' WHEN items IS NULL THEN 'malformed'
                WHEN entries IS NULL THEN 'empty' WHEN sortable THEN 'valid' ELSE 'unsortable' END AS status,
           CASE WHEN text IS NULL THEN NULL WHEN sortable THEN coalesce(names, []) ELSE [] END AS names
    FROM uploads LEFT JOIN arrays USING (upload_no) LEFT JOIN ordered USING (upload_no)
), listed AS (
    SELECT upload_no, apply_no, uploaded_at, unnest(names) AS app, generate_subscripts(names, 1) AS place FROM lists
)"""


def build_vocabulary_cte(
    min_count: int = 200, max_size: int = 10_000, source_filter: str = "true"
) -> str:
    """Build the ``counts`` and ``vocabulary`` CTEs from uploads matching ``source_filter``, without special tokens."""
    return f"""
counts AS (
    SELECT app, count(*) AS occurrences FROM listed JOIN uploads USING (upload_no)
    WHERE app NOT IN {SPECIAL_NAMES} AND {source_filter} GROUP BY app
), vocabulary AS (
    SELECT (4 + row_number() OVER (ORDER BY occurrences DESC, app))::INT AS token, app, occurrences
    FROM counts WHERE occurrences >= {min_count} QUALIFY token < {max_size}
)"""


SAVED_VOCABULARY_CTE = (
    "vocabulary AS (SELECT app, token::INT AS token FROM saved_vocab WHERE token >= 5)"
)

ENCODED_CTE = """
encoded AS (
    SELECT lists.*, CASE WHEN names IS NOT NULL THEN coalesce(tokens, []) END AS app_name_encoded
    FROM lists LEFT JOIN (
        SELECT upload_no, list(coalesce(token, 1) ORDER BY place) AS tokens
        FROM listed LEFT JOIN vocabulary USING (app) GROUP BY upload_no
    ) USING (upload_no)
)"""

WITH_LISTS = f"WITH {build_parsed_lists_cte()}"
WITH_SAVED_ENCODING = f"{WITH_LISTS}, {SAVED_VOCABULARY_CTE}, {ENCODED_CTE}"
WITH_NEW_ENCODING = f"{WITH_LISTS}, {build_vocabulary_cte()}, {ENCODED_CTE}"

PARSE_APP_LISTS_SQL = f"{WITH_LISTS} SELECT apply_no, names AS app_name FROM lists"

PARSE_BY_INSTALL_TIME_SQL = f"""
WITH {build_parsed_lists_cte("appLabel", "firstInstallTime", "ASC")}
SELECT apply_no, names AS app_labels FROM lists
"""

VALIDATE_UPLOADS_SQL = f"""{WITH_LISTS}
SELECT source, status, count(*) AS n, count(*) - count(apply_no) AS keyless,
       coalesce(sum(entries) FILTER (status = 'valid'), 0)::BIGINT AS entries,
       coalesce(sum(nameless) FILTER (status = 'valid'), 0)::BIGINT AS nameless,
       coalesce(sum(untimed) FILTER (status = 'valid'), 0)::BIGINT AS untimed
FROM lists GROUP BY source, status
"""

ENCODE_WITH_SAVED_VOCAB_SQL = (
    f"{WITH_SAVED_ENCODING} SELECT apply_no, app_name_encoded FROM encoded"
)

PREPROCESS_APP_LISTS_SQL = f"{WITH_NEW_ENCODING} SELECT apply_no, names AS app_name, app_name_encoded FROM encoded"

PREPROCESS_FROM_COMMAND_LINE_SQL = f"""
{WITH_LISTS}, {build_vocabulary_cte(3, 500, "source <> 'uploads_extra'")}, {ENCODED_CTE}
SELECT apply_no, app_name_encoded FROM encoded WHERE source <> 'uploads_extra'
"""

UPSERT_ENCODED_STORE_SQL = f"""{WITH_SAVED_ENCODING}
SELECT apply_no, uploaded_at::DATE AS uploaded_on, app_name_encoded FROM encoded WHERE apply_no IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY apply_no ORDER BY uploaded_at DESC NULLS LAST, text DESC NULLS LAST) = 1
"""
