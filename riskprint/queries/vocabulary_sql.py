"""DuckDB reference SQL for the vocabulary queries."""

from riskprint.queries.uploads_sql import (
    SAVED_VOCABULARY_CTE,
    WITH_LISTS,
    build_vocabulary_cte,
)

APP_COUNTS_SQL = f"""{WITH_LISTS}
SELECT app, count(*) AS occurrences, count(DISTINCT upload_no) AS lists, count(DISTINCT apply_no) AS applications
FROM listed WHERE app IS NOT NULL GROUP BY app
"""

BUILD_VOCABULARY_SQL = f"""{WITH_LISTS}, {build_vocabulary_cte()}
SELECT token, app, occurrences FROM vocabulary
UNION ALL VALUES (0, '[PAD]', NULL), (1, '[UNK]', NULL), (2, '[CLS]', NULL), (3, '[SEP]', NULL), (4, '[MASK]', NULL)
"""

VOCABULARY_CHANGES_SQL = f"""{WITH_LISTS}, {build_vocabulary_cte()}
SELECT app, saved.token::INT AS old_token, built.token AS new_token,
       CASE WHEN saved.token IS NULL THEN 'added' WHEN built.token IS NULL THEN 'dropped'
            WHEN saved.token = built.token THEN 'same' ELSE 'moved' END AS change,
       coalesce(counts.occurrences, 0) AS occurrences
FROM (FROM saved_vocab WHERE token >= 5) saved FULL JOIN vocabulary built USING (app) LEFT JOIN counts USING (app)
"""

VOCABULARY_COVERAGE_SWEEP_SQL = f"""{WITH_LISTS}, {build_vocabulary_cte(1, 50_000)}
SELECT min_count, max_size, count(token) AS apps, coalesce(sum(occurrences), 0)::BIGINT AS covered,
       coalesce(sum(occurrences), 0) / (SELECT nullif(count(*), 0) FROM listed) AS coverage
FROM (SELECT min_count, unnest([1000, 10000, 50000]) AS max_size FROM unnest([1, 20, 200, 1000]) minimum(min_count))
LEFT JOIN vocabulary ON occurrences >= min_count AND token < max_size
GROUP BY min_count, max_size
"""

UNKNOWN_SHARE_BY_MONTH_SQL = f"""{WITH_LISTS}, {SAVED_VOCABULARY_CTE},
months AS (
    SELECT strftime(uploaded_at, '%Y-%m') AS month, count(*) AS uploads, coalesce(sum(len(names)), 0)::BIGINT AS apps
    FROM lists WHERE uploaded_at IS NOT NULL GROUP BY ALL
), missed AS (
    SELECT month, sum(n)::BIGINT AS n, (list(app ORDER BY n DESC, app) FILTER (app IS NOT NULL))[1:5] AS leaders
    FROM (
        SELECT strftime(uploaded_at, '%Y-%m') AS month, app, count(*) AS n
        FROM listed ANTI JOIN vocabulary USING (app) GROUP BY ALL
    ) GROUP BY month
)
SELECT month, uploads, apps, coalesce(n, 0) AS unknown, coalesce(n, 0) / nullif(apps, 0) AS unknown_share,
       coalesce(leaders, []) AS top_unknown
FROM months LEFT JOIN missed USING (month)
"""

REENCODE_FOR_NEW_VOCAB_SQL = f"""{WITH_LISTS}, {build_vocabulary_cte()},
stored AS MATERIALIZED (SELECT row_number() OVER () AS list_no, * FROM encoded_lists),
carried AS (
    SELECT list_no, list(coalesce(built.token, 1) ORDER BY place) AS tokens,
           count(*) FILTER (old_token >= 5 AND built.token IS NULL) AS lost
    FROM (SELECT list_no, unnest(app_name_encoded) AS old_token, generate_subscripts(app_name_encoded, 1) AS place
          FROM stored)
    LEFT JOIN saved_vocab ON saved_vocab.token = old_token LEFT JOIN vocabulary built USING (app)
    GROUP BY list_no
)
SELECT apply_no, CASE WHEN app_name_encoded IS NOT NULL THEN coalesce(tokens, []) END AS app_name_encoded,
       coalesce(lost, 0)::INT AS lost
FROM stored LEFT JOIN carried USING (list_no)
"""
