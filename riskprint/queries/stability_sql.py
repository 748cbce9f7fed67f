"""DuckDB reference SQL for the exact score distribution queries."""

CUTOFF = "TIMESTAMP '2026-03-01'"
LIVE_SCORES_CTE = "live AS (SELECT DISTINCT * FROM score_log WHERE isfinite(probs))"


def build_deciles_query(relation: str, group_cols: str) -> str:
    """Build a query for each group's ``decile`` (0 to 10) and ``score`` over the ``value`` column of ``relation``."""
    return f"""
SELECT {group_cols}, decile::INT AS decile, low + (high - low) * (scaled % 10 / 10) AS score FROM (
    SELECT {group_cols}, decile, (len(sorted) - 1) * decile AS scaled,
           sorted[scaled // 10 + 1] AS low, sorted[(scaled + 9) // 10 + 1] AS high
    FROM (SELECT *, unnest(range(11)) AS decile
          FROM (SELECT {group_cols}, list(value ORDER BY value) AS sorted FROM {relation} GROUP BY ALL))
)"""


def edges(relation: str, group_cols: str) -> str:
    """Build a query that collects each group's nine inner deciles into the list column ``edges``."""
    return f"SELECT {group_cols}, list(score) AS edges FROM ({build_deciles_query(relation, group_cols)}) WHERE decile BETWEEN 1 AND 9 GROUP BY ALL"


def stability(join_keys: str, group_cols: str | None = None) -> str:
    """Build the ``stability`` CTE: PSI of ``actual`` per ``group_cols``, joined to ``expected`` on ``join_keys``."""
    group_cols = group_cols or join_keys

    def build_bin_shares_query(relation: str, keys: str) -> str:
        return f"""
    SELECT {keys}, list_transform(range(10),
           lambda bin: greatest(len(list_filter(bins, lambda own: own = bin)) / len(bins), 1e-6)) AS shares
    FROM (
        SELECT {keys}, list(len(list_filter(edges, lambda edge: edge <= value))) AS bins
        FROM {relation} JOIN bin_edges USING ({join_keys}) GROUP BY {keys}
    )"""

    return f"""
bin_edges AS ({edges("expected", join_keys)}),
stability AS (
    SELECT {group_cols}, list_sum(list_transform(list_zip(e.shares, a.shares),
           lambda s: (s[2] - s[1]) * ln(s[2] / s[1]))) AS psi
    FROM ({build_bin_shares_query("expected", join_keys)}) e JOIN ({build_bin_shares_query("actual", group_cols)}) a USING ({join_keys})
)"""


BACKTEST_VALUES_CTE = "scores AS (SELECT model_name, apply_time, probs AS value FROM backtest_scores WHERE isfinite(probs))"

SCORE_QUANTILES_SQL = (
    f"WITH {BACKTEST_VALUES_CTE} {build_deciles_query('scores', 'model_name')}"
)

SCORE_HISTOGRAM_SQL = f"""
WITH {BACKTEST_VALUES_CTE},
counts AS (
    SELECT model_name, len(list_filter(range(1, 10), lambda tenth: tenth / 10 <= value)) AS bin_no, count(*) AS n
    FROM scores GROUP BY ALL
)
SELECT model_name, bin_no::INT AS bin_no, coalesce(n, 0) AS n, coalesce(n, 0) / total AS share
FROM (SELECT *, unnest(range(10)) AS bin_no FROM (SELECT model_name, count(*) AS total FROM scores GROUP BY ALL))
LEFT JOIN counts USING (model_name, bin_no)
"""

SCORE_PSI_SQL = f"""
WITH {BACKTEST_VALUES_CTE},
expected AS (FROM scores WHERE apply_time < {CUTOFF}), actual AS (FROM scores WHERE apply_time >= {CUTOFF}),
{stability("model_name")}
SELECT model_name, count(*) FILTER (apply_time < {CUTOFF}) AS n_expected,
       count(*) FILTER (apply_time >= {CUTOFF}) AS n_actual, psi
FROM scores LEFT JOIN stability USING (model_name) WHERE apply_time IS NOT NULL GROUP BY ALL
"""

MONTHLY_SCORE_PSI_SQL = f"""
WITH {LIVE_SCORES_CTE},
actual AS (SELECT model_name, strftime(scored_at, '%Y-%m') AS month, probs AS value FROM live),
expected AS (SELECT model_name, strftime(scored_at + INTERVAL 1 MONTH, '%Y-%m') AS month, probs AS value FROM live),
{stability("model_name, month")}
SELECT model_name, month, count(*) AS n, avg(value) AS mean_probs, psi
FROM actual LEFT JOIN stability USING (model_name, month) GROUP BY ALL
"""
