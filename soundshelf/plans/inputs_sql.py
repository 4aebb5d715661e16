"""SQL fragments shared by the DuckDB reference queries."""

from collections.abc import Iterable, Sequence

from soundshelf.schema import MODEL_FEATURES, SONG_TYPES


def format_each(template: str, names: Iterable[str], separator: str = ", ") -> str:
    """Substitute each name for ``{0}`` in ``template`` and join the results with ``separator``."""
    return separator.join(template.format(name) for name in names)


def unpivot_features(table: str, columns: Sequence[str], keep: str = "") -> str:
    """Build SQL that unpivots to ``keep``, ``feature`` and ``value`` (null if non-finite)."""
    template = f"SELECT {keep and keep + ','} '{{0}}' AS feature, {FINITE_OR_NULL} AS value FROM {table}"
    return f"({format_each(template, columns, ' UNION ALL ')})"


def nullify_non_finite(table: str, columns: Sequence[str]) -> str:
    """Build SQL that replaces non-finite values in ``columns`` with null."""
    return f"(SELECT * REPLACE ({format_each(FINITE_OR_NULL + ' AS {0}', columns)}) FROM {table})"


def scaled(table: str, columns: Sequence[str], by: str | None = None) -> str:
    """Build SQL that min-max scales ``columns`` using ranges from ``by`` (default: ``table``)."""
    return f"""(
        SELECT t.* REPLACE ({format_each("({0} - lo_{0}) / nullif(hi_{0} - lo_{0}, 0) AS {0}", columns)})
        FROM {nullify_non_finite(table, columns)} t, (
            SELECT {format_each("min({0}) AS lo_{0}, max({0}) AS hi_{0}", columns)}
            FROM {nullify_non_finite(by or table, columns)}))"""


def capped(table: str, columns: Sequence[str], by: str | None = None) -> str:
    """Build SQL that caps outliers in ``columns`` at quantiles of ``by`` (default: ``table``)."""
    cap_template = """CASE
        WHEN {0} < q_{0}[2] - 1.5 * (q_{0}[3] - q_{0}[2]) - 1e-9 THEN q_{0}[1]
        WHEN {0} > q_{0}[3] + 1.5 * (q_{0}[3] - q_{0}[2]) + 1e-9 THEN q_{0}[4]
        ELSE {0} END AS {0}"""
    return f"""(
        SELECT t.* REPLACE ({format_each(cap_template, columns)})
        FROM {nullify_non_finite(table, columns)} t, (
            SELECT {format_each("quantile_cont({0}, [0.05, 0.25, 0.75, 0.95]) AS q_{0}", columns)}
            FROM {nullify_non_finite(by or table, columns)}))"""


def prepared(table: str, columns: Sequence[str], by: str | None = None) -> str:
    """Build SQL that min-max scales ``columns`` and then caps their outliers."""
    return capped(scaled(table, columns, by), columns, scaled(by or table, columns))


def box_plot_stats(table: str, by: str) -> str:
    """Build SQL for per-group box plot statistics of ``value``, ignoring nulls."""
    return f"""(
        WITH v AS (SELECT * FROM {table} WHERE value IS NOT NULL),
        q AS (
            SELECT {by}, count(*) AS n_values, avg(value) AS mean,
                quantile_cont(value, 0.05) AS p05, quantile_cont(value, 0.25) AS q1,
                quantile_cont(value, 0.5) AS median, quantile_cont(value, 0.75) AS q3,
                quantile_cont(value, 0.95) AS p95, q3 - q1 AS iqr,
                q1 - 1.5 * iqr AS lower_fence, q3 + 1.5 * iqr AS upper_fence
            FROM v GROUP BY {by}),
        sides AS (
            SELECT {by}, value, value < lower_fence - 1e-9 AS low,
                value > upper_fence + 1e-9 AS high
            FROM v JOIN q USING ({by}))
        SELECT * FROM q JOIN (
            SELECT {by}, count(*) FILTER (low) AS n_low, count(*) FILTER (high) AS n_high,
                count(*) FILTER (low OR high) AS n_outliers,
                min(value) FILTER (NOT low AND NOT high) AS lower_whisker,
                max(value) FILTER (NOT low AND NOT high) AS upper_whisker
            FROM sides GROUP BY {by}) USING ({by}))"""


def euclidean_distance(features: Sequence[str] = MODEL_FEATURES) -> str:
    """Build SQL for the Euclidean distance between the rows aliased ``s`` and ``c``."""
    return f"sqrt({format_each('(s.{0} - c.{0})::DOUBLE * (s.{0} - c.{0})', features, ' + ')})"


def nearest(
    seeds: str,
    candidates: str = "complete",
    distance: str = euclidean_distance(),
    among: str = "true",
    top_n: int = 5,
    decimals: int | None = None,
) -> str:
    """Build SQL for brute-force k-NN, returning ``seed_id``, ``rank``, ``id`` and ``distance``."""
    sort_key = "distance" if decimals is None else f"round(distance, {decimals})"
    join_clause = f"{candidates} c ON s.id <> c.id AND {among}"
    return f"""(
        WITH reach AS (
            SELECT s.id, list_max(min({distance}, {top_n})) + 1e-8 AS reach
            FROM {seeds} s JOIN {join_clause} GROUP BY s.id),
        bounded AS MATERIALIZED (SELECT * FROM {seeds} JOIN reach USING (id))
        SELECT seed_id,
            (row_number() OVER (PARTITION BY seed_id ORDER BY {sort_key}, id))::INT AS rank,
            id, distance
        FROM (
            SELECT s.id AS seed_id, c.id, {distance} AS distance, reach
            FROM bounded s JOIN {join_clause})
        WHERE distance <= reach QUALIFY rank <= {top_n})"""


def relevant(value: str, reference: str, percent: str = "10") -> str:
    """Build SQL that checks if a popularity is within a percentage tolerance of ``reference``."""
    return f"100 * {value} BETWEEN (100 - {percent}) * {reference} AND (100 + {percent}) * {reference}"


FINITE_OR_NULL = "CASE WHEN isfinite({0}::DOUBLE) THEN {0}::DOUBLE END"
DECADE = "(floor(year / 10)::BIGINT * 10)::VARCHAR || 's'"
SAME_SHELF = "s.cluster_shelf = c.cluster_shelf"
SONG_COLUMNS = format_each("{0}", [*SONG_TYPES, "cluster_shelf"])
IS_COMPLETE = (
    f"coalesce({format_each('isfinite({0}::DOUBLE)', MODEL_FEATURES, ' AND ')}, false)"
)
IS_REQUESTED = "id IN (SELECT song_id FROM song_requests)"

COMPLETE = (
    f"complete AS MATERIALIZED (SELECT DISTINCT * FROM songs WHERE {IS_COMPLETE})"
)

_ZSCORE = """CASE WHEN min({0}) OVER () = max({0}) OVER () THEN 0
    ELSE ({0} - avg({0}) OVER ()) / stddev_samp({0}) OVER () END AS {0}"""
STANDARDIZED_CTE = f"""{COMPLETE}, standardized AS MATERIALIZED (
    SELECT * REPLACE ({format_each(_ZSCORE, MODEL_FEATURES)}) FROM complete)"""

LATEST_UPDATES_CTE = """last_updates AS (
    SELECT * FROM song_updates
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY changed_at DESC, update_id DESC) = 1)"""

UPDATED_CTE = f"""{LATEST_UPDATES_CTE}, updated AS (
    SELECT DISTINCT {SONG_COLUMNS}, NULL::BIGINT AS update_id
    FROM songs ANTI JOIN last_updates USING (id)
    UNION ALL
    SELECT {SONG_COLUMNS}, update_id FROM last_updates WHERE NOT withdrawn)"""
