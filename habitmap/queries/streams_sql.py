"""DuckDB reference SQL for the `streams` queries whose results do not depend on batch boundaries."""

from habitmap.queries.shared_sql import (
    ASSIGNED,
    CELL_MEASURES,
    DISTANCE_STATS,
    EXPORT_LINES,
    HISTORY_FENCES,
    THRESHOLD,
    for_each_measure,
    latest_cells,
    unpivot_measures,
)

DAILY_TOTALS = f"""
    WITH {EXPORT_LINES}
    SELECT login_date, count(*) AS lines, {for_each_measure("sum({m}) AS {m}")}
    FROM accepted GROUP BY 1"""

WIDE_ROWS = f"""
    SELECT row_key, {CELL_MEASURES}, count(*) FILTER (live) AS live_cells,
        max(written_at) AS last_written
    FROM ({latest_cells("login_cells")}) GROUP BY 1 HAVING live_cells > 0"""

DAILY_OUTLIER_COUNTS = f"""
    WITH {HISTORY_FENCES},
    deliveries AS (SELECT DISTINCT * FROM login_arrivals)
    SELECT make_timestamp(epoch_us(sent_at))::DATE AS sent_date, feature, count(*) AS deliveries,
        count(*) FILTER (value IS NULL) AS missing,
        count(*) FILTER (value < lo) AS below,
        count(*) FILTER (value > hi) AS above
    FROM ({unpivot_measures("deliveries", "sent_at,")}) LEFT JOIN fences USING (feature) GROUP BY 1, 2"""

ALERTS = f"""
    WITH {ASSIGNED}
    SELECT vector_id, if(threshold IS NULL, 'low_density', 'anomaly') AS reason, account_id,
        login_date, sent_at, account_name, department, center_id, dist, threshold
    FROM scored LEFT JOIN accounts USING (account_id)
    WHERE threshold IS NULL OR dist > threshold"""

WINDOW_PROFILES = f"""
    WITH {ASSIGNED}
    SELECT login_date - back::INT AS window_start, center_id, {DISTANCE_STATS},
        {THRESHOLD} AS threshold
    FROM feed, range(7) steps(back)
    WHERE login_date IS NOT NULL GROUP BY 1, 2 HAVING count(*) >= 10"""
