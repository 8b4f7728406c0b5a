"""DuckDB reference SQL for the `profiles` queries."""

from habitmap.queries.shared_sql import (
    ASSIGNED,
    DISTANCE_STATS,
    PUBLISHED,
    SLOT_MEANS,
    THRESHOLD,
    is_valid_vector,
    assign_nearest_center,
    squared_distance,
)
from habitmap.sources.profile_cells import PUBLISHED_VALUES

CLUSTER_PROFILE = f"""
    WITH {ASSIGNED}
    SELECT center_id, {DISTANCE_STATS}, center, {THRESHOLD} AS threshold
    FROM history GROUP BY center_id, center HAVING count(*) >= 10"""

DENSE_MEMBERS = f"""
    WITH {ASSIGNED}
    SELECT vector_id, account_id, login_date, center_id, center,
        count(*) OVER (PARTITION BY center_id) AS density, sqrt(dist) AS dist
    FROM history QUALIFY density >= 10"""

PUBLISHED_PROFILE = f"""
    WITH {PUBLISHED}
    SELECT *, {" AND ".join(f"{name} IS NOT NULL" for name in PUBLISHED_VALUES)} AS complete
    FROM published"""

REPUBLISHED_PROFILE = f"""
    WITH {ASSIGNED}, {PUBLISHED},
    fresh AS (
        SELECT (row_number() OVER (ORDER BY center_id) - 1)::VARCHAR AS row_key, true AS rewritten,
            center_id AS cluster_id, max(sqrt(dist)) AS max_dist, min(sqrt(dist)) AS min_dist,
            avg(sqrt(dist)) AS mean_dist, center AS cluster_center, count(*) AS cluster_density,
            1.5 * mean_dist + max_dist AS threshold
        FROM history GROUP BY center_id, center HAVING count(*) >= 10
    )
    SELECT * FROM fresh
    UNION ALL BY NAME
    SELECT *, false AS rewritten FROM published ANTI JOIN fresh USING (row_key)"""

MERGED_PROFILE = f"""
    WITH {ASSIGNED},
    pooled AS (
        SELECT center_id, dist, false AS is_new FROM history
        UNION ALL SELECT center_id, dist, true FROM feed
    )
    SELECT center_id, {DISTANCE_STATS}, {THRESHOLD} AS threshold,
        count(*) FILTER (is_new) AS added, any_value(thresholds.threshold) AS old_threshold
    FROM pooled LEFT JOIN thresholds USING (center_id) GROUP BY 1 HAVING count(*) >= 10"""

ACCOUNT_PROFILES = f"""
    WITH {ASSIGNED}
    SELECT account_id, center_id, {DISTANCE_STATS}, {THRESHOLD} AS threshold,
        count(*) / sum(count(*)) OVER (PARTITION BY account_id) AS share,
        max(login_date) AS last_date
    FROM history WHERE account_id IS NOT NULL GROUP BY 1, 2 QUALIFY density >= 10"""

CLUSTER_OVERLAP = f"""
    WITH a AS MATERIALIZED ({assign_nearest_center("day_vectors")}),
    b AS MATERIALIZED ({assign_nearest_center("day_vectors", "k8")}),
    pairs AS (
        SELECT a.center_id AS old_id, b.center_id AS new_id, count(*) AS members,
            sum(count(*)) OVER (PARTITION BY a.center_id) AS old_size,
            sum(count(*)) OVER (PARTITION BY b.center_id) AS new_size
        FROM a JOIN b USING (vector_id)
        GROUP BY 1, 2
    )
    SELECT old_id, new_id, members, members / old_size AS old_share,
        members / new_size AS new_share, members / (old_size + new_size - members) AS jaccard,
        row_number() OVER (PARTITION BY old_id ORDER BY members DESC, new_id) = 1 AS best_match
    FROM pairs"""

WEEKLY_DRIFT = f"""
    WITH {ASSIGNED},
    weekly AS (
        SELECT date_trunc('week', login_date)::DATE AS week_start, center_id, count(*) AS size,
            [{SLOT_MEANS}] AS mean
        FROM feed WHERE login_date IS NOT NULL GROUP BY 1, 2
    ),
    usual AS (SELECT center_id, count(*) AS size, [{SLOT_MEANS}] AS mean FROM history GROUP BY 1),
    grid AS (
        SELECT week_start, total, center_id
        FROM (SELECT week_start, sum(size) AS total FROM weekly GROUP BY 1), given_centers
        WHERE center_set = 'main' AND {is_valid_vector("center")}
    )
    SELECT week_start, center_id, coalesce(weekly.size, 0) AS members, members / total AS share,
        coalesce(usual.size, 0) / (SELECT sum(size) FROM usual) AS history_share,
        sqrt({squared_distance("weekly.mean", "usual.mean")}) AS mean_shift
    FROM grid LEFT JOIN weekly USING (week_start, center_id) LEFT JOIN usual USING (center_id)"""

HABIT_SHIFTS = f"""
    WITH {ASSIGNED},
    earlier AS (SELECT account_id, center_id, count(*) AS size FROM history GROUP BY ALL),
    recent AS (SELECT account_id, center_id, count(*) AS size FROM feed GROUP BY ALL),
    counts AS (
        SELECT account_id, center_id, coalesce(earlier.size, 0) AS a, coalesce(recent.size, 0) AS b,
            sum(a) OVER (PARTITION BY account_id)::BIGINT AS history_vectors,
            sum(b) OVER (PARTITION BY account_id)::BIGINT AS recent_vectors
        FROM earlier FULL JOIN recent USING (account_id, center_id)
    )
    SELECT account_id, history_vectors, recent_vectors,
        1 - sum(least(a / history_vectors, b / recent_vectors)) AS shift,
        coalesce(sum(b) FILTER (a = 0), 0)::BIGINT AS unfamiliar,
        first(center_id ORDER BY a DESC, center_id) AS usual_center_id,
        first(center_id ORDER BY b DESC, center_id) AS recent_center_id
    FROM counts
    WHERE account_id IS NOT NULL AND history_vectors >= 10 AND recent_vectors >= 10
    GROUP BY ALL"""
