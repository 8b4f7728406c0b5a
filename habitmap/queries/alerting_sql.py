"""DuckDB SQL equivalents of the `alerting` queries."""

from habitmap.queries.shared_sql import (
    ASSIGNED,
    PUBLISHED,
    THRESHOLD,
    is_valid_vector,
    squared_distance,
    squared_differences,
)

_STATUS_CASES = """
    WHEN threshold IS NULL THEN 'low_density' WHEN dist > threshold THEN 'anomaly' ELSE 'normal'"""

SCORED_FEED = f"""
    WITH {ASSIGNED}
    SELECT vector_id, v.account_id, v.login_date, center_id, dist, threshold,
        CASE WHEN NOT {is_valid_vector("v.features")} THEN 'invalid' {_STATUS_CASES} END AS status
    FROM (SELECT DISTINCT * FROM vector_feed) v LEFT JOIN scored USING (vector_id)"""

SCORED_BY_PUBLISHED_PROFILE = f"""
    WITH {PUBLISHED}
    SELECT vector_id, account_id, row_key,
        sqrt({squared_distance("features", "cluster_center")}) AS dist, threshold,
        dist > threshold AS is_anomaly
    FROM (SELECT DISTINCT * FROM vector_feed), published
    WHERE {is_valid_vector("features")} AND {is_valid_vector("cluster_center")} AND threshold IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY vector_id ORDER BY dist, row_key) = 1"""

SCORED_BY_ACCOUNT = f"""
    WITH {ASSIGNED},
    own AS (
        SELECT account_id, center_id, {THRESHOLD} AS own_threshold
        FROM history GROUP BY 1, 2 HAVING count(*) >= 10
    ),
    judged AS (
        SELECT vector_id, account_id, center_id, dist,
            CASE
                WHEN own_threshold IS NOT NULL THEN 'account'
                WHEN scored.threshold IS NOT NULL THEN 'cluster'
                ELSE 'none'
            END AS basis,
            coalesce(own_threshold, scored.threshold) AS threshold
        FROM scored LEFT JOIN own USING (account_id, center_id)
    )
    SELECT *, CASE {_STATUS_CASES} END AS status FROM judged"""

ALERT_VOLUME_GRID = f"""
    WITH {ASSIGNED},
    stats AS (
        SELECT center_id, avg(dist) AS mean, max(dist) AS max, count(*) AS density
        FROM history GROUP BY 1
    ),
    grid AS (
        SELECT alpha::DOUBLE AS alpha, valid_density
        FROM unnest([0, 0.5, 1, 1.5, 2, 3]) a(alpha), unnest([1, 10, 100, 1000]) d(valid_density)
    )
    SELECT alpha, valid_density,
        (SELECT count(*) FROM stats WHERE density >= valid_density) AS dense_clusters,
        count(dist) FILTER (coalesce(density, 0) < valid_density) AS low_density,
        count(dist) FILTER (density >= valid_density AND dist > alpha * mean + max) AS anomalies,
        count(dist) - low_density - anomalies AS normal
    FROM grid LEFT JOIN (FROM feed LEFT JOIN stats USING (center_id)) ON true
    GROUP BY 1, 2"""

DAILY_BACKTEST = f"""
    WITH {ASSIGNED},
    pooled AS (
        SELECT login_date, center_id, dist FROM history WHERE login_date IS NOT NULL
        UNION ALL SELECT login_date, center_id, dist FROM feed WHERE login_date IS NOT NULL
    ),
    windows AS (
        SELECT days.login_date, days.center_id, count(dist) AS window_members,
            CASE WHEN count(dist) >= 10 THEN {THRESHOLD} END AS threshold
        FROM (SELECT DISTINCT login_date, center_id FROM pooled) days
        LEFT JOIN pooled ON pooled.center_id = days.center_id
            AND pooled.login_date BETWEEN days.login_date - 28 AND days.login_date - 1
        GROUP BY 1, 2
    )
    SELECT login_date, center_id, count(*) AS members, window_members, threshold,
        CASE WHEN threshold IS NOT NULL THEN count(*) FILTER (dist > threshold) END AS anomalies
    FROM pooled JOIN windows USING (login_date, center_id)
    GROUP BY login_date, center_id, window_members, threshold"""

TOP_DAILY_ANOMALIES = f"""
    WITH {ASSIGNED},
    anomalies AS (
        SELECT *, dist - threshold AS excess, {squared_differences("features", "center")} AS gaps
        FROM scored WHERE dist > threshold AND login_date IS NOT NULL
    )
    SELECT login_date,
        row_number() OVER (PARTITION BY login_date ORDER BY excess DESC, vector_id)::INT
            AS position,
        vector_id, account_id, center_id, excess,
        list_position(gaps, list_max(gaps)) AS top_slot, list_max(gaps) / dist AS slot_share
    FROM anomalies QUALIFY position <= 10"""

DEPARTMENT_RATES = f"""
    WITH {ASSIGNED}
    SELECT coalesce(department, 'unknown') AS department,
        date_trunc('week', login_date)::DATE AS week_start,
        count(*) AS scored,
        count(*) FILTER (threshold IS NULL) AS low_density,
        count(*) FILTER (dist > threshold) AS anomalies,
        anomalies / count(*) AS anomaly_rate,
        count(DISTINCT account_id) FILTER (dist > threshold) AS flagged_accounts
    FROM scored LEFT JOIN accounts USING (account_id)
    WHERE login_date IS NOT NULL GROUP BY 1, 2"""

EPISODES = f"""
    WITH {ASSIGNED},
    days AS (
        SELECT account_id, login_date, count(*) AS found, max(dist - threshold) AS excess,
            lag(login_date) OVER (PARTITION BY account_id ORDER BY login_date)
                IS DISTINCT FROM login_date - 1 AS opens
        FROM scored WHERE dist > threshold AND account_id IS NOT NULL AND login_date IS NOT NULL
        GROUP BY 1, 2
    ),
    runs AS (
        SELECT *, sum(opens::INT) OVER (PARTITION BY account_id ORDER BY login_date) AS run
        FROM days
    )
    SELECT account_id, min(login_date) AS first_date, max(login_date) AS last_date,
        count(*)::INT AS days, sum(found)::BIGINT AS anomalies, max(excess) AS max_excess
    FROM runs GROUP BY account_id, run"""

NEAREST_PRECEDENTS = f"""
    WITH {ASSIGNED},
    pairs AS (
        SELECT a.vector_id, d.vector_id AS precedent_id, d.account_id AS precedent_account_id,
            d.login_date AS precedent_date,
            sqrt({squared_distance("a.features", "d.features")}) AS dist
        FROM scored a, day_vectors d
        WHERE (a.threshold IS NULL OR a.dist > a.threshold) AND {is_valid_vector("d.features")}
    )
    SELECT vector_id,
        (row_number() OVER (PARTITION BY vector_id ORDER BY dist, precedent_id))::INT AS position,
        * EXCLUDE (vector_id)
    FROM pairs QUALIFY position <= 5"""
