"""DuckDB SQL equivalents of the `loading` queries."""

from habitmap.operators.features import EVENT_TYPES
from habitmap.queries.shared_sql import (
    CELL_MEASURES,
    DECIMAL_PATTERN,
    EXPORT_LINES,
    MEASURE_LIST,
    for_each_measure,
    parse_integer,
    latest_cells,
)
from habitmap.schemas import COUNT_MEASURES, MEASURES
from habitmap.sources.csv_exports import EXPORT_COLUMNS

ACCEPTED_LINES = f"WITH {EXPORT_LINES} SELECT * FROM accepted"

FILE_AUDIT = f"""
    WITH {EXPORT_LINES}
    SELECT file_name,
        list_filter({list(EXPORT_COLUMNS)}, lambda c: NOT list_contains(h.header, c))
            AS missing_columns,
        list_filter(h.header, lambda c: NOT list_contains({list(EXPORT_COLUMNS)}, c))
            AS unknown_columns,
        count(line) AS data_lines,
        count(line) - count(DISTINCT line) AS repeated_lines,
        count(*) FILTER (NOT fits) AS wrong_width,
        count(*) FILTER (fits AND login_date IS NULL) AS bad_dates,
        count(*) FILTER (fits AND ({for_each_measure("{m} IS NULL", " OR ")})) AS incomplete_lines
    FROM headers h LEFT JOIN data_lines USING (file_name)
    GROUP BY 1, 2, 3"""

INFERRED_COLUMNS = f"""
    WITH {EXPORT_LINES},
    columns AS (
        SELECT file_name, generate_subscripts(header, 1)::INT AS position,
            unnest(header) AS column_name
        FROM headers
    ),
    filled AS (
        SELECT * FROM (
            SELECT file_name, generate_subscripts(fields, 1) AS position, unnest(fields) AS field
            FROM texts WHERE fits
        ) WHERE field <> ''
    )
    SELECT file_name, columns.position, column_name, count(field) AS filled_fields,
        CASE
            WHEN count(field) = 0 THEN 'string'
            WHEN bool_and(try_cast({parse_integer("field")} AS INT) IS NOT NULL) THEN 'int'
            WHEN bool_and({parse_integer("field")} IS NOT NULL) THEN 'bigint'
            WHEN bool_and(regexp_full_match(field, '{DECIMAL_PATTERN}|NaN|-?Infinity'))
                THEN 'double'
            WHEN bool_and(
                regexp_full_match(field, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}')
                AND NOT starts_with(field, '0000') AND try_cast(field AS DATE) IS NOT NULL
            ) THEN 'date'
            ELSE 'string'
        END AS inferred_type,
        inferred_type IN ('int', 'bigint', 'double') AND column_name NOT IN ('Date', 'account_id')
            AS is_feature
    FROM columns LEFT JOIN filled USING (file_name, position)
    GROUP BY 1, 2, 3"""

WIDE_CELLS = f"""
    SELECT row_key, {CELL_MEASURES},
        count(*) FILTER (qualifier NOT IN ({for_each_measure("'login:{m}'")})) AS other_cells,
        count(*) FILTER (value IS NULL) AS bad_cells
    FROM ({latest_cells("login_cells")}) WHERE live GROUP BY 1"""

QUALIFIER_STATS = f"""
    WITH latest AS ({latest_cells("login_cells")}),
    versions AS (
        SELECT decode(qualifier) AS qualifier, count(DISTINCT (row_key, written_at)) AS versions
        FROM login_cells GROUP BY 1
    )
    SELECT qualifier,
        CASE WHEN contains(qualifier, ':') THEN split_part(qualifier, ':', 1) END AS family,
        versions,
        count(*) FILTER (live) AS live_cells,
        count(*) FILTER (NOT live) AS deleted_cells,
        count(*) FILTER (live AND value IS NULL) AS bad_cells,
        live_cells / nullif((SELECT count(DISTINCT row_key) FROM latest WHERE live), 0) AS coverage,
        min(value) AS min_value,
        max(value) AS max_value
    FROM latest JOIN versions USING (qualifier) GROUP BY 1, 2, 3"""

_INTEGER_MEASURES = " UNION ALL ".join(
    f"SELECT record_id, 'login:{name}' AS qualifier, "
    f"{name if name in COUNT_MEASURES else f'try_cast(round({name}) AS BIGINT)'} AS whole "
    "FROM login_activity"
    for name in MEASURES
)
ACTIVITY_AS_CELLS = f"""
    SELECT record_id::VARCHAR AS row_key, qualifier, whole::VARCHAR AS cell_value
    FROM ({_INTEGER_MEASURES}) WHERE whole IS NOT NULL"""

UNIONED_SOURCES = f"""
    SELECT 'activity' AS source, record_id::VARCHAR AS source_key, account_id, login_date,
        {for_each_measure("{m}::DOUBLE AS {m}")}, NULL::DOUBLE AS badge_swipes
    FROM login_activity
    UNION ALL
    SELECT 'cells', row_key, NULL, NULL, {CELL_MEASURES},
        max(value) FILTER (qualifier = 'login:badge.swipes')
    FROM ({latest_cells("login_cells")}) WHERE live GROUP BY row_key"""

MERGED_HISTORY = f"""
    SELECT record_id, account_id, workstation, login_date, {MEASURE_LIST}, 'kept' AS origin
    FROM login_activity ANTI JOIN login_arrivals USING (record_id)
    UNION ALL
    SELECT record_id, account_id, workstation, login_date, {MEASURE_LIST},
        if(record_id IN (SELECT record_id FROM login_activity), 'updated', 'inserted')
    FROM login_arrivals
    QUALIFY
        row_number() OVER (PARTITION BY record_id ORDER BY sent_at DESC, delivery_id DESC) = 1"""

_EVENT_TOTALS = ", ".join(
    f"count(*) FILTER (event_type = '{event_type}') AS {event_type}_count, "
    f"coalesce(sum(value) FILTER (event_type = '{event_type}' AND isfinite(value)), 0) AS {event_type}_sum"
    for event_type in EVENT_TYPES
)
USER_DAY_FEATURES = f"""
    SELECT user_id, ts::DATE AS event_date, {_EVENT_TOTALS},
        count(*) FILTER (event_type IS NULL OR event_type NOT IN {EVENT_TYPES}) AS other_count
    FROM events WHERE user_id IS NOT NULL AND ts IS NOT NULL GROUP BY 1, 2"""

FAMILY_ROWS = f"""
    WITH live AS (
        SELECT *, if(contains(qualifier, ':'), split_part(qualifier, ':', 1), '') AS family
        FROM ({latest_cells("login_cells")}) WHERE live
    ),
    widths AS (SELECT family, count(DISTINCT qualifier)::INT AS width FROM live GROUP BY 1)
    SELECT family, row_key, width,
        coalesce(list(qualifier ORDER BY qualifier) FILTER (value IS NOT NULL), []) AS qualifiers,
        coalesce(list(value ORDER BY qualifier) FILTER (value IS NOT NULL), []) AS cell_values
    FROM live JOIN widths USING (family) GROUP BY 1, 2, 3"""
