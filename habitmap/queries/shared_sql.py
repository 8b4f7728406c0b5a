"""DuckDB SQL fragments shared by the `*_sql` modules. They favor readability over performance."""

from collections.abc import Sequence

from habitmap.schemas import DAY_SLOTS, MEASURES

MEASURE_LIST = ", ".join(MEASURES)
DECIMAL_PATTERN = r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?"


def for_each_measure(template: str, separator: str = ", ") -> str:
    """Render the template for each measure, replacing `{m}` with its name, and join the results."""
    return separator.join(template.replace("{m}", name) for name in MEASURES)


def known(value: str) -> str:
    """Build SQL that casts a number to double and converts NaN to null."""
    return f"CASE WHEN NOT isnan({value}::DOUBLE) THEN {value}::DOUBLE END"


def parse_integer(text: str) -> str:
    return (
        f"CASE WHEN regexp_full_match({text}, ' *[+-]?[0-9]+ *') "
        f"THEN try_cast(trim({text}, ' ') AS BIGINT) END"
    )


def parse_decimal(text: str) -> str:
    number = f"try_cast(trim({text}, ' ') AS DOUBLE)"
    return (
        f"CASE WHEN regexp_full_match({text}, ' *{DECIMAL_PATTERN} *') AND isfinite({number}) "
        f"THEN {number} END"
    )


def is_valid_vector(column: str, dimension: int = 12) -> str:
    finite_values = f"list_filter({column}, lambda x: isfinite(x))"
    return f"coalesce(len({column}) = {dimension} AND len({finite_values}) = {dimension}, false)"


def squared_differences(left: str, right: str) -> str:
    return f"list_transform(list_zip({left}, {right}), lambda p: (p[1] - p[2]) * (p[1] - p[2]))"


def squared_distance(left: str, right: str) -> str:
    return f"list_sum({squared_differences(left, right)})"


def unpivot_measures(table: str, keys: str = "") -> str:
    """Build SQL that unpivots the measures into `feature` and `value`, converting NaN to null."""
    return for_each_measure(
        f"SELECT {keys} '{{m}}' AS feature, {known('{m}')} AS value FROM {table}",
        " UNION ALL ",
    )


def fences(table: str, group_keys: Sequence[str] = ("feature",)) -> str:
    """Build SQL for the midpoint quartiles and IQR fences of `value` per group, ignoring nulls."""
    quartiles = ", ".join(
        f"(v[floor({q} * (len(v) - 1))::BIGINT + 1] + v[ceil({q} * (len(v) - 1))::BIGINT + 1]) / 2"
        f" AS {name}"
        for name, q in (("q1", 0.25), ("med", 0.5), ("q3", 0.75))
    )
    return f"""
        SELECT {", ".join(group_keys)}, len(v) AS n, {quartiles},
            q1 - 1.5 * (q3 - q1) AS lo, q3 + 1.5 * (q3 - q1) AS hi
        FROM (
            SELECT {", ".join(group_keys)}, list_sort(list(value::DOUBLE)) AS v
            FROM {table} WHERE value IS NOT NULL GROUP BY ALL
        )"""


def outside(value: str, feature: str) -> str:
    """Build an outlier predicate using the feature's bounds in the `fences` relation."""
    lo, hi = (
        f"(SELECT {bound} FROM fences WHERE feature = '{feature}')"
        for bound in ("lo", "hi")
    )
    return f"coalesce(NOT isnan({value}::DOUBLE) AND ({value} < {lo} OR {value} > {hi}), false)"


def assign_nearest_center(vectors: str, center_set: str = "main") -> str:
    """Build SQL that assigns each valid vector to its nearest center. `vector_id` must be unique."""
    return f"""
        SELECT v.*, center_id, center, {squared_distance("features", "center")} AS dist
        FROM {vectors} v, given_centers
        WHERE center_set = '{center_set}' AND {is_valid_vector("features")} AND {is_valid_vector("center")}
        QUALIFY row_number() OVER (PARTITION BY vector_id ORDER BY dist, center_id) = 1"""


def latest_cells(table: str) -> str:
    return f"""
        SELECT decode(row_key) AS row_key, decode(qualifier) AS qualifier, written_at,
            cell_value IS NOT NULL AS live, try(decode(cell_value)) AS text,
            {parse_integer("text")} AS value
        FROM {table}
        QUALIFY row_number() OVER (PARTITION BY row_key, qualifier ORDER BY written_at DESC) = 1"""


FEATURES = f"unnest({list(MEASURES)}) AS features(feature)"
CELL_MEASURES = for_each_measure("max(value) FILTER (qualifier = 'login:{m}') AS {m}")
CLEANED_MEASURES = for_each_measure(
    f"CASE WHEN {outside('r.{m}', '{m}')} THEN (SELECT med FROM fences WHERE feature = '{{m}}') "
    f"ELSE {known('r.{m}')} END AS {{m}}"
)
DISTANCE_STATS = """
    min(dist) AS min, max(dist) AS max, avg(dist) AS mean, count(*) AS density"""
SLOT_MEANS = ", ".join(f"avg(features[{slot}])" for slot in range(1, DAY_SLOTS + 1))
THRESHOLD = "1.5 * avg(dist) + max(dist)"

HISTORY_FENCES = f"""
    history_values AS ({unpivot_measures("login_activity")}),
    fences AS MATERIALIZED ({fences("history_values")})"""

ASSIGNED = f"""
    history AS ({assign_nearest_center("day_vectors")}),
    feed AS ({assign_nearest_center("(SELECT DISTINCT * FROM vector_feed)")}),
    thresholds AS (
        SELECT center_id, {THRESHOLD} AS threshold FROM history GROUP BY 1 HAVING count(*) >= 10
    ),
    scored AS (SELECT * FROM feed LEFT JOIN thresholds USING (center_id))"""

_WELL_FORMED = "({m} IS NOT NULL OR coalesce({m}_text, '') IN ('', 'NaN'))"

EXPORT_LINES = f"""
    split AS (
        SELECT *, list_transform(string_split(line, ','), lambda f: trim(f, ' ')) AS fields
        FROM login_csv_lines
    ),
    headers AS (
        SELECT file_name, min(line_no) AS header_no, arg_min(fields, line_no) AS header
        FROM split GROUP BY 1
    ),
    texts AS (
        SELECT *, len(fields) = len(header) AS fits,
            fields[list_position(header, 'Date')] AS date_text,
            fields[list_position(header, 'account_id')] AS account_id_text,
            {for_each_measure("fields[list_position(header, '{m}')] AS {m}_text")}
        FROM split JOIN headers USING (file_name) WHERE line_no > header_no
    ),
    data_lines AS (
        SELECT *,
            CASE
                WHEN contains(date_text, '0000') THEN NULL
                WHEN regexp_full_match(date_text, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}')
                    THEN try_strptime(date_text, '%Y-%m-%d')
                WHEN regexp_full_match(date_text, '[0-9]{{2}}-[0-9]{{2}}-[0-9]{{4}}')
                    THEN try_strptime(date_text, '%d-%m-%Y')
            END::DATE AS login_date,
            {parse_integer("account_id_text")} AS account_id,
            {for_each_measure(parse_decimal("{m}_text") + " AS {m}")}
        FROM texts
    ),
    accepted AS (
        SELECT file_name, login_date, account_id, {MEASURE_LIST}
        FROM data_lines
        WHERE fits AND login_date IS NOT NULL
            AND {_WELL_FORMED.format(m="account_id")} AND {for_each_measure(_WELL_FORMED, " AND ")}
    )"""

PUBLISHED = rf"""
    published_texts AS (
        SELECT row_key,
            max(text) FILTER (qualifier = 'cluster_info:CLUSTER_ID') AS id_text,
            max(text) FILTER (qualifier = 'cluster_info:MAX_DIST') AS max_text,
            max(text) FILTER (qualifier = 'cluster_info:MIN_DIST') AS min_text,
            max(text) FILTER (qualifier = 'cluster_info:MEAN_DIST') AS mean_text,
            max(text) FILTER (qualifier = 'cluster_info:CLUSTER_CENTER') AS center_text,
            max(text) FILTER (qualifier = 'cluster_info:CLUSTER_DENSITY') AS density_text,
            max(text) FILTER (qualifier = 'cluster_info:THRESHOLD') AS threshold_text
        FROM ({latest_cells("cluster_cells")}) WHERE live GROUP BY 1
    ),
    center_numbers AS (
        SELECT *, list_transform(
            regexp_extract_all(regexp_extract(center_text, '(?s)^\s*\[(.*)\]\s*$', 1), '\S+'),
            lambda word: {parse_decimal("word")}
        ) AS numbers
        FROM published_texts
    ),
    published AS (
        SELECT row_key, {parse_integer("id_text")} AS cluster_id, {parse_decimal("max_text")} AS max_dist,
            {parse_decimal("min_text")} AS min_dist, {parse_decimal("mean_text")} AS mean_dist,
            CASE WHEN len(numbers) > 0 AND list_count(numbers) = len(numbers) THEN numbers END
                AS cluster_center,
            {parse_integer("density_text")} AS cluster_density, {parse_decimal("threshold_text")} AS threshold
        FROM center_numbers
    )"""
