"""Pre-load data quality checks for CSV exports. Both take the output of `with_single_header`."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from habitmap.functions.dates import parse_iso_date
from habitmap.functions.numbers import INTEGER_PATTERN, is_decimal_text
from habitmap.operators.missing import is_complete
from habitmap.schemas import MEASURES
from habitmap.sources.csv_exports import (
    EXPORT_COLUMNS,
    KEY_COLUMNS,
    split_fields,
    with_parsed_values,
)

# Inferable field types. Numeric types are ordered from narrowest to widest.
NUMERIC_TYPES = ("int", "bigint", "double")
FIELD_TYPES = (*NUMERIC_TYPES, "date", "string")
# Non-finite literals that are inferred as double.
SPECIAL_DOUBLES = ("NaN", "Infinity", "-Infinity")


def audit_files(lines: DataFrame) -> DataFrame:
    """Report missing and unknown columns and counts of duplicate and invalid lines per file."""
    # Parse each distinct line once and weight it by its number of occurrences.
    distinct_lines = lines.groupBy("file_name", "header", "positions", "line").agg(
        F.count_if(~F.col("is_header")).alias("copies")
    )

    def count_lines(condition: Column) -> Column:
        return F.sum(F.when(condition, F.col("copies")).otherwise(0))

    has_valid_width = F.col("fits")
    file_stats = (
        with_parsed_values(distinct_lines)
        .groupBy("file_name", "header")
        .agg(
            F.sum("copies").alias("data_lines"),
            (F.sum("copies") - F.count_if(F.col("copies") > 0)).alias("repeated_lines"),
            count_lines(~has_valid_width).alias("wrong_width"),
            count_lines(has_valid_width & F.col("login_date").isNull()).alias(
                "bad_dates"
            ),
            count_lines(has_valid_width & ~is_complete(MEASURES)).alias(
                "incomplete_lines"
            ),
        )
    )
    return file_stats.select(
        "file_name",
        F.array_except(F.lit(list(EXPORT_COLUMNS)), "header").alias("missing_columns"),
        F.filter("header", lambda name: ~name.isin(*EXPORT_COLUMNS)).alias(
            "unknown_columns"
        ),
        *file_stats.drop("file_name", "header").columns,
    )


def infer_columns(lines: DataFrame) -> DataFrame:
    """Infer the narrowest type that fits all values, for each file and column position."""
    is_header = F.col("is_header")
    type_index = F.col("kind")
    split_lines = lines.withColumn("fields", split_fields(F.col("line")))
    valid_fields = F.when(
        F.array_size("fields") == F.array_size("header"), F.col("fields")
    )
    type_stats = (
        split_lines.filter(~is_header)
        .select("file_name", F.posexplode(valid_fields).alias("index", "field"))
        .withColumn("field", F.trim("field"))
        .withColumn("kind", _infer_field_type(F.col("field")))
        .groupBy("file_name", "index")
        .agg(
            F.count(type_index).alias("filled"),
            F.min(type_index).alias("low"),
            F.max(type_index).alias("high"),
        )
    )
    exploded_header = F.posexplode("header").alias("index", "name")
    header_columns = lines.filter(is_header).select("file_name", exploded_header)

    is_numeric = F.coalesce(F.col("high") < len(NUMERIC_TYPES), F.lit(False))
    widest_type = F.get(F.lit(list(FIELD_TYPES)), F.col("high"))
    inferred_type = F.when(
        is_numeric | (F.col("low") == F.col("high")), widest_type
    ).otherwise("string")
    return (
        header_columns.distinct()
        .join(type_stats, ["file_name", "index"], "left")
        .select(
            "file_name",
            (F.col("index") + 1).alias("position"),
            F.col("name").alias("column_name"),
            F.zeroifnull("filled").alias("filled_fields"),
            inferred_type.alias("inferred_type"),
            (is_numeric & ~F.col("name").isin(*KEY_COLUMNS)).alias("is_feature"),
        )
    )


def _infer_field_type(field: Column) -> Column:
    """Return the index of the first matching type in `FIELD_TYPES`, or null for an empty field."""
    type_index = FIELD_TYPES.index
    integer_type_index = (
        F.when(field.try_cast("bigint").between(-(2**31), 2**31 - 1), type_index("int"))
        .when(field.try_cast("bigint").isNotNull(), type_index("bigint"))
        .otherwise(type_index("double"))
    )
    return (
        F.when(field == "", None)
        .when(field.rlike(INTEGER_PATTERN), integer_type_index)
        .when(
            is_decimal_text(field) | field.isin(*SPECIAL_DOUBLES), type_index("double")
        )
        .when(parse_iso_date(field).isNotNull(), type_index("date"))
        .otherwise(type_index("string"))
    )
