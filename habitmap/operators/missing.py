"""Detect, reject, drop and impute missing values in feature columns."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from habitmap.errors import MissingValuesError
from habitmap.functions import sql
from habitmap.operators.quantiles import column_quantiles


def is_complete(features: Sequence[str]) -> Column:
    """Return a boolean column that is true when all of a row's features are finite."""
    return F.expr(sql.is_finite(*features))


def missing_feature_names(features: Sequence[str]) -> Column:
    """Return an array column with the names of each row's null, NaN or infinite features."""
    name_exprs = [
        f"if({sql.is_finite(name)}, NULL, {sql.string(name)})" for name in features
    ]
    return F.expr(f"array_compact(array({', '.join(name_exprs)}))")


def require_complete(df: DataFrame, features: Sequence[str]) -> None:
    """Raise `MissingValuesError`, listing the affected features, if any value is not finite."""
    missing_counts = df.selectExpr(
        *[f"count_if(NOT {sql.is_finite(name)})" for name in features]
    ).first()
    if any(missing_counts):
        details = ", ".join(
            f"{name} ({count})"
            for name, count in zip(features, missing_counts)
            if count
        )
        raise MissingValuesError(f"features with gaps: {details}")


def audit_missing_values(
    df: DataFrame, features: Sequence[str], strict: bool = False
) -> DataFrame:
    """Return one row per feature with its null, NaN and infinity counts and its finite range.

    `sole_gap_rows` counts the rows in which only that feature is not finite.
    """
    if strict:
        require_complete(df, features)

    def build_audit_expr(name: str) -> str:
        value = sql.quoted(name)
        is_finite = sql.is_finite(name)
        # Preserve integer types here, since adjacent large integers are equal when cast to double.
        finite_value = f"if({is_finite}, {value}, NULL)"
        return f"""struct(
            {sql.string(name)} AS feature,
            count(*) AS total_rows,
            count(*) - count({value}) AS nulls,
            count({value}) - count({sql.measure(name)}) AS nans,
            count({sql.measure(name)}) - count({finite_value}) AS infinities,
            count(*) FILTER (WHERE _gaps = 1 AND NOT {is_finite}) AS sole_gap_rows,
            count(*) FILTER (WHERE _gaps = 0) AS complete_rows,
            double(min({finite_value})) AS min_value,
            double(max({finite_value})) AS max_value,
            min({finite_value}) <=> max({finite_value}) AS is_constant
        )"""

    missing_count_expr = sql.total(
        f"int(NOT {sql.is_finite(name)})" for name in features
    )
    return (
        df.withColumn("_gaps", F.expr(missing_count_expr))
        .selectExpr(f"array({', '.join(map(build_audit_expr, features))}) AS features")
        .select(F.inline("features"))
    )


def fill_with_medians(df: DataFrame, features: Sequence[str]) -> DataFrame:
    """Impute null and NaN with each feature's exact median. `filled` counts imputations per row."""
    stats = column_quantiles(df, features, {"median": 0.5})
    exprs = {
        name: f"coalesce({sql.measure(name)}, {sql.double(stats[name]['median'])})"
        for name in features
    }
    imputed_flags = [
        f"int({sql.measure(name)} IS NULL)" for name in features if stats[name]["n"]
    ]
    exprs["filled"] = sql.total(imputed_flags)
    return df.withColumns({name: F.expr(expr) for name, expr in exprs.items()})
