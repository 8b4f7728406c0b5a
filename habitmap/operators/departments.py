"""Department lookup against the account directory."""

from pyspark.sql import DataFrame

from habitmap.operators.skew import join_lookup

UNKNOWN_DEPARTMENT = "unknown"


def with_department(df: DataFrame, accounts: DataFrame) -> DataFrame:
    """Add `department`, defaulting to 'unknown' for null, unmatched and unassigned accounts."""
    department_lookup = accounts.select("account_id", "department")
    joined = join_lookup(df, department_lookup, ["account_id"], "left")
    return joined.fillna({"department": UNKNOWN_DEPARTMENT})
