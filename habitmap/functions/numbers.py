"""Column expressions for parsing, validating and casting numeric values."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from habitmap.functions import sql

# Validate with a regex first, because Spark's casts also accept "1d", "0x1p3" or a leading tab.
INTEGER_PATTERN = r"\A *+[+-]?[0-9]++ *+\z"
DECIMAL_PATTERN = r"\A *+[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)? *+\z"


def named(name: str) -> Column:
    """Reference a column by its exact name, even if it contains dots or backticks."""
    return F.col(sql.quoted(name))


def measure(name: str) -> Column:
    """Cast a numeric column to double, replacing NaN with null."""
    return F.expr(sql.measure(name))


def finite_or_null(value: Column) -> Column:
    """Return the value as a double if it is finite, otherwise null."""
    # Infinity times zero is NaN. Without a branch, Spark evaluates an expensive `value` only once.
    return F.nanvl(value + value * 0.0, F.lit(None))


def is_decimal_text(text: Column) -> Column:
    """Check whether text is ASCII digits with an optional sign, fraction, exponent and padding."""
    return text.rlike(DECIMAL_PATTERN)


def parse_decimal(text: Column) -> Column:
    """Parse a decimal string as a double, returning null if it is invalid or not finite."""
    return finite_or_null(F.when(is_decimal_text(text), text.try_cast("double")))


def parse_integer(text: Column) -> Column:
    """Parse a string with an optional sign and padding as a bigint, returning null if invalid."""
    return F.when(text.rlike(INTEGER_PATTERN), text.try_cast("bigint"))


def round_to_bigint(value: Column) -> Column:
    """Round a double to a bigint, half away from zero. Return null if non-finite or out of range."""
    in_range = (value >= -(2.0**63)) & (value < 2.0**63)
    truncated = value.try_cast("bigint")
    return F.when(in_range, truncated + ((value - truncated) * 2).cast("bigint"))
