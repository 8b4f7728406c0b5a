"""SQL string builders for expressions that span many features or axes.

Every `Column` operator makes a JVM call, so an expression with a few hundred terms takes seconds
to build with the Column API. A SQL string needs only one call.
"""

import math
import re
from collections.abc import Iterable

import numpy as np
from numpy.typing import ArrayLike

_MAX_SUM_TERMS = 160


def quoted(name: str) -> str:
    """Quote a column name as a SQL identifier, even if it contains dots or backticks."""
    return "`" + name.replace("`", "``") + "`"


def string(text: str) -> str:
    """Build a SQL string from untrusted text, hex-encoding all but plain words to avoid escaping."""
    return (
        f"'{text}'"
        if re.fullmatch(r"[\w :.]*", text)
        else f"string(X'{text.encode().hex()}')"
    )


def double(value: float | None) -> str:
    """Format a number as a full-precision SQL double, or None as null."""
    if value is None:
        return "double(NULL)"
    return f"{float(value)!r}D" if math.isfinite(value) else f"double('{value}')"


def doubles(values: ArrayLike) -> str:
    """Format values as a SQL array of doubles, nested for multidimensional input."""
    format_element = doubles if np.ndim(values) > 1 else double
    return f"array({', '.join(map(format_element, values))})"


def total(terms: Iterable[str]) -> str:
    """Build a left-to-right sum, recursively halving it if it is too long for Spark's parser."""
    terms = list(terms)
    if len(terms) <= _MAX_SUM_TERMS:
        return " + ".join(terms) or "0"
    midpoint = len(terms) // 2
    return f"({total(terms[:midpoint])}) + ({total(terms[midpoint:])})"


def measure(name: str) -> str:
    """Cast a column to double, replacing NaN with null because Spark sorts NaN above all numbers."""
    return f"nanvl(double({quoted(name)}), NULL)"


def is_finite(*names: str) -> str:
    """Build a non-nullable predicate that is true if no given column is null, NaN or infinite."""
    conditions = (f"abs(double({quoted(name)})) < {double(math.inf)}" for name in names)
    return f"coalesce({' AND '.join(conditions)}, false)"


def force_codegen_split(expr: str) -> str:
    """Repeat `expr` so that Spark's subexpression elimination compiles it into a separate method.

    The value is unchanged and is still evaluated once. A stage with many long expressions in one
    method would exceed the JVM's 8 KB bytecode limit for JIT compilation, and run several times
    slower in the interpreter.
    """
    return f"least({expr}, {expr})"
