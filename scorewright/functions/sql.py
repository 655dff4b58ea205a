"""Helpers for building safely escaped Spark SQL fragments.

Expressions over hundreds of columns or tree nodes are built as SQL strings, which take a single
JVM call, whereas the Column API needs several calls per operator.
"""

from __future__ import annotations

import math
from collections.abc import Iterable

from pyspark.sql import Column


def quoted(name: str) -> str:
    """Quote a column name that may contain dots, spaces or backticks."""
    return "`" + name.replace("`", "``") + "`"


def columns(cols: Iterable[str | Column]) -> list[str | Column]:
    """Build ``select`` arguments, quoting each string as a literal column name."""
    return [quoted(col) if isinstance(col, str) else col for col in cols]


def string(value: str) -> str:
    """Return a string literal, escaping dollar signs to prevent Spark variable substitution."""
    return (
        "'"
        + value.replace("\\", "\\\\").replace("'", "\\'").replace("$", "\\u0024")
        + "'"
    )


def double(value: float) -> str:
    """Return a double literal that round-trips exactly."""
    value = float(value)
    return f"{value!r}D" if math.isfinite(value) else f"double('{value}')"


def array(items: Iterable[str], element_type: str) -> str:
    """Return an array expression that keeps its element type even when empty."""
    items_sql = ", ".join(items)
    return (
        f"array({items_sql})"
        if items_sql
        else f"CAST(array() AS ARRAY<{element_type}>)"
    )


def without_codegen(expr: str) -> str:
    """Wrap ``expr`` to exclude its projection from whole-stage code generation.

    A fused stage becomes a single method, and the JVM does not JIT-compile methods over 8 KB. A few
    dozen features or a single forest exceed that limit and run several times slower. A projection
    that contains a lambda is generated as many small methods instead.
    """
    return f"IF(exists(array(TRUE), always -> always), {expr}, NULL)"


def string_array(values: Iterable[str]) -> str:
    """Return an array expression of string literals."""
    return array(map(string, values), "STRING")
