"""Arithmetic on scores, ranks and class counts."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def predicted_class(score_col: str) -> Column:
    """Return 1 if the score is above 0.5, otherwise 0."""
    return (F.col(score_col) > 0.5).cast("double")


def equal_count_decile(rank: str, size: str) -> Column:
    """Map a rank to a decile like ``ntile(10)``, with remainder rows in the first buckets."""
    base_size = f"({size} DIV 10)"
    remainder = f"({size} % 10)"
    return F.expr(
        f"IF({rank} <= {remainder} * ({base_size} + 1),"
        f" ({rank} - 1) DIV ({base_size} + 1), ({rank} - 1 - {remainder}) DIV {base_size}) + 1"
    ).cast("int")


def quantile_decile(rising_rank: str, size: str) -> Column:
    """Map an ascending rank to a decile by interpolated quantiles; decile 1 is the highest."""
    bucket = f"(10 * ({rising_rank} - 1) + {size} - 2) DIV greatest({size} - 1, 1)"
    return F.expr(f"11 - greatest(1, {bucket})").cast("int")


def exact_product(left: Column, right: Column) -> Column:
    """Multiply row counts as decimals, since a 64-bit product overflows at a few billion rows."""
    return left.cast("decimal(15,0)") * right.cast("decimal(15,0)")


def scaled_share_difference(
    count_a: Column, total_a: Column, count_b: Column, total_b: Column
) -> Column:
    """Cross-multiply ``count_a / total_a - count_b / total_b`` to an integer so ties are exact."""
    return exact_product(count_a, total_b) - exact_product(count_b, total_a)


def rounded_percentage(count: Column, total: Column) -> Column:
    """Return ``100 * count / total`` for integers, with exact half-up rounding to two decimals."""
    basis_points = F.call_function("div", count * 20000 + total, total * 2)
    return F.when(total > 0, basis_points / 100)


def ratio_or_zero(numerator: Column, denominator: Column) -> Column:
    """Return ``numerator / denominator``, or 0 on division by zero or null input."""
    return F.coalesce(F.try_divide(numerator, denominator), F.lit(0.0))
