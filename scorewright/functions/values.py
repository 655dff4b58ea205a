"""SQL expressions for normalizing and imputing missing values."""

from __future__ import annotations

from pyspark.sql.types import DoubleType, FloatType, StructField

from scorewright.functions import sql


def nan_to_null(field: StructField) -> str:
    """Return SQL that replaces NaN with null. Strings, even empty ones, never count as missing."""
    name = sql.quoted(field.name)
    return (
        f"nanvl({name}, NULL)"
        if isinstance(field.dataType, FloatType | DoubleType)
        else name
    )


def filled(field: StructField, fill_value: float) -> str:
    """Return SQL that casts a numeric or boolean column to double and imputes missing values.

    The cast comes first so that a fractional fill value is not truncated in an integer column.
    """
    return f"coalesce(double({nan_to_null(field)}), {sql.double(fill_value)})"
