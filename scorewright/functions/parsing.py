"""Strict parsing of text fields into typed values.

Spark's casts accept surrounding whitespace, ``yes`` as a boolean and ``2024`` as a date. Uploaded
files must match the stricter patterns below so that type inference and parsing always agree.
"""

from __future__ import annotations

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    FractionalType,
    IntegerType,
    IntegralType,
    LongType,
    StringType,
    TimestampNTZType,
    TimestampType,
)

from scorewright.errors import InputError
from scorewright.functions import sql

NUMBER = r"[+-]?(?:\d+(?:\.\d*)?|\.\d+)(?:[eE][+-]?\d+)?"

# Accepted string formats for each type family.
_TYPE_PATTERNS = (
    (IntegralType, r"[+-]?\d+"),
    (FractionalType, f"{NUMBER}|NaN"),
    (DateType, r"\d{4}-\d{2}-\d{2}"),
    (BooleanType, "(?i)true|false"),
    (TimestampType | TimestampNTZType, r"\d{4}-\d{2}-\d{2}(?:[ T]\d{2}:\d{2}.*)?"),
)

# Candidate types for schema inference, narrowest first.
INFERRED_TYPES = (IntegerType(), LongType(), DoubleType(), DateType(), BooleanType())

# Type widening chains: each type can be promoted to the ones after it.
_TYPE_PROMOTIONS = (
    ("int", "bigint", "double"),
    ("date", "timestamp_ntz"),
    ("boolean",),
)


def matches(expr: str, pattern: str) -> str:
    """Return a SQL predicate that checks whether ``expr`` fully matches ``pattern``."""
    return f"{expr} RLIKE " + sql.string(rf"\A(?:{pattern})\z")


def try_parse(expr: str, data_type: DataType) -> str:
    """Return SQL that parses ``expr`` as ``data_type``, yielding null for invalid values."""
    if isinstance(data_type, StringType):
        return expr
    for type_class, pattern in _TYPE_PATTERNS:
        if isinstance(data_type, type_class):
            cast_expr = f"try_cast({expr} AS {data_type.simpleString()})"
            return f"IF({matches(expr, pattern)}, {cast_expr}, NULL)"
    raise InputError(f"a text field cannot be read as {data_type.simpleString()}")


def narrowest_type(expr: str, types: tuple[DataType, ...]) -> str:
    """Return SQL naming the first type that parses ``expr``, else ``string``. Nulls stay null."""
    when_clauses = " ".join(
        f"WHEN {try_parse(expr, data_type)} IS NOT NULL THEN '{data_type.simpleString()}'"
        for data_type in types
    )
    return f"CASE WHEN {expr} IS NULL THEN NULL {when_clauses} ELSE 'string' END"


def common_type(type_names: str) -> str:
    """Return SQL naming the narrowest common supertype of the types in the array ``type_names``."""
    when_clauses = " ".join(
        f"WHEN size(array_except({type_names}, {sql.string_array(chain[: end + 1])})) = 0 THEN '{name}'"
        for chain in _TYPE_PROMOTIONS
        for end, name in enumerate(chain)
    )
    return f"CASE WHEN size({type_names}) = 0 THEN 'string' {when_clauses} ELSE 'string' END"
