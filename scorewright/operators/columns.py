"""Infer column roles from a schema to determine which columns can be used as features."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    NumericType,
    StringType,
    StructField,
    TimestampNTZType,
    TimestampType,
)

from scorewright.config import Roles
from scorewright.errors import InputError
from scorewright.sources.tables import create_small_dataframe

CATEGORICAL, NUMERIC = "categorical", "numeric"


def type_role(data_type: DataType) -> str:
    """Classify a data type as ``categorical``, ``numeric``, ``temporal`` or ``unsupported``."""
    if isinstance(data_type, StringType):
        return CATEGORICAL
    if isinstance(data_type, NumericType | BooleanType):
        return NUMERIC
    if isinstance(data_type, DateType | TimestampType | TimestampNTZType):
        return "temporal"
    return "unsupported"


def column_role(field: StructField, roles: Roles) -> str:
    """Return ``target`` or ``identifier`` if the name matches, otherwise the data type's role."""
    name = field.name.lower()
    if name == roles.target:
        return "target"
    return "identifier" if name in roles.id_columns else type_role(field.dataType)


def feature_names(df: DataFrame, roles: Roles) -> list[str]:
    """List string, numeric and boolean columns in schema order, excluding the target and IDs."""
    return [
        f.name for f in df.schema if column_role(f, roles) in (CATEGORICAL, NUMERIC)
    ]


def columns_in_role(df: DataFrame, roles: Roles, role: str) -> list[str]:
    """List the columns with the given ``role``, in schema order."""
    return [field.name for field in df.schema if column_role(field, roles) == role]


def describe_columns(df: DataFrame, roles: Roles) -> DataFrame:
    """Return the name, ordinal position, data type and role of every column."""
    column_metadata = [
        (
            field.name.lower(),
            ordinal,
            field.dataType.simpleString(),
            column_role(field, roles),
        )
        for ordinal, field in enumerate(df.schema, start=1)
    ]
    schema = "column_name string, ordinal int, data_type string, column_role string"
    return create_small_dataframe(df.sparkSession, column_metadata, schema)


def require_columns(
    available: Iterable[str], required: Iterable[str], source: str
) -> None:
    """Raise ``InputError`` if ``source`` is missing any ``required`` columns."""
    available = set(available)
    missing = [name for name in required if name not in available]
    if missing:
        raise InputError(f"{source} lacks the columns {', '.join(missing)}")


def union_tables(
    tables: Mapping[str, DataFrame], source_col: str = "dataset"
) -> DataFrame:
    """Union ``tables``, prepending a column with each row's source table name.

    Columns are matched by name, and missing columns are filled with nulls.
    """
    tagged_dfs = [
        df.select(F.lit(name).alias(source_col), "*") for name, df in tables.items()
    ]
    return reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), tagged_dfs
    )
