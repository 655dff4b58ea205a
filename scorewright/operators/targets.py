"""Validate binary targets, filter to labelled rows, and join targets from a separate table."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from scorewright.functions import sql
from scorewright.operators.columns import require_columns, union_tables

TARGET_KINDS = ("positives", "negatives", "unlabelled", "invalid")


def labelled(df: DataFrame, target: str) -> DataFrame:
    """Keep rows whose target is 0 or 1 and cast the target to an integer."""
    numeric_target = _to_numeric_target(df, target)
    return df.filter(numeric_target.isin(0, 1)).withColumn(
        target, numeric_target.try_cast("int")
    )


def filter_invalid_targets(df: DataFrame, target: str) -> DataFrame:
    """Return rows whose target is neither null, 0 nor 1."""
    return df.filter(_is_invalid_target(df, target))


def classify_target(df: DataFrame, target: str) -> Column:
    """Return an expression that maps each row's target to one of ``TARGET_KINDS``."""
    numeric_target = _to_numeric_target(df, target)
    target_kind = F.when(numeric_target == 1, "positives").when(
        numeric_target == 0, "negatives"
    )
    return target_kind.when(F.isnull(sql.quoted(target)), "unlabelled").otherwise(
        "invalid"
    )


def audit_targets(tables: Mapping[str, DataFrame], target: str) -> DataFrame:
    """Report each table's counts by target kind, target rate, and whether both classes occur."""

    def count_target_kinds(df: DataFrame) -> DataFrame:
        target_kind = classify_target(df, target)
        return df.agg(
            *[F.count_if(target_kind == name).alias(name) for name in TARGET_KINDS]
        )

    return audit_target_counts(
        union_tables({name: count_target_kinds(df) for name, df in tables.items()})
    )


def audit_target_counts(counts_df: DataFrame) -> DataFrame:
    """Build the ``audit_targets`` report from precomputed target counts per ``dataset``."""
    return counts_df.selectExpr(
        "dataset",
        f"{' + '.join(TARGET_KINDS)} AS total",
        *TARGET_KINDS,
        "try_divide(positives, positives + negatives) AS target_rate",
        "positives > 0 AND negatives > 0 AS is_usable",
    )


def get_latest_outcomes(
    outcomes_df: DataFrame, key: str, target: str, reported_at: str
) -> DataFrame:
    """Return the latest 0/1 outcome for each key, breaking timestamp ties in favour of 1."""
    timestamp = F.col(sql.quoted(reported_at))
    last_positive_at = F.max(F.when(F.col(sql.quoted(target)) == 1, timestamp))
    outcome = last_positive_at.eqNullSafe(F.max(timestamp)).cast("int")
    return (
        labelled(outcomes_df, target)
        .groupBy(sql.quoted(key))
        .agg(outcome.alias(target), F.max(timestamp).alias(reported_at))
    )


def attach_target(
    df: DataFrame, outcomes_df: DataFrame, key: str, target: str, reported_at: str
) -> DataFrame:
    """Deduplicate rows by key and inner join them to their latest outcome.

    Rows with the same key are assumed to be identical.
    """
    # Aggregating one struct is much cheaper than aggregating dozens of separate columns.
    row_struct = F.struct(*sql.columns(df.drop(key).columns))
    deduplicated_df = df.groupBy(sql.quoted(key)).agg(
        F.first(row_struct).alias("__row")
    )
    joined_df = deduplicated_df.join(
        get_latest_outcomes(outcomes_df, key, target, reported_at), key
    )
    return joined_df.select(
        sql.quoted(key), "__row.*", *sql.columns([target, reported_at])
    )


def _to_numeric_target(df: DataFrame, target: str) -> Column:
    """Cast the target to double unless it is already numeric, to preserve predicate pushdown."""
    require_columns(df.columns, [target], "the table")
    target_expr = F.col(sql.quoted(target))
    is_numeric = isinstance(df.schema[target].dataType, NumericType)
    return target_expr if is_numeric else target_expr.try_cast("double")


def _is_invalid_target(df: DataFrame, target: str) -> Column:
    numeric_target = _to_numeric_target(df, target)
    return F.isnotnull(sql.quoted(target)) & (
        numeric_target.isNull() | ~numeric_target.isin(0, 1)
    )
