"""Missing value profiling and missing rate drift for each feature."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scorewright.config import MAX_MISSING_RATE
from scorewright.functions import sql, values
from scorewright.operators.columns import require_columns, union_tables

# Spark aggregates a few dozen columns with vectorized, generated code, but hundreds row by row.
# Wide tables are therefore scanned in column batches; Parquet still reads each column only once.
COLUMNS_PER_SCAN = 48


def missing_counts(
    df: DataFrame, features: Sequence[str], by: Sequence[str | Column] = ()
) -> DataFrame:
    """Count nulls and NaNs per feature and group in a batch or streaming DataFrame."""
    require_columns(df.columns, features, "the table")
    if df.isStreaming or len(features) <= COLUMNS_PER_SCAN:
        return _count_missing(df, by, features)
    batch_starts = range(0, len(features), COLUMNS_PER_SCAN)
    count_dfs = [
        _count_missing(df, by, features[start : start + COLUMNS_PER_SCAN])
        for start in batch_starts
    ]
    return reduce(DataFrame.unionByName, count_dfs)


def missing_profile(
    df: DataFrame, features: Sequence[str], max_missing_rate: float = MAX_MISSING_RATE
) -> DataFrame:
    """Return missing counts, with ``is_kept`` flagging features within ``max_missing_rate``."""
    is_kept = F.col("missing_rate") <= max_missing_rate
    return missing_counts(df, features).withColumn("is_kept", is_kept)


def select_dense_features(
    df: DataFrame, features: Sequence[str], max_missing_rate: float = MAX_MISSING_RATE
) -> list[str]:
    """Return the features with a missing rate of at most ``max_missing_rate``, in input order."""
    profile_df = missing_profile(df, features, max_missing_rate)
    is_kept = dict(profile_df.select("variable", "is_kept").collect())
    return [name for name in features if is_kept[name]]


def missing_rate_drift(
    dev_df: DataFrame,
    comparison_dfs: Mapping[str, DataFrame],
    features: Sequence[str],
    max_missing_rate: float = MAX_MISSING_RATE,
) -> DataFrame:
    """Compare each dataset's missing rates with ``dev_df`` and flag changed keep/drop decisions."""
    dev_profile_df = missing_profile(dev_df, features, max_missing_rate).selectExpr(
        "variable", "missing_rate AS dev_missing_rate", "is_kept AS was_kept"
    )
    comparison_profile_df = union_tables(
        {
            name: missing_profile(df, features, max_missing_rate)
            for name, df in comparison_dfs.items()
        }
    )
    return comparison_profile_df.join(dev_profile_df, "variable").selectExpr(
        "dataset",
        "variable",
        "dev_missing_rate",
        "missing_rate",
        "is_kept != was_kept AS decision_changes",
    )


def _count_missing(
    df: DataFrame, by: Sequence[str | Column], features: Sequence[str]
) -> DataFrame:
    counts_expr = sql.array(
        (f"count({values.nan_to_null(df.schema[c])})" for c in features), "BIGINT"
    )
    count_map_expr = f"map_from_arrays({sql.string_array(features)}, counts)"
    return (
        df.groupBy(*by)
        .agg(F.count("*").alias("size"), F.expr(counts_expr).alias("counts"))
        .selectExpr("*", f"explode({count_map_expr}) AS (variable, present)")
        .selectExpr(
            "* EXCEPT (size, counts, present)",
            "size AS total",
            "size - present AS missing_count",
            "try_divide(size - present, size) AS missing_rate",
        )
    )
