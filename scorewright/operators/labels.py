"""Count and index string feature labels. Matching is exact and cardinality may equal the row count."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scorewright import runtime
from scorewright.functions import sql
from scorewright.operators.columns import require_columns, union_tables
from scorewright.operators.ranking import rank_rows

# 2^14 registers estimate a distinct count with a standard error of 0.8%.
_HLL_PRECISION_BITS = 14


def label_counts(df: DataFrame, features: Sequence[str]) -> DataFrame:
    """Compute the ``frequency`` of each non-null ``category`` per ``variable`` in a single scan."""
    require_columns(df.columns, features, "the table")
    labels_expr = sql.array(map(sql.quoted, features), "STRING")
    return (
        df.selectExpr(f"posexplode({labels_expr}) AS (position, category)")
        .filter("category IS NOT NULL")
        .groupBy("position", "category")
        .agg(F.count("*").alias("frequency"))
        .selectExpr(
            f"{sql.string_array(features)}[position] AS variable",
            "category",
            "frequency",
        )
    )


def label_dictionary(df: DataFrame, features: Sequence[str]) -> DataFrame:
    """Count labels and add a 0-based ``category_index`` by descending frequency, then code point."""
    counts_df = runtime.materialize(label_counts(df, features))
    ranked_df = rank_rows(counts_df, ["variable"], "frequency", ["category"])
    return ranked_df.selectExpr(*counts_df.columns, "rank - 1 AS category_index")


def unseen_labels(
    reference_df: DataFrame,
    comparison_dfs: Mapping[str, DataFrame],
    features: Sequence[str],
) -> DataFrame:
    """Return labels absent from ``reference_df``, with their row share in each comparison dataset."""
    counts_df = union_tables(
        {name: label_counts(df, features) for name, df in comparison_dfs.items()}
    )
    unseen_df = counts_df.join(
        label_counts(reference_df, features), ["variable", "category"], "left_anti"
    )
    row_counts_df = union_tables(
        {name: df.groupBy().count() for name, df in comparison_dfs.items()}
    )
    return unseen_df.join(F.broadcast(row_counts_df), "dataset").selectExpr(
        "dataset", "variable", "category", "frequency", "frequency / count AS row_share"
    )


def approx_label_cardinality(df: DataFrame, features: Sequence[str]) -> DataFrame:
    """Return the exact non-null count and approximate distinct count of each feature."""

    def build_summary_sql(feature: str) -> str:
        quoted_col = sql.quoted(feature)
        # Hash the labels first, because the HLL sketch ignores empty strings.
        sketch = f"hll_sketch_agg(IF({quoted_col} IS NULL, NULL, xxhash64({quoted_col})), {_HLL_PRECISION_BITS})"
        return (
            f"struct({sql.string(feature)} AS variable, count({quoted_col}) AS present_count,"
            f" hll_sketch_estimate({sketch}) AS label_count)"
        )

    row_type = "STRUCT<variable: STRING, present_count: BIGINT, label_count: BIGINT>"
    summaries = F.expr(sql.array(map(build_summary_sql, features), row_type))
    return df.agg(summaries.alias("summaries")).select(F.inline("summaries"))
