"""Approximate ROC and KS with bounded error, in one scan and without shuffling the input rows.

Each class in a group is summarised by a quantile sketch of ``NUM_QUANTILES`` equally weighted
scores. At any threshold, the sketch's CDF differs from the class's exact CDF by at most
``MAX_CDF_ERROR``. The bound is on ranks, so it holds regardless of ties, skewed scores or class
imbalance.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from scorewright.functions import sql
from scorewright.operators.ranking import add_cumulative_sums
from scorewright.operators.roc import auc_aggregate

NUM_QUANTILES = 1000
PERCENTILE_ACCURACY = 10_000
MAX_CDF_ERROR = 1 / (2 * NUM_QUANTILES) + 1 / PERCENTILE_ACCURACY


def approx_roc_auc(df: DataFrame, by: Sequence[str]) -> DataFrame:
    """Compute exact class counts and estimate ROC AUC to within ``2 * MAX_CDF_ERROR``."""
    return (
        _approx_score_levels(df, by)
        .groupBy(*by)
        .agg(
            F.max("positive_rows").alias("positives"),
            F.max("negative_rows").alias("negatives"),
            auc_aggregate().alias("roc"),
        )
    )


def approx_ks(df: DataFrame, by: Sequence[str]) -> DataFrame:
    """Compute the exact row count and estimate the two-sample KS statistic in percent.

    The error is at most ``2 * MAX_CDF_ERROR`` before conversion to percent.
    """
    return (
        _approx_score_levels(df, by)
        .groupBy(*by)
        .agg(
            F.expr("max(positive_rows + negative_rows) AS total"),
            F.expr("100 * max(abs(tpr - fpr)) AS ks"),
        )
    )


def approx_roc_curve(
    df: DataFrame, by: Sequence[str], num_points: int = 100
) -> DataFrame:
    """Estimate the ROC curve at evenly spaced score quantiles, for groups with both classes."""

    def point_index_sql(positives: str, negatives: str) -> str:
        cum_weight = f"({positives}) * positive_rows + ({negatives}) * negative_rows"
        total_weight = f"{NUM_QUANTILES} * (positive_rows + negative_rows)"
        return f"int({num_points} * CAST({cum_weight} AS DECIMAL(20, 0)) DIV ({total_weight}))"

    prev_index = point_index_sql(
        "cum_positives - positives", "cum_negatives - negatives"
    )
    curr_index = point_index_sql("cum_positives", "cum_negatives")
    return (
        _approx_score_levels(df, by)
        .filter(
            f"positive_rows > 0 AND negative_rows > 0 AND {curr_index} > {prev_index}"
        )
        .withColumn(
            "point_no", F.explode(F.expr(f"sequence({prev_index} + 1, {curr_index})"))
        )
        .withColumn(
            "threshold", F.expr(f"IF(point_no = {num_points}, lowest_score, score)")
        )
        .select(*by, "point_no", "threshold", "tpr", "fpr")
    )


def approx_decile_cutoffs(df: DataFrame, by: Sequence[str]) -> DataFrame:
    """Estimate the nine decile cutoffs with a relative rank error of ``1 / PERCENTILE_ACCURACY``."""
    probabilities = [(10 - decile) / 10 for decile in range(1, 10)]
    sketches_df = df.groupBy(*by).agg(
        F.count("*").alias("total"),
        F.percentile_approx("score", probabilities, PERCENTILE_ACCURACY).alias(
            "cutoffs"
        ),
    )
    cutoffs_df = sketches_df.selectExpr(
        "*", "posexplode(cutoffs) AS (position, cutoff_score)"
    )
    return cutoffs_df.select(
        *by, F.expr("position + 1 AS decile"), "total", "cutoff_score"
    )


def _approx_score_levels(df: DataFrame, by: Sequence[str]) -> DataFrame:
    """Compute score levels by counting sketch points, at most ``2 * NUM_QUANTILES`` per group."""
    probabilities_json = (
        "["
        + ",".join(str((i + 0.5) / NUM_QUANTILES) for i in range(NUM_QUANTILES))
        + "]"
    )
    midpoints = f"from_json({sql.string(probabilities_json)}, 'ARRAY<DOUBLE>')"

    def class_sketch_sql(label: int) -> str:
        sketch = f"percentile_approx(IF(actual = {label}, score, NULL), {midpoints}, {PERCENTILE_ACCURACY})"
        return f"struct({label} AS actual, {sketch} AS scores)"

    sketches_df = df.groupBy(*by).agg(
        F.expr("count_if(actual = 1) AS positive_rows"),
        F.expr("count_if(actual = 0) AS negative_rows"),
        F.expr("min(score) AS lowest_score"),
        F.expr(f"array({class_sketch_sql(1)}, {class_sketch_sql(0)}) AS classes"),
    )
    levels_df = (
        sketches_df.selectExpr("*", "inline(classes)")
        .withColumn("score", F.explode("scores"))
        .groupBy(*by, "positive_rows", "negative_rows", "lowest_score", "score")
        .agg(F.expr("sum(actual) AS positives"), F.expr("sum(1 - actual) AS negatives"))
    )
    score_window = Window.partitionBy(*by).orderBy(F.desc("score"))
    return add_cumulative_sums(
        levels_df, score_window, ["positives", "negatives"]
    ).withColumns(
        {
            "tpr": F.try_divide("cum_positives", "all_positives"),
            "fpr": F.try_divide("cum_negatives", "all_negatives"),
        }
    )
