"""Confusion counts and derived metrics. Class 1 is the positive class."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from scorewright.functions.scores import ratio_or_zero
from scorewright.operators.ranking import add_cumulative_sums

# The four outcomes as (actual, predicted).
OUTCOMES = {
    "true_pos": (1, 1),
    "false_pos": (0, 1),
    "false_neg": (1, 0),
    "true_neg": (0, 0),
}


def confusion_counts(df: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Compute the row count, confusion counts and accuracy per group. Supports streaming input.

    Rows with a null prediction are excluded from the four outcomes and count as incorrect.
    """
    outcomes = [
        F.expr(f"count_if(actual = {actual} AND prediction = {predicted}) AS {name}")
        for name, (actual, predicted) in OUTCOMES.items()
    ]
    counts = df.groupBy(*group_cols).agg(F.count("*").alias("total"), *outcomes)
    return counts.withColumn(
        "accuracy", F.expr("try_divide(true_pos + true_neg, total)")
    )


def confusion_matrix(counts: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Unpivot confusion counts into four rows per group, including zero counts."""
    cells = ", ".join(
        f"struct({actual} AS actual, {predicted} AS predicted, {name} AS total)"
        for name, (actual, predicted) in OUTCOMES.items()
    )
    return counts.select(*group_cols, F.inline(F.expr(f"array({cells})")))


def with_precision_and_recall(counts: DataFrame) -> DataFrame:
    """Add precision, recall and F1 to confusion counts. Undefined metrics default to 0."""
    tp, fp, fn = map(F.col, ["true_pos", "false_pos", "false_neg"])
    return counts.withColumns(
        {
            "precision_score": ratio_or_zero(tp, tp + fp),
            "recall_score": ratio_or_zero(tp, tp + fn),
            "f1_score": ratio_or_zero(2 * tp, 2 * tp + fp + fn),
        }
    )


def threshold_sweep(df: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Compute confusion counts and metrics at score thresholds of 0%, 1%, ... 100%.

    Scores strictly above a threshold are predicted positive. Each row is counted once, in the
    bucket of the highest threshold it exceeds, rather than 101 times. A score of 0 exceeds no
    threshold and goes in bucket -1.
    """
    nearest_pct = F.rint(F.col("score") * 100)
    highest_exceeded = nearest_pct.cast("int") - (
        F.col("score") <= nearest_pct / 100
    ).cast("int")
    histograms = (
        df.groupBy(*group_cols, highest_exceeded.alias("threshold_pct"))
        .agg(
            F.expr(
                "struct(count_if(actual = 1) AS pos, count_if(actual = 0) AS neg) AS counts"
            )
        )
        .groupBy(*group_cols)
        .agg(
            F.expr(
                "map_from_entries(collect_list(struct(threshold_pct, counts))) AS histogram"
            )
        )
    )
    buckets = histograms.selectExpr(
        "*", "explode(sequence(-1, 100)) AS threshold_pct"
    ).withColumns(
        {
            name: F.expr(f"coalesce(histogram[threshold_pct].{name}, 0)")
            for name in ("pos", "neg")
        }
    )
    window = Window.partitionBy(*group_cols).orderBy(F.desc("threshold_pct"))
    counts = add_cumulative_sums(
        buckets.drop("histogram"), window, ["pos", "neg"]
    ).select(
        *group_cols,
        "threshold_pct",
        F.expr("cum_pos AS true_pos"),
        F.expr("cum_neg AS false_pos"),
        F.expr("all_pos - cum_pos AS false_neg"),
        F.expr("all_neg - cum_neg AS true_neg"),
    )
    return with_precision_and_recall(counts.filter("threshold_pct >= 0"))
