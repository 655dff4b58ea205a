"""Exact ROC and KS metrics over all score thresholds. Tied scores are aggregated before sorting."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scorewright import runtime
from scorewright.functions import scores
from scorewright.operators.ranking import running_totals

_CLASSES = {"positives": 1, "negatives": 0}


def score_levels(rows: DataFrame, by: Sequence[str], *extra_aggs: Column) -> DataFrame:
    """Count ``positives`` and ``negatives`` at each distinct score, at or above it, and overall."""
    class_counts = {
        name: F.count_if(F.col("actual") == label) for name, label in _CLASSES.items()
    }
    return running_totals(rows, by, "score", class_counts, extra_aggs)


def auc_aggregate() -> Column:
    """Return an expression that aggregates score levels into ROC AUC. Tied pairs count as half."""
    return F.expr(
        "try_divide(sum(negatives * (cum_positives - positives / 2)),"
        " double(sum(positives)) * sum(negatives))"
    )


def roc_auc(rows: DataFrame, by: Sequence[str]) -> DataFrame:
    """Compute class counts and ROC AUC for each group."""
    return (
        score_levels(rows, by)
        .groupBy(*by)
        .agg(
            *[F.sum(name).alias(name) for name in _CLASSES],
            auc_aggregate().alias("roc"),
        )
    )


def roc_curve(rows: DataFrame, by: Sequence[str]) -> DataFrame:
    """Return one ROC point per distinct score in each group, plus the origin (null threshold)."""
    return roc_curve_from_levels(score_levels(rows, by), by)


def roc_curve_from_levels(levels_df: DataFrame, by: Sequence[str]) -> DataFrame:
    """Build the ROC curve from precomputed score levels. See ``roc_curve``."""
    point = "struct(score AS threshold, cum_positives AS true_pos, cum_negatives AS false_pos)"
    origin = "struct(double(NULL) AS threshold, 0L AS true_pos, 0L AS false_pos)"
    is_max_score = "cum_positives + cum_negatives = positives + negatives"
    points_df = levels_df.selectExpr(
        "*", f"inline(IF({is_max_score}, array({origin}, {point}), array({point})))"
    )
    return points_df.select(
        *by,
        "threshold",
        "true_pos",
        "false_pos",
        F.try_divide("true_pos", "all_positives").alias("tpr"),
        F.try_divide("false_pos", "all_negatives").alias("fpr"),
    )


def exact_ks(rows: DataFrame, by: Sequence[str]) -> DataFrame:
    """Compute the two-sample KS statistic in percent and the highest score at which it occurs."""
    gap = scores.scaled_share_difference(
        *map(
            F.col, ["cum_positives", "all_positives", "cum_negatives", "all_negatives"]
        )
    )
    max_gap_df = (
        score_levels(rows, by)
        .groupBy(*by)
        .agg(
            F.max(F.struct(F.abs(gap).alias("gap"), "score")).alias("best"),
            F.expr("double(sum(positives)) * sum(negatives) AS pairs"),
        )
    )
    return max_gap_df.select(
        *by,
        F.expr("try_divide(double(100 * best.gap), pairs) AS ks"),
        F.expr("IF(pairs > 0, best.score, NULL) AS threshold"),
    )


def account_auc(rows: DataFrame, by: Sequence[str], account_col: str) -> DataFrame:
    """Compute account-level ROC AUC using each account's maximum score and maximum label."""
    accounts_df = (
        rows.filter(F.col(account_col).isNotNull())
        .groupBy(*by, account_col)
        .agg(
            *[F.max(name).alias(name) for name in ("score", "actual")],
            F.count("*").alias("size"),
        )
    )
    levels_df = score_levels(
        runtime.materialize(accounts_df.drop(account_col)),
        by,
        F.max("size").alias("size"),
    )
    return levels_df.groupBy(*by).agg(
        F.expr("sum(positives + negatives) AS accounts"),
        F.sum("positives").alias("positive_accounts"),
        F.max("size").alias("largest_account_rows"),
        auc_aggregate().alias("roc"),
    )
