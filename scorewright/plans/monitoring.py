"""Jobs that monitor saved models on data received after training."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from scorewright import runtime
from scorewright.config import Roles
from scorewright.functions import sql
from scorewright.models.bundle import Bundle
from scorewright.operators import roc, targets
from scorewright.operators.columns import union_tables
from scorewright.plans.scoring import score_labelled_tables, score_and_deduplicate
from scorewright.plans.validation import evaluate


def revalidate(
    bundle: Bundle, tables: Mapping[str, DataFrame], roles: Roles
) -> DataFrame:
    """Compute summary metrics for every model in the bundle on each new labelled table."""
    scored_df = runtime.materialize_as_parquet(
        score_labelled_tables(bundle, tables, roles)
    )
    return evaluate(scored_df, ["model_type", "dataset"])


def compute_input_drift(
    bundle: Bundle, dev_df: DataFrame, new_tables: Mapping[str, DataFrame]
) -> DataFrame:
    """Compare the champion's preprocessed feature means between ``dev_df`` and each new table.

    Features are scaled, so ``shift`` is in standard deviations of the champion's training data. It
    also responds to increases in missing values or unseen categories, and needs no target labels.
    """
    preprocessor = bundle.model(bundle.champion).preparation
    tables = {"dev": dev_df, **new_tables}
    for name, df in tables.items():
        preprocessor.check(df, f"table {name}")
    columns = sql.columns(preprocessor.names)
    combined_df = union_tables(
        {name: df.selectExpr(*columns) for name, df in tables.items()}, "__table"
    )
    dev_mean = F.expr("max(IF(dataset = 'dev', mean, NULL))").over(
        Window.partitionBy("slot")
    )
    return (
        preprocessor.vectors(combined_df, [F.col("__table").alias("dataset")])
        .selectExpr("dataset", "posexplode_outer(features) AS (slot, value)")
        .groupBy("slot", "dataset")
        .agg(F.avg("value").alias("mean"))
        .withColumn("dev_mean", dev_mean)
        .filter("dataset != 'dev'")
        .selectExpr(
            "dataset",
            f"{sql.string_array(preprocessor.names)}[slot] AS variable",
            "dev_mean",
            "mean",
            "mean - dev_mean AS shift",
        )
    )


def backtest_by_month(
    bundle: Bundle,
    df: DataFrame,
    outcomes_df: DataFrame,
    roles: Roles,
    date_col: str,
    reported_at: str,
) -> DataFrame:
    """Compute the champion's scoring volume and performance for each ``month`` of ``date_col``.

    Performance is measured only on rows whose outcome has been reported.
    """
    latest_outcomes_df = targets.get_latest_outcomes(
        outcomes_df, roles.key, roles.target, reported_at
    )
    scored_df = (
        score_and_deduplicate(bundle, df, roles.key, [date_col])
        .join(latest_outcomes_df, roles.key, "left")
        .select(
            F.trunc(sql.quoted(date_col), "month").alias("month"),
            F.col(sql.quoted(roles.target)).alias("actual"),
            "score",
            "prediction",
        )
    )
    count_aggs = [
        F.expr("count(*) AS size"),
        F.expr("count_if(prediction = actual) AS correct"),
    ]
    levels_df = roc.score_levels(runtime.materialize(scored_df), ["month"], *count_aggs)
    return levels_df.groupBy("month").agg(
        F.expr("sum(size) AS scored"),
        F.expr("sum(size * score) / sum(size) AS mean_score"),
        F.expr("sum(positives + negatives) AS labelled"),
        F.expr("sum(positives) AS positives"),
        roc.auc_aggregate().alias("roc"),
        F.expr("try_divide(sum(correct), sum(positives + negatives)) AS accuracy"),
    )
