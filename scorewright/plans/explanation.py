"""Reason codes for production scores: the features that raise a score most over a baseline."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from scorewright import runtime
from scorewright.functions import sql
from scorewright.models.bundle import Model
from scorewright.operators.columns import CATEGORICAL
from scorewright.operators.preparation import FittedPreprocessor
from scorewright.operators.ranking import running_totals
from scorewright.sources.tables import write_table

# Compare effects at this precision so that floating-point noise never produces a reason code.
_DECIMAL_PLACES = 9


def compute_baseline_values(
    preprocessor: FittedPreprocessor, df: DataFrame
) -> list[float] | None:
    """Return each feature's lower median (mode if categorical), or None if ``df`` is empty.

    Both statistics are exact. Ties for the mode resolve to the smallest value.
    """
    values_df = preprocessor.vectors(df).selectExpr(
        "posexplode_outer(features) AS (slot, value)"
    )
    with runtime.ScratchDirectory(df.sparkSession, "typical") as scratch:
        counts_df = scratch.table(values_df.groupBy("slot", "value").count())
        levels_df = running_totals(
            counts_df, ["slot"], "value", {"size": F.sum("count")}
        )
        stats_df = levels_df.groupBy("slot").agg(
            F.expr("max(value) FILTER (WHERE 2 * cum_size > all_size) AS median"),
            F.expr("max_by(value, struct(size, -value)) AS mode"),
        )
        feature_stats = zip(preprocessor.features, sorted(stats_df.collect()))
    return [
        row.mode if feature.role == CATEGORICAL else row.median
        for feature, row in feature_stats
    ] or None


def explain_scores(
    model: Model,
    df: DataFrame,
    baseline_df: DataFrame,
    key: str,
    output: str,
    max_reasons: int = 3,
) -> DataFrame:
    """Write up to ``max_reasons`` features per key, ranked by how much they raise its score.

    A feature's ``effect`` is the drop in score when that feature alone is set to its median or mode
    in ``baseline_df``. Rows with the same key are assumed identical and deduplicated. Rows with no
    positive effect get no reason codes.
    """
    preprocessor = model.preparation
    classifier = model.classifier
    baseline_values = F.expr(
        sql.array(
            map(sql.double, compute_baseline_values(preprocessor, baseline_df) or []),
            "DOUBLE",
        )
    )
    vectors_df = preprocessor.vectors(df, [F.col(sql.quoted(key)).alias("key")])
    scored_df = vectors_df.dropDuplicates(["key"]).withColumn(
        "score", classifier.score()
    )

    tail_sql = "slice(features, slot + 2, size(features))"
    perturbed_sql = f"concat(slice(features, 1, slot), array(usual), {tail_sql})"
    effects_df = (
        scored_df.select("*", F.posexplode(baseline_values).alias("slot", "usual"))
        .filter("features[slot] != usual")
        .withColumn("changed", F.expr(perturbed_sql))
        .select(
            "key",
            F.expr(f"{sql.string_array(preprocessor.names)}[slot] AS variable"),
            "score",
            # The explode blocks predicate pushdown, so each perturbed vector is scored only once.
            F.explode(F.array(F.col("score") - classifier.score("changed"))).alias(
                "effect"
            ),
        )
        .withColumn("size", F.round("effect", _DECIMAL_PLACES))
        .filter("size > 0")
    )
    rank = F.row_number().over(
        Window.partitionBy("key").orderBy(F.desc("size"), "variable")
    )
    top_reasons_df = effects_df.withColumn("reason_rank", rank).filter(
        F.col("reason_rank") <= max_reasons
    )
    result_df = top_reasons_df.select(
        F.col("key").alias(key), "reason_rank", "variable", "score", "effect"
    )
    return write_table(result_df, output)
