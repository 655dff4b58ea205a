"""Compare scores between candidate models, and across datasets for a single model.

``group_cols`` lists the grouping columns shared by the models, such as their build. ``model_type``
and ``dataset`` are added automatically.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from scorewright import runtime
from scorewright.operators.deciles import decile_counts, score_deciles
from scorewright.operators.lookup import lookup


def decile_migration(df: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Count the observations in each combination of deciles for every pair of models.

    Rows are deduplicated first, so each observation has at most one entry per model.
    """
    keys = [*group_cols, "model_type", "dataset"]
    deduplicated = runtime.materialize(
        df.select(*keys, "row_id", "actual", "score").distinct()
    )
    observations = (
        score_deciles(deduplicated, keys)
        .groupBy("row_id", *group_cols, "dataset")
        .agg(
            F.expr(
                "sort_array(collect_list(struct(model_type, decile, actual))) AS models"
            )
        )
    )
    pairs = observations.selectExpr("*", "posexplode(models) AS (place, a)").selectExpr(
        "*", "explode(slice(models, place + 2, size(models))) AS b"
    )
    return pairs.groupBy(
        *group_cols,
        "dataset",
        F.col("a.model_type").alias("model_a"),
        F.col("b.model_type").alias("model_b"),
        F.col("a.decile").alias("decile_a"),
        F.col("b.decile").alias("decile_b"),
    ).agg(F.count("*").alias("total"), F.expr("count_if(a.actual = 1) AS positives"))


def training_bands(df: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Bin each dataset by the model's training deciles and return band sizes and target rates.

    Tied scores fall in the same band. Models with fewer than ten training rows have no cutoffs and
    are omitted.
    """
    keys = [*group_cols, "model_type"]
    cutoffs = runtime.materialize(
        decile_counts(df.filter("dataset = 'train'"), keys)
        .groupBy(*keys)
        .agg(F.sort_array(F.collect_list("lowest_score"), asc=False).alias("cutoffs"))
        .filter("size(cutoffs) = 10")
    )
    size_bytes = cutoffs.agg(F.sum(F.octet_length(F.to_json(F.struct("*"))))).collect()[
        0
    ][0]
    band_expr = " + ".join(f"int(cutoffs[{i}] > score)" for i in range(9))
    bands = (
        lookup(df, cutoffs, keys, size_bytes or 0)
        .filter("cutoffs IS NOT NULL")
        .groupBy(*keys, "dataset", F.expr(f"1 + {band_expr}").alias("band"))
        .agg(F.count("*").alias("total"), F.avg("actual").alias("target_rate"))
    )
    share = F.col("total") / F.sum("total").over(Window.partitionBy(*keys, "dataset"))
    return bands.select(
        *keys, "dataset", "band", "total", share.alias("row_share"), "target_rate"
    )


def stability_index(bands: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Compute each dataset's population stability index (PSI) against ``train``.

    ``bands`` is the output of ``training_bands``. Bands that are empty in both datasets are
    skipped. A band that is empty in only one gets a pseudocount of 0.5 there to keep the PSI
    finite. As a rule of thumb, a PSI below 0.1 is stable and one above 0.25 calls for retraining.
    """

    def compute_psi_term(count: Column, train_count: Column) -> Column:
        actual = F.greatest(count, F.lit(0.5)) / F.col("later.size")
        expected = F.greatest(train_count, F.lit(0.5)) / F.col("train.size")
        return F.when(
            count + train_count > 0, (actual - expected) * F.log(actual / expected)
        ).otherwise(0.0)

    keys = [*group_cols, "model_type"]
    counts = ", ".join(f"sum(IF(band = {band}, total, 0))" for band in range(1, 11))
    baseline = F.expr("max(IF(dataset = 'train', later, NULL))").over(
        Window.partitionBy(*keys)
    )
    psi_terms = F.zip_with("later.counts", "train.counts", compute_psi_term)
    return (
        bands.groupBy(*keys, "dataset")
        .agg(F.expr(f"struct(sum(total) AS size, array({counts}) AS counts) AS later"))
        .withColumn("train", baseline)
        .filter("dataset != 'train'")
        .select(
            *keys,
            "dataset",
            F.col("later.size").alias("total"),
            F.aggregate(psi_terms, F.lit(0.0), lambda acc, x: acc + x).alias("psi"),
        )
    )
