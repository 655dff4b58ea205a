"""Validation stage: compute and write KS, ROC and confusion reports from scored rows."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from scorewright import runtime
from scorewright.operators import confusion, deciles, roc
from scorewright.operators.packed_levels import PackedLevels
from scorewright.operators.scored import count_invalid_rows, filter_valid_scores
from scorewright.sources.tables import overwrite_partitions


def evaluate(scored: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Compute row counts, ROC AUC, accuracy and decile KS for each group of scored rows."""
    valid_df = filter_valid_scores(scored)
    return deciles.headline_metrics(
        deciles.decile_summary(valid_df, group_cols), group_cols
    )


def validate_models(
    scored: DataFrame,
    output: str,
    model: Sequence[str] = ("model_type",),
    signed: bool = False,
    reused: Mapping[str, str] | None = None,
    pooled: Mapping[str, Sequence[str]] | None = None,
) -> DataFrame:
    """Write validation reports for every model and dataset, and return the written metrics.

    The reports are ``ks_tables``, ``roc_points``, ``confusion``, ``left_out`` and, written last,
    ``metrics``. Each is partitioned by the ``model`` columns. A rerun overwrites all reports for
    every model in ``scored``, even one with no valid rows, and preserves those of other models.

    ``signed`` selects quantile deciles and an unrounded, signed KS. ``reused`` maps an unscored
    dataset to the dataset whose reports it copies. ``pooled`` maps a dataset to the source datasets
    that are unioned to form it.
    """
    add_pooled = partial(_with_pooled_datasets, pooled=pooled or {})
    spark = scored.sparkSession
    group_cols = [*model, "dataset"]
    valid_df = add_pooled(filter_valid_scores(scored))
    with runtime.ScratchDirectory(spark, "validation") as scratch:
        count_dfs = confusion.confusion_counts(
            valid_df, group_cols
        ), count_invalid_rows(add_pooled(scored), group_cols)
        count_tasks = [partial(scratch.table, df) for df in count_dfs]
        confusion_df, invalid_counts = runtime.run_concurrently(spark, count_tasks)
        levels, curve = _compute_levels_and_roc_curve(
            filter_valid_scores(scored), add_pooled, confusion_df, group_cols, scratch
        )
        groups = invalid_counts.select(
            *[F.col(name).cast("string") for name in group_cols]
        ).collect()

        def write_report(
            name: str, report: DataFrame, partition_cols: Sequence[str] = model
        ) -> DataFrame:
            report = _with_reused_datasets(report, reused or {})
            return overwrite_partitions(
                report, f"{output}/{name}", partition_cols, groups, len(model)
            )

        def write_ks_tables() -> DataFrame:
            summary = scratch.table(
                deciles.summary_from_levels(
                    levels, valid_df, group_cols, signed, scratch
                )
            )
            write_report(
                "ks_tables",
                repartition_for_write(
                    deciles.ks_table(summary, group_cols), group_cols
                ),
                group_cols,
            )
            return summary

        write_tasks = [
            write_ks_tables,
            partial(write_report, "roc_points", curve),
            partial(
                write_report,
                "confusion",
                confusion.with_precision_and_recall(confusion_df),
            ),
            partial(write_report, "left_out", invalid_counts),
        ]
        summary, *_ = runtime.run_concurrently(spark, write_tasks)
        return write_report(
            "metrics", deciles.headline_metrics(summary, group_cols, rounded=not signed)
        )


def repartition_for_write(
    report: DataFrame, partition_cols: Sequence[str]
) -> DataFrame:
    """Repartition a small report so that one task does not write all its partitions serially."""
    return report.repartition(
        report.sparkSession.sparkContext.defaultParallelism, *partition_cols
    )


def _compute_levels_and_roc_curve(
    rows: DataFrame,
    add_pooled: Callable,
    group_sizes: DataFrame,
    group_cols: Sequence[str],
    scratch: runtime.ScratchDirectory,
) -> tuple[DataFrame, DataFrame]:
    """Compute score levels and ROC points for ``add_pooled(rows)``, given its ``group_sizes``."""
    total_rows, max_group_size = group_sizes.agg(
        F.sum("total"), F.max("total")
    ).collect()[0]
    has_large_group = total_rows and max_group_size > runtime.get_skew_threshold(
        rows.sparkSession
    )
    if has_large_group and rows.select("score").schema[0].dataType == DoubleType():
        packed = PackedLevels.of(rows, group_cols, total_rows, scratch, add_pooled)
        return scratch.table(packed.stretches()), packed.curve()
    correct_count = F.expr("count_if(prediction = actual) AS correct")
    levels = scratch.table(
        roc.score_levels(add_pooled(rows), group_cols, correct_count)
    )
    return levels, roc.roc_curve_from_levels(levels, group_cols)


def _with_pooled_datasets(
    rows: DataFrame, pooled: Mapping[str, Sequence[str]]
) -> DataFrame:
    for name, source_datasets in pooled.items():
        source_df = rows.filter(F.col("dataset").isin(*source_datasets))
        rows = rows.union(source_df.withColumn("dataset", F.lit(name)))
    return rows


def _with_reused_datasets(report: DataFrame, reused: Mapping[str, str]) -> DataFrame:
    for alias, source in reused.items():
        names = F.when(F.col("dataset") == source, F.lit([source, alias]))
        report = report.withColumn(
            "dataset", F.explode(names.otherwise(F.array("dataset")))
        )
    return report
