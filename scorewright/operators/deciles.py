"""Score deciles and the metrics derived from them: KS tables and summary metrics.

Scored rows have the columns ``row_id``, ``actual`` (0 or 1), ``score`` and ``prediction``. Every
function evaluates all groups defined by ``by`` in a single query plan.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from scorewright import runtime
from scorewright.functions import scores
from scorewright.operators.lookup import lookup
from scorewright.operators.ranking import add_cumulative_sums, bucket_totals, rank_rows

KS_COLUMNS = (
    "decile",
    "total",
    "target",
    "non_target",
    "pct_target",
    "cum_target",
    "cum_non_target",
    "dist_target",
    "dist_non_target",
    "spread",
    "is_ks",
)

# Per-row SQL expressions that are summed to produce the decile totals.
_COUNT_AND_SUM_EXPRS = {
    "total": "1",
    "target": "int(actual = 1)",
    "non_target": "int(actual = 0)",
    "score_sum": "score",
}


def score_deciles(rows: DataFrame, by: Sequence[str], key: str = "row_id") -> DataFrame:
    """Rank by descending score, then ascending ``key``, and assign equal-count deciles.

    Adds ``rank``, ``decile`` and ``lead`` (the count of lower-scoring minus higher-scoring rows).
    """
    return rank_rows(rows, by, "score", [key]).select(
        *rows.columns,
        "rank",
        scores.equal_count_decile("rank", "group_size").alias("decile"),
        F.expr("group_size + 1 - 2 * mid_rank AS lead"),
    )


def quantile_deciles(
    rows: DataFrame, by: Sequence[str], key: str = "row_id"
) -> DataFrame:
    """Like ``score_deciles``, but rank in ascending order and split at interpolated quantiles."""
    return rank_rows(rows, by, "score", [key], falling=False).select(
        *rows.columns,
        "rank",
        scores.quantile_decile("rank", "group_size").alias("decile"),
        F.expr("2 * mid_rank - group_size - 1 AS lead"),
    )


def decile_counts(
    rows: DataFrame, by: Sequence[str], signed: bool = False
) -> DataFrame:
    """Aggregate each group into at most ten rows for KS tables, KS statistics and lift tables.

    By default, uses equal-count deciles and the absolute gap between the class CDFs. With
    ``signed``, uses quantile deciles and the signed gap, so that an inverted model gets no
    credit.
    """
    decile_fn = scores.quantile_decile if signed else scores.equal_count_decile
    measure_cols = [
        F.expr(expr).alias(name) for name, expr in _COUNT_AND_SUM_EXPRS.items()
    ]
    measures_df = rows.select(*by, "row_id", "score", *measure_cols)
    counts_df = bucket_totals(
        measures_df,
        by,
        "score",
        ["row_id"],
        not signed,
        decile_fn,
        list(_COUNT_AND_SUM_EXPRS),
    )
    counts_df = counts_df.withColumnsRenamed(
        {"bucket": "decile", "score": "lowest_score"}
    )
    return _with_cdf_gaps(counts_df, by, signed)


def decile_summary(
    rows: DataFrame, by: Sequence[str], signed: bool = False
) -> DataFrame:
    """Compute ``decile_counts`` plus the inputs to ``headline_metrics``. Requires a full sort."""
    rows = rows.select(*by, "row_id", "actual", "score", "prediction")
    ranked_df = quantile_deciles(rows, by) if signed else score_deciles(rows, by)
    counts_df = ranked_df.groupBy(*by, "decile").agg(
        *[
            F.expr(f"sum({expr}) AS {name}")
            for name, expr in _COUNT_AND_SUM_EXPRS.items()
        ],
        F.expr("min(score) AS lowest_score"),
        F.expr("count_if(prediction = actual) AS correct"),
        F.expr("sum(lead * actual) AS target_lead"),
    )
    return _with_cdf_gaps(counts_df, by, signed)


def summary_from_levels(
    levels_df: DataFrame,
    rows: DataFrame,
    by: Sequence[str],
    signed: bool,
    scratch_dir: runtime.ScratchDirectory,
) -> DataFrame:
    """Compute ``decile_summary`` from stored per-score aggregates, without re-sorting ``rows``.

    ``levels_df`` must also count the ``correct`` predictions at each score level. Most levels fall
    within one decile, so only rows tied across a boundary are ranked. Adjacent levels in a decile
    may be pre-aggregated under their minimum score, with their ``score_sum`` and ``target_lead``.
    """
    decile_fn = scores.quantile_decile if signed else scores.equal_count_decile
    levels_df = levels_df.selectExpr(
        "*",
        "positives + negatives AS total",
        "all_positives + all_negatives AS group_size",
        "cum_positives + cum_negatives - positives - negatives AS higher",
        "all_positives + all_negatives - cum_positives - cum_negatives AS lower",
    ).selectExpr(
        "*", f"{'lower' if signed else 'higher'} AS earlier", "lower - higher AS lead"
    )
    first_decile, last_decile = (
        decile_fn(f"(earlier + {position})", "group_size") for position in (1, "total")
    )
    sum_cols = {
        "score_sum": F.expr("total * score"),
        "target_lead": F.expr("double(lead) * positives"),
    }
    missing_cols = {
        name: expr for name, expr in sum_cols.items() if name not in levels_df.columns
    }
    assigned_df = levels_df.filter(first_decile == last_decile).withColumns(
        {"decile": first_decile} | missing_cols
    )

    level_key = F.struct(*by, "score").alias("level")
    boundary_df = levels_df.filter(first_decile != last_decile).select(
        level_key, "earlier", "lead", F.col("group_size").alias("size")
    )
    boundary_bytes = boundary_df.agg(
        F.sum(F.octet_length(F.to_json(F.struct("*"))))
    ).collect()[0][0]
    if boundary_bytes:
        if boundary_bytes <= runtime.broadcast_bytes(rows.sparkSession):
            # A semi join on the score hash drops most rows far more cheaply than a struct key lookup.
            hashes_df = F.broadcast(
                boundary_df.select(F.xxhash64("level.score").alias("__hash"))
            )
            rows = rows.withColumn("__hash", F.xxhash64("score")).join(
                hashes_df, "__hash", "semi"
            )
        keyed_df = rows.select(level_key, "row_id", "actual", "prediction")
        tied_df = lookup(keyed_df, boundary_df, ["level"], boundary_bytes).filter(
            "earlier IS NOT NULL"
        )
        tied_df = scratch_dir.table(tied_df.select("*", "level.*").drop("level"))
        tie_counts_df = _split_ties_across_deciles(tied_df, by, decile_fn).withColumns(
            sum_cols
        )
        assigned_df = assigned_df.unionByName(tie_counts_df, allowMissingColumns=True)
    counts_df = assigned_df.groupBy(*by, "decile").agg(
        F.expr("sum(total) AS total"),
        F.expr("sum(positives) AS target"),
        F.expr("sum(total - positives) AS non_target"),
        F.expr("sum(score_sum) AS score_sum"),
        F.expr("min(score) AS lowest_score"),
        F.expr("sum(correct) AS correct"),
        F.expr("sum(target_lead) AS target_lead"),
    )
    return _with_cdf_gaps(counts_df, by, signed)


def ks_table(counts_df: DataFrame, by: Sequence[str]) -> DataFrame:
    """Return class counts, cumulative class percentages and their spread for each decile."""
    percentages = {
        "pct_target": F.expr("100 * target / total"),
        "dist_target": F.expr("try_divide(100 * cum_target, all_target)"),
        "dist_non_target": F.expr("try_divide(100 * cum_non_target, all_non_target)"),
        "spread": F.expr("try_divide(double(100 * gap), double(pairs))"),
    }
    return counts_df.withColumns(percentages).select(*by, *KS_COLUMNS)


def lift_table(counts_df: DataFrame, by: Sequence[str]) -> DataFrame:
    """Return each decile's mean score, target rate and lift over the group's overall rate."""
    overall_rate = "all_target / (all_target + all_non_target)"
    return counts_df.selectExpr(
        *by,
        "decile",
        "total",
        "score_sum / total AS mean_score",
        "target / total AS target_rate",
        f"try_divide(target / total, {overall_rate}) AS lift",
        f"try_divide(cum_target / (cum_target + cum_non_target), {overall_rate}) AS cum_lift",
    )


def ks_statistic(
    counts_df: DataFrame, by: Sequence[str], rounded: bool = True
) -> DataFrame:
    """Return the maximum spread (KS), the first decile to reach it and that decile's lowest score."""
    return counts_df.groupBy(*by).agg(
        _max_ks_spread(rounded).alias("ks"),
        F.expr("min(decile) FILTER (WHERE is_ks) AS ks_decile"),
        F.expr("max(lowest_score) FILTER (WHERE is_ks) AS cutoff_score"),
    )


def headline_metrics(
    summary_df: DataFrame, by: Sequence[str], rounded: bool = True
) -> DataFrame:
    """Compute row counts, ROC AUC, accuracy and KS. AUC and KS are null for single-class groups.

    The AUC is exact. Summing ``lead`` over the positives gives concordant minus discordant pairs,
    because pairs of two positives cancel out.
    """
    pair_count = F.max("pairs").cast("double")
    return summary_df.groupBy(*by).agg(
        F.sum("total").alias("total"),
        F.sum("target").alias("positives"),
        F.try_divide(pair_count + F.sum("target_lead"), 2 * pair_count).alias("roc"),
        (F.sum("correct") / F.sum("total")).alias("accuracy"),
        _max_ks_spread(rounded).alias("ks"),
    )


def _split_ties_across_deciles(
    tied_df: DataFrame, by: Sequence[str], decile_fn: Callable[[str, str], Column]
) -> DataFrame:
    """Count tied rows per score level and decile, breaking ties by ascending ``row_id``.

    Tree models produce tied scores for most rows. A numeric value monotonic in the key allows
    range partitioning, so only the ranges that span a decile boundary are sorted.
    """
    has_integral_id = isinstance(tied_df.schema["row_id"].dataType, IntegralType)
    sort_value = (
        F.expr("coalesce(double(row_id), -1e19)") if has_integral_id else F.lit(0.0)
    )
    count_cols = {
        "positives": F.expr("int(actual = 1)"),
        "total": F.lit(1),
        "correct": F.expr("int(prediction <=> actual)"),
    }

    def assign_decile(rank_expr: str, _: str) -> Column:
        return decile_fn(f"(earlier + {rank_expr})", "size")

    rows = tied_df.withColumns(count_cols | {"__place": sort_value})
    level_cols = [*by, "score", "earlier", "lead", "size"]
    counts_df = bucket_totals(
        rows, level_cols, "__place", ["row_id"], False, assign_decile, list(count_cols)
    )
    return counts_df.withColumnRenamed("bucket", "decile")


def _with_cdf_gaps(counts_df: DataFrame, by: Sequence[str], signed: bool) -> DataFrame:
    """Add the exact ``gap`` between the class CDFs, in units of 1 / ``pairs``."""
    group_window = Window.partitionBy(*by)
    gap = scores.scaled_share_difference(
        *map(F.col, ["cum_target", "all_target", "cum_non_target", "all_non_target"])
    )
    pair_count = scores.exact_product(F.col("all_target"), F.col("all_non_target"))
    return (
        add_cumulative_sums(
            counts_df, group_window.orderBy("decile"), ["target", "non_target"]
        )
        .withColumns({"gap": gap if signed else F.abs(gap), "pairs": pair_count})
        .withColumn(
            "is_ks",
            (F.col("pairs") > 0) & (F.col("gap") == F.max("gap").over(group_window)),
        )
    )


def _max_ks_spread(rounded: bool) -> Column:
    max_gap, pair_count = F.max("gap"), F.max("pairs")
    if rounded:
        return scores.rounded_percentage(max_gap, pair_count)
    return F.try_divide((100 * max_gap).cast("double"), pair_count.cast("double"))
