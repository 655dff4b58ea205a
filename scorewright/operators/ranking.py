"""Exact ranks and running totals within groups of any size.

A window function sorts each group in a single task, so a plain window is used only after checking
that every group is small. Otherwise, values are range-partitioned into ranges of roughly equal
size (``__band``), and a heavily tied value is split further (``__part``). The window then runs
within each logical partition (``__cell``, keyed by range, tie split and group), and totals from
the group's preceding partitions are added as offsets. The rows are still shuffled only once. Range
bounds come from a sample; they affect task balance but never the result.

The input is scanned several times, so materialize it first if it is expensive or nondeterministic.
"""

from __future__ import annotations

import json
import math
from collections import Counter
from collections.abc import Callable, Mapping, Sequence
from itertools import pairwise

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from scorewright import runtime

# Together these cap the sample used to compute range bounds, regardless of table size.
MAX_SLICES = 32_768
SAMPLE_PER_SLICE = 20
MAX_SAMPLE_CHARACTERS = 2**26

# A group within one core's share of the rows is no straggler, so it stays unsplit up to this many slices.
MAX_SLICES_IN_ONE_TASK = 10

# The hash comes first so the sort can compare partition keys by a single number. The struct makes
# the join on the partition key null-safe and lets it reuse the window's partitioning.
_CELL = ["__cell_hash", "__cell"]
_COPY = "__copy"
_BYTES_PER_HASH = 32


def rank_rows(
    rows: DataFrame,
    by: Sequence[str],
    value_col: str,
    tie_break_cols: Sequence[str],
    falling: bool = True,
) -> DataFrame:
    """Rank each group by ``value_col``, which must be finite, then by ascending ``tie_break_cols``.

    Adds ``group_size``, ``rank`` (a 1-based row number) and ``mid_rank`` (the mean rank of the
    rows with the same value).
    """
    partitioned_df, order = _range_partition_rows(
        rows, by, value_col, tie_break_cols, falling
    )
    if partitioned_df is None:
        return _rank_small_groups(rows, by, order)

    range_window = _partition_order_window([*by, "__band"], falling)
    ties_in_other_partitions = F.sum("__size").over(
        _unbounded_window(range_window)
    ) - F.col("__size")
    offsets_df = _compute_partition_offsets(partitioned_df, by, falling).withColumn(
        "__tie_shift",
        ties_in_other_partitions / 2 - _exclusive_running_sum("__size", range_window),
    )
    return _rank_partitioned_rows(partitioned_df, offsets_df, order).select(
        *rows.columns,
        "group_size",
        "rank",
        F.expr("__earlier + mid_rank + __tie_shift AS mid_rank"),
    )


def bucket_totals(
    rows: DataFrame,
    by: Sequence[str],
    value_col: str,
    tie_break_cols: Sequence[str],
    falling: bool,
    bucket: Callable[[str, str], Column],
    sums: Sequence[str],
) -> DataFrame:
    """Compute the minimum of ``value_col`` and the totals of the ``sums`` columns per rank bucket.

    ``bucket`` maps a rank and a group size to one of a few contiguous rank ranges, such as deciles,
    and may also reference the ``by`` columns. Most partitions fall within one bucket and are
    aggregated directly. Only those that span a bucket boundary are shuffled and sorted.
    """
    agg_exprs = [
        F.min(value_col).alias(value_col),
        *[F.sum(name).alias(name) for name in sums],
    ]
    partitioned_df, order = _range_partition_rows(
        rows, by, value_col, tie_break_cols, falling
    )
    if partitioned_df is None:
        partials_df = _rank_small_groups(rows, by, order)
    else:
        offsets_df = runtime.materialize(
            _compute_partition_offsets(partitioned_df, by, falling, agg_exprs)
        )
        offsets_df = offsets_df.select("*", "__cell.*")
        first_bucket, last_bucket = (
            bucket(f"(__earlier + {position})", "group_size")
            for position in (1, "__size")
        )
        boundary_df = offsets_df.filter(first_bucket != last_bucket).select(
            *_CELL, "__earlier", "group_size"
        )
        if boundary_df.count() * _BYTES_PER_HASH <= runtime.broadcast_bytes(
            rows.sparkSession
        ):
            hashes_df = F.broadcast(boundary_df.select("__cell_hash"))
            partitioned_df = partitioned_df.join(hashes_df, "__cell_hash", "left_semi")
        single_bucket_df = offsets_df.filter(first_bucket == last_bucket).selectExpr(
            "*", "__earlier + 1 AS rank"
        )
        ranked_df = _rank_partitioned_rows(partitioned_df, boundary_df, order)
        partials_df = ranked_df.unionByName(single_bucket_df, allowMissingColumns=True)
    return partials_df.groupBy(*by, bucket("rank", "group_size").alias("bucket")).agg(
        *agg_exprs
    )


def running_totals(
    rows: DataFrame,
    by: Sequence[str],
    value_col: str,
    sums: Mapping[str, Column],
    extra_aggs: Sequence[Column] = (),
) -> DataFrame:
    """Aggregate each group by ``value_col`` and compute running totals in descending value order.

    Each additive aggregate in ``sums`` produces three columns: ``name`` at the value, ``cum_name``
    at or above it and ``all_name`` over the group. ``extra_aggs`` are not accumulated.
    """
    agg_exprs = [expr.alias(name) for name, expr in sums.items()]
    levels_df = rows.groupBy(*by, value_col).agg(*agg_exprs, *extra_aggs)
    bounds = _compute_range_bounds(rows, by, [value_col])
    if not bounds:
        return add_cumulative_sums(
            levels_df, Window.partitionBy(*by).orderBy(F.desc(value_col)), list(sums)
        )

    group_window = _partition_order_window(by, falling=True)
    offsets_df = (
        _with_partition_key(rows, by, value_col, bounds, F.lit(0))
        .groupBy(*_CELL)
        .agg(*agg_exprs)
    )
    offsets_df = offsets_df.select(
        *_CELL,
        *[
            _exclusive_running_sum(name, group_window).alias(f"__earlier_{name}")
            for name in sums
        ],
        *[
            F.sum(name).over(_unbounded_window(group_window)).alias(f"all_{name}")
            for name in sums
        ],
    )
    partition_window = _cumulative_window(
        Window.partitionBy(*_CELL).orderBy(F.desc(value_col))
    )
    local_totals_df = _with_partition_key(
        levels_df, by, value_col, bounds, F.lit(0)
    ).withColumns({f"cum_{name}": F.sum(name).over(partition_window) for name in sums})
    return _join_offsets(local_totals_df, offsets_df).select(
        *levels_df.columns,
        *[F.expr(f"__earlier_{name} + cum_{name} AS cum_{name}") for name in sums],
        *[f"all_{name}" for name in sums],
    )


def add_cumulative_sums(
    rows: DataFrame, window: WindowSpec, sum_cols: Sequence[str]
) -> DataFrame:
    """Add ``cum_<name>`` and ``all_<name>`` over a window whose partitions are known to be small."""
    return rows.select(
        "*",
        *[
            F.sum(name).over(_cumulative_window(window)).alias(f"cum_{name}")
            for name in sum_cols
        ],
        *[
            F.sum(name).over(_unbounded_window(window)).alias(f"all_{name}")
            for name in sum_cols
        ],
    )


def _range_partition_rows(
    rows: DataFrame,
    by: Sequence[str],
    value_col: str,
    tie_break_cols: Sequence[str],
    falling: bool,
) -> tuple[DataFrame | None, list]:
    """Return the rows with a partition key (None if every group is small) and the sort order."""
    sort_cols = [value_col, *tie_break_cols]
    order = [F.desc(value_col) if falling else F.asc(value_col), *tie_break_cols]
    bounds = _compute_range_bounds(rows, by, sort_cols)
    if not bounds:
        return None, order
    if _COPY not in tie_break_cols and any(
        bound == next_bound for bound, next_bound in pairwise(bounds)
    ):
        # Duplicate sort keys fill an entire slice. Add a unique ID so a bound can fall between them.
        rows = runtime.materialize_as_parquet(
            rows.withColumn(_COPY, F.monotonically_increasing_id())
        )
        return _range_partition_rows(
            rows, by, value_col, [*tie_break_cols, _COPY], falling
        )
    return (
        _with_partition_key(
            rows, by, value_col, bounds, _tie_split_index(rows, sort_cols, bounds)
        ),
        order,
    )


def _compute_range_bounds(
    rows: DataFrame, by: Sequence[str], sort_cols: Sequence[str]
) -> list[dict]:
    """Sample ascending bounds that split the rows evenly, or return [] if every group is small."""
    spark = rows.sparkSession
    total_rows, max_group_size = (
        rows.groupBy(*by).count().agg(F.sum("count"), F.max("count")).collect()[0]
    )
    slice_size = runtime.get_skew_threshold(spark)
    rows_per_core = (total_rows or 0) / spark.sparkContext.defaultParallelism
    if not total_rows or max_group_size <= max(
        slice_size, min(rows_per_core, MAX_SLICES_IN_ONE_TASK * slice_size)
    ):
        return []
    num_slices = min(math.ceil(total_rows / slice_size), MAX_SLICES)
    stride = min(SAMPLE_PER_SLICE, total_rows // num_slices)
    sample_df = rows.select(*sort_cols).sample(num_slices * stride / total_rows, seed=1)
    sample_df = sample_df.withColumn(sort_cols[0], _to_normalized_double(sort_cols[0]))
    # Any string is a valid bound, so sampled strings can be truncated to fit. Input rows are unchanged.
    max_length = MAX_SAMPLE_CHARACTERS // (num_slices * stride)
    string_cols = [
        name for name, data_type in sample_df.dtypes if data_type == "string"
    ]
    sample_df = sample_df.withColumns(
        {name: F.substring(name, 1, max_length) for name in string_cols}
    )
    sorted_keys = F.sort_array(F.collect_list(F.struct(*sort_cols)))
    bounds = F.filter(sorted_keys, lambda _, index: index % stride == 0)
    return json.loads(sample_df.agg(F.to_json(bounds)).collect()[0][0])


def _with_partition_key(
    rows: DataFrame, by: Sequence[str], value_col: str, bounds: list[dict], part: Column
) -> DataFrame:
    """Combine range, tie split and group into a partition key. Each bound value gets its own range."""
    bound_values = {bound[value_col] for bound in bounds}
    splits = sorted(
        {
            -math.inf,
            *bound_values,
            *(math.nextafter(v, math.inf) for v in bound_values),
            math.inf,
        }
    )
    bucketizer = Bucketizer(splits=splits, inputCol="__value", outputCol="__band")
    bucketized_df = bucketizer.transform(
        rows.withColumn("__value", _to_normalized_double(value_col))
    )
    partition_key = F.struct(
        F.col("__band").cast("int").alias("__band"), part.alias("__part"), *by
    )
    partitioned_df = bucketized_df.withColumn("__cell", partition_key).drop(
        "__value", "__band", *by
    )
    return partitioned_df.withColumn("__cell_hash", F.xxhash64("__cell"))


def _tie_split_index(
    rows: DataFrame, sort_cols: Sequence[str], bounds: list[dict]
) -> Column:
    """Count tied bounds at or below the sort key; return 0 unless the value spans multiple bounds."""
    value_col = sort_cols[0]
    value_counts = Counter(bound[value_col] for bound in bounds)
    bounds = [bound for bound in bounds if value_counts[bound[value_col]] > 1]
    if not bounds:
        return F.lit(0)
    key_schema = (
        rows.select(*sort_cols)
        .withColumn(value_col, _to_normalized_double(value_col))
        .schema
    )
    bounds_array = F.from_json(F.lit(json.dumps(bounds)), ArrayType(key_schema))

    def bisect(index: Column, stride: Column) -> Column:
        is_at_or_above = F.lit(True)
        for name in reversed(sort_cols):
            bound = F.get(bounds_array[name], index + stride - 1)
            is_above = bound.isNull() | (F.col(name) > bound)
            is_at_or_above = F.when(
                bound.eqNullSafe(F.col(name)), is_at_or_above
            ).otherwise(is_above)
        return F.when(
            (index + stride <= len(bounds)) & is_at_or_above, index + stride
        ).otherwise(index)

    strides = F.lit([2**power for power in reversed(range(len(bounds).bit_length()))])
    is_split = _to_normalized_double(value_col).isin(
        {bound[value_col] for bound in bounds}
    )
    return F.when(is_split, F.aggregate(strides, F.lit(0), bisect)).otherwise(0)


def _to_normalized_double(value_col: str) -> Column:
    """Cast to double and add zero to normalize -0.0, which Bucketizer distinguishes from 0.0."""
    return F.col(value_col).cast("double") + 0.0


def _compute_partition_offsets(
    partitioned_df: DataFrame,
    by: Sequence[str],
    falling: bool,
    extra_aggs: Sequence[Column] = (),
) -> DataFrame:
    """Return one row per partition with its size, group size and row offset within the group."""
    group_window = _partition_order_window(by, falling)
    partition_stats_df = partitioned_df.groupBy(*_CELL).agg(
        F.count("*").alias("__size"), *extra_aggs
    )
    return partition_stats_df.withColumns(
        {
            "__earlier": _exclusive_running_sum("__size", group_window),
            "group_size": F.sum("__size").over(_unbounded_window(group_window)),
        }
    )


def _rank_small_groups(rows: DataFrame, by: Sequence[str], order: list) -> DataFrame:
    group_window = Window.partitionBy(*by)
    group_size = F.count("*").over(_unbounded_window(group_window.orderBy(*order)))
    return _with_ranks(rows.withColumn("group_size", group_size), group_window, order)


def _rank_partitioned_rows(
    partitioned_df: DataFrame, offsets_df: DataFrame, order: list
) -> DataFrame:
    local_ranks_df = _with_ranks(partitioned_df, Window.partitionBy(*_CELL), order)
    return _join_offsets(local_ranks_df, offsets_df).withColumn(
        "rank", F.expr("__earlier + rank")
    )


def _with_ranks(rows: DataFrame, window: WindowSpec, order: list) -> DataFrame:
    rank = F.count("*").over(_cumulative_window(window.orderBy(*order)))
    value_window = window.orderBy(order[0])
    mid_rank = (F.rank().over(value_window) + F.count("*").over(value_window)) / 2
    # Apply the window with the full sort key first so that both windows share one sort.
    return rows.withColumn("rank", rank).withColumn("mid_rank", mid_rank)


def _join_offsets(partitioned_df: DataFrame, offsets_df: DataFrame) -> DataFrame:
    """Sort-merge join the offsets, reusing the window's partitioning and sort to avoid a shuffle."""
    return partitioned_df.join(offsets_df.hint("merge"), _CELL).select("*", "__cell.*")


def _partition_order_window(key_fields: Sequence[str], falling: bool) -> WindowSpec:
    range_order = F.desc("__cell.__band") if falling else F.asc("__cell.__band")
    window = Window.partitionBy(*[F.col("__cell")[name] for name in key_fields])
    return window.orderBy(range_order, "__cell.__part")


def _exclusive_running_sum(name: str, window: WindowSpec) -> Column:
    return F.sum(name).over(_cumulative_window(window)) - F.col(name)


def _cumulative_window(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, Window.currentRow)


def _unbounded_window(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
