"""Bin-pack document pieces into as few fixed-length training sequences as possible.

Pieces of the same length are interchangeable, so a single plan for the whole corpus is computed
from the length histogram, and the n-th piece of a length is assigned the plan's n-th slot for that
length. Pieces are ranked within their partitions: each partition is sorted into one *run* per
length, and only the run sizes are shuffled to compute each run's starting rank.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from scorewright import runtime
from scorewright.errors import InputError
from scorewright.llm import frames
from scorewright.llm.packing_plan import Layout, plan_packing
from scorewright.operators.lookup import lookup
from scorewright.sources.tables import create_small_dataframe

_PLACEMENT_SCHEMA = "length long, first_rank long, end_rank long, first_sequence long, each long, start long"
_RUN_KEY = ["length", "part"]
_RUN_BYTES = 128


def pack(
    pieces: DataFrame,
    capacity: int,
    groups: int = 512,
    small_piece_ratio: float = 0.3,
    length_col: str = "length",
) -> DataFrame:
    """Return ``pieces`` with the ``sequence_id`` and ``offset`` assigned to each row.

    Sequences are numbered from 0 and filled from offset 0 without gaps. Every row is placed once,
    including duplicates. All columns are preserved, except that existing ``sequence_id`` and
    ``offset`` columns are replaced. Raises ``InputError`` if a length is null or not between 1 and
    ``capacity``. Rounding within groups adds at most one sequence per ``groups`` large pieces.
    """
    spark = pieces.sparkSession
    df = pieces.select(frames.as_column(length_col).cast("long"), F.struct("*"))
    df = df.toDF("length", "piece").sortWithinPartitions("length")
    id_cols = {
        "part": F.spark_partition_id(),
        "serial": F.monotonically_increasing_id(),
    }
    # Materialize so that the counts and the result see the same ids even if a task is rerun.
    df = runtime.materialize_as_parquet(df.withColumns(id_cols))
    runs = df.groupBy(*_RUN_KEY).agg(
        F.count("*").alias("count"), F.min("serial").alias("first")
    )

    valid_length = F.when(F.col("length").between(1, capacity), F.col("length"))
    totals = (
        runs.groupBy(valid_length)
        .agg(F.sum("count"), F.count("*").alias("runs"))
        .collect()
    )
    histogram = {length: count for length, count, _ in totals}
    if None in histogram:
        raise InputError(
            f"{histogram[None]} pieces have no length between 1 and {capacity}"
        )
    layouts = plan_packing(histogram, capacity, groups, small_piece_ratio)

    # Safe to broadcast: the plan has a few layouts per possible length, regardless of row count.
    placements = F.broadcast(
        create_small_dataframe(spark, _iter_placements(layouts), _PLACEMENT_SCHEMA)
    )
    ranked = _rank_within_length(df, runs, sum(row.runs for row in totals))
    packed = ranked.join(placements, "length").filter(
        "rank >= first_rank AND rank < end_rank"
    )
    passthrough_cols = [
        name for name in pieces.columns if name.lower() not in ("sequence_id", "offset")
    ]
    return packed.select(
        *[F.col("piece")[name].alias(name) for name in passthrough_cols],
        F.expr("first_sequence + (rank - first_rank) div each").alias("sequence_id"),
        F.expr("start + (rank - first_rank) % each * length").alias("offset"),
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Build one training row per sequence, with its token ``ids``, document ids and piece offsets.

    A sequence has at most ``capacity`` pieces, so the groups are small.
    """
    pieces = F.sort_array(F.collect_list(F.struct("offset", "doc_id", "ids"))).alias(
        "pieces"
    )
    sequences = packed.groupBy("sequence_id").agg(
        F.sum("length").alias("length"), pieces
    )
    return sequences.select(
        "sequence_id",
        "length",
        F.aggregate(
            "pieces.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
        ).alias("ids"),
        F.col("pieces.doc_id").alias("doc_ids"),
        F.col("pieces.offset").alias("offsets"),
    )


def _iter_placements(layouts: list[Layout]) -> Iterator[tuple]:
    next_rank, first_sequence = Counter(), 0
    for layout in layouts:
        offset = 0
        for length, per_sequence in layout.contents:
            end_rank = next_rank[length] + per_sequence * layout.sequences
            yield length, next_rank[
                length
            ], end_rank, first_sequence, per_sequence, offset
            next_rank[length], offset = end_rank, offset + per_sequence * length
        first_sequence += layout.sequences


def _rank_within_length(df: DataFrame, runs: DataFrame, num_runs: int) -> DataFrame:
    """Assign consecutive 0-based ranks to the pieces of each length, in partition order.

    The pieces are shuffled only if the runs table is too large to broadcast. No run is larger than
    a partition, so even then a frequent length is spread over many tasks, which avoids skew.
    """
    running_total = F.sum("count").over(Window.partitionBy("length").orderBy("part"))
    rank_offsets = runs.select(
        *_RUN_KEY, (running_total - F.col("count") - F.col("first")).alias("shift")
    )
    joined = lookup(df, rank_offsets, _RUN_KEY, num_runs * _RUN_BYTES)
    return joined.select("length", "piece", F.expr("serial + shift").alias("rank"))
