"""Score a stream with the champion model, deduplicating observations by key."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace
from itertools import chain, pairwise

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from scorewright import runtime
from scorewright.functions import sql
from scorewright.models.bundle import Bundle
from scorewright.plans.scoring import score_and_deduplicate
from scorewright.sources import storage
from scorewright.sources.keyed_table import KeyedTable, merge_sum
from scorewright.sources.tables import write_table
from scorewright.streaming.runner import StreamJob

_MINUTES_PER_DAY = 1440

# Maximum number of minute ranges in the index lookup filter for one micro-batch.
_MAX_RANGES = 64


@dataclass(frozen=True)
class FeedScorer(StreamJob):
    """Streaming job that appends scored rows to ``scores``, skipping redelivered rows.

    Deduplicating in Spark's state store would require either a watermark, which drops late rows,
    or unbounded state. Because duplicates share the same ``time``, written keys are instead stored
    in a compacted index by day and minute. Each micro-batch reads only the index entries for its
    own days and minutes, and never rescans the scores.
    """

    bundle: Bundle
    key: str
    time: str
    keep: Sequence[str] = ()

    def start(self, stream_df: DataFrame) -> StreamingQuery:
        """Validate the raw input stream and start the scoring query."""
        self.bundle.model(self.bundle.champion).preparation.check(
            stream_df, "the stream"
        )
        required_cols = dict.fromkeys(
            [self.key, self.time, *self.keep, *self.bundle.feature_names()]
        )
        return self._run(
            stream_df.select(*sql.columns(required_cols)), self._score_batch
        )

    def read(self) -> DataFrame:
        """Return all rows scored so far."""
        schema = storage.read_json(self.spark, f"{self.output}/schema.json")["columns"]
        return (
            self.spark.read.schema(schema).parquet(self._scores).drop("week", "batch")
        )

    @property
    def _scores(self) -> str:
        return f"{self.output}/scores"

    @property
    def _index(self) -> KeyedTable:
        day_expr = f"floor(minute / {_MINUTES_PER_DAY})"
        key_table = self._table(lambda df: df.drop("part"), day_expr, "keys")
        return replace(key_table, order=["minute"])

    def _score_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        """Score and write a micro-batch. The index is updated last to mark the batch committed."""
        if self._index.ends_with(batch_id):
            return
        time_expr = f"CAST({sql.quoted(self.time)} AS TIMESTAMP_NTZ)"
        minute = F.expr(
            f"coalesce(timestampdiff(MINUTE, TIMESTAMP_NTZ '1970-01-01', {time_expr}), 0)"
        )
        scored_df = score_and_deduplicate(
            self.bundle, batch_df, self.key, [*self.keep, self.time]
        )
        with (
            runtime.cached(scored_df.withColumn("__minute", minute)) as cached_df,
            runtime.cached(self._not_yet_written(cached_df)) as new_df,
        ):
            self._write(new_df.drop("__minute"), batch_id)
            keys_df = new_df.select(sql.quoted(self.key), "__minute").toDF(
                "key", "minute"
            )
            self._index.upsert(keys_df, batch_id)

    def _not_yet_written(self, df: DataFrame) -> DataFrame:
        minutes = sorted(
            minute for (minute,) in df.select("__minute").distinct().collect()
        )
        index_df = self._index.unmerged(
            {minute // _MINUTES_PER_DAY for minute in minutes}
        )
        if index_df is None:
            return df
        predicate = " OR ".join(
            f"minute >= {low} AND minute <= {high}"
            for low, high in _compute_covering_ranges(minutes)
        )
        return df.join(
            index_df.filter(predicate).select("key").toDF(self.key),
            self.key,
            "left_anti",
        )

    def _write(self, df: DataFrame, batch_id: int) -> None:
        """Write each batch to its own directory so that a retry overwrites any partial output."""
        if batch_id == 0:
            metadata = {"columns": f"{df.schema.toDDL()}, batch long, week string"}
            storage.write_json(self.spark, f"{self.output}/schema.json", metadata)
        week = F.coalesce(
            F.trunc(F.to_date(self.time), "week").cast("string"), F.lit("unknown")
        )
        rebalanced_df = df.withColumn("week", week).hint("rebalance", "week")
        write_table(rebalanced_df, f"{self._scores}/batch={batch_id}", ["week"])


def _compute_covering_ranges(values: list[int]) -> list[tuple[int, int]]:
    """Cover ascending ``values`` with at most ``_MAX_RANGES`` ranges, split at the widest gaps."""
    gaps = [(low, high) for low, high in pairwise(values) if high - low > 1]
    widest_gaps = sorted(gaps, key=lambda gap: gap[0] - gap[1])[: _MAX_RANGES - 1]
    bounds = [values[0], *chain.from_iterable(sorted(widest_gaps)), values[-1]]
    return list(zip(bounds[::2], bounds[1::2]))


@dataclass(frozen=True)
class ScoreBandMonitor(FeedScorer):
    """Scorer that also aggregates rows by the date of ``time`` and score band (width 0.1)."""

    def bands(self) -> DataFrame:
        """Return the running row count and mean score per ``day`` and ``band``."""
        return self.table.read().selectExpr(
            "day", "band", "total", "scores / total AS mean_score"
        )

    @property
    def table(self) -> KeyedTable:
        """Aggregate table holding the row count and score sum per day and band."""
        return self._table(merge_sum(["day", "band"]))

    def _write(self, df: DataFrame, batch_id: int) -> None:
        super()._write(df, batch_id)
        increments_df = df.select(
            F.to_date(self.time).alias("day"),
            F.expr("least(int(floor(10 * score)), 9) AS band"),
            F.expr("1L AS total"),
            F.expr("score AS scores"),
        )
        self.table.upsert(increments_df, batch_id)
