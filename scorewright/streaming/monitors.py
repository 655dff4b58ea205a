"""Streaming monitors that maintain running counts, with one small state entry per group or week.

Replayed micro-batches are rewritten rather than skipped: the writes are idempotent, and Spark only
commits state for batches that were consumed.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from scorewright.config import MAX_MISSING_RATE, Roles
from scorewright.operators.columns import feature_names
from scorewright.operators.confusion import confusion_counts
from scorewright.operators.missing import missing_counts
from scorewright.operators.scored import filter_valid_predictions
from scorewright.sources.keyed_table import KeyedTable, merge_latest
from scorewright.streaming.runner import StreamJob


@dataclass(frozen=True)
class ConfusionMonitor(StreamJob):
    """Tracks confusion matrix counts and accuracy for scored rows, grouped by the ``by`` columns."""

    by: Sequence[str]

    def start(self, scored_df: DataFrame) -> StreamingQuery:
        """Start monitoring a stream of scored rows."""
        counts_df = confusion_counts(filter_valid_predictions(scored_df), self.by).drop(
            "total"
        )
        return self._run(
            counts_df, lambda batch_df, _: self.table.upsert(batch_df), "update"
        )

    @property
    def table(self) -> KeyedTable:
        """The table of running confusion matrix counts per group."""
        return self._table(merge_latest(self.by))


@dataclass(frozen=True)
class MissingValueMonitor(StreamJob):
    """Tracks missing values per feature and week, using ``time`` as the event-time column.

    No watermark is set, so late-arriving rows are always counted in their event-time week.
    """

    roles: Roles
    time: str
    max_missing_rate: float = MAX_MISSING_RATE

    def start(self, raw_df: DataFrame) -> StreamingQuery:
        """Start monitoring a stream of raw rows."""
        week = F.trunc(F.to_date(self.time), "week").alias("week_start")
        profile_df = missing_counts(raw_df, feature_names(raw_df, self.roles), [week])
        flagged_df = profile_df.withColumn(
            "is_sparse", F.col("missing_rate") > self.max_missing_rate
        )
        return self._run(
            flagged_df, lambda batch_df, _: self.table.upsert(batch_df), "update"
        )

    @property
    def table(self) -> KeyedTable:
        """The table of running missing-value statistics per week and feature."""
        return self._table(merge_latest(["week_start", "variable"]))
