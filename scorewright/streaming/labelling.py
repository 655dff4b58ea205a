"""Build a labelled table from a stream of rows and a stream of their outcomes."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from scorewright.config import Roles
from scorewright.functions import sql
from scorewright.operators.targets import labelled
from scorewright.sources.keyed_table import KEY_BUCKETS, KeyedTable, hash_bucket
from scorewright.streaming.runner import StreamJob


@dataclass(frozen=True)
class TargetAttacher(StreamJob):
    """Labels each row with its latest outcome of 0 or 1, preferring 1 on timestamp ties.

    Outcomes can arrive before their row or months after it, beyond any practical stream-stream join
    watermark. Both streams are therefore upserted by key into the same table, and early outcomes
    are excluded from ``read`` until their row arrives. Keys are hashed into ``buckets``, each of
    which is compacted independently.
    """

    roles: Roles
    reported_at: str
    buckets: int = KEY_BUCKETS

    def start(self, rows_df: DataFrame, outcomes_df: DataFrame) -> StreamingQuery:
        """Start consuming both streams. Rows with the same key are assumed to be duplicates."""
        key, target = self.roles.key, self.roles.target
        row = F.struct(*sql.columns(rows_df.drop(key).columns)).alias("row")
        outcome = F.struct(*sql.columns([self.reported_at, target])).alias("outcome")
        events_df = rows_df.select(key, row).unionByName(
            labelled(outcomes_df, target).select(key, outcome), allowMissingColumns=True
        )
        return self._run(events_df, self.table.upsert)

    def read(self) -> DataFrame:
        """Read all rows received so far, with a null target where no outcome has been reported."""
        outcome_cols = [
            F.col("outcome")[c].alias(c) for c in (self.roles.target, self.reported_at)
        ]
        return (
            self.table.read()
            .filter("row IS NOT NULL")
            .select(self.roles.key, "row.*", *outcome_cols)
        )

    @property
    def table(self) -> KeyedTable:
        """The table of each key's ``row`` and latest ``outcome``, either of which may be null."""
        return self._table(self._merge, hash_bucket(self.roles.key, self.buckets))

    def _merge(self, events_df: DataFrame) -> DataFrame:
        return events_df.groupBy(self.roles.key).agg(
            F.first("row", ignorenulls=True).alias("row"),
            F.max("outcome").alias("outcome"),
        )
