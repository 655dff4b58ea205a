"""Crash-safe upserts into plain Parquet tables."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from scorewright.errors import InputError
from scorewright.functions import sql
from scorewright.sources import storage
from scorewright.sources.tables import write_table

MergeFunction = Callable[[DataFrame], DataFrame]

# Maps each bucket to its [part number, row count] entries, oldest first.
PartManifest = dict[str, list[list[int]]]

KEY_BUCKETS = 16

_SMALL_PAGE_OPTIONS = {"parquet.page.row.count.limit": "1024"}


def hash_bucket(key: str, num_buckets: int) -> str:
    """Return a SQL expression that hashes ``key`` evenly into ``num_buckets`` buckets."""
    return f"pmod(xxhash64({sql.quoted(key)}), {num_buckets:d})"


@dataclass(frozen=True)
class KeyedTable:
    """A single-writer, merge-on-read table with one row per key.

    An upsert writes only the changed keys as a new part, then commits that part to a journal.
    Readers see the previous snapshot until the commit. ``merge`` reduces rows to one per key and
    may use the ``part`` column, which increases with every upsert.

    The SQL expression ``bucket`` maps each key to an integer. When a bucket reaches ``max_parts``,
    its recent parts are compacted into the next one. An older part is included only once the newer
    parts total at least half its size, so each row is rewritten a logarithmic number of times. An
    upsert fully rewrites at most an eighth of the buckets, or one if there are fewer than eight.
    Files are sorted by ``order`` to enable data skipping for filters on those columns.
    """

    spark: SparkSession
    path: str
    merge: MergeFunction
    max_parts: int = 8
    bucket: str = "0"
    order: Sequence[str] = ()

    def upsert(self, updates_df: DataFrame, batch_id: int | None = None) -> None:
        """Merge ``updates_df`` into the table. Replaying the last committed batch is a no-op."""
        state = self._state()
        if batch_id is not None and batch_id == state["batch_id"]:
            return
        part = state["part"] + 1
        parts_to_compact = self._due_for_folding(state["parts"])
        updates_df = updates_df.withColumn("part", F.lit(part))
        if parts_to_compact:
            updates_df = self._read_parts(parts_to_compact, state).unionByName(
                updates_df
            )
        merged_df = self.merge(updates_df)
        bucketed_df = merged_df.withColumn("bucket", F.expr(f"bigint({self.bucket})"))
        bucketed_df = bucketed_df.hint("rebalance", "bucket").sortWithinPartitions(
            "bucket", *self.order
        )
        written_df = write_table(
            bucketed_df, self._folder(part), ["bucket"], options=_SMALL_PAGE_OPTIONS
        )

        parts = {
            bucket: [
                entry
                for entry in entries
                if entry not in parts_to_compact.get(bucket, [])
            ]
            for bucket, entries in state["parts"].items()
        }
        for bucket, row_count in written_df.groupBy("bucket").count().collect():
            parts.setdefault(str(bucket), []).append([part, row_count])
        commit_info = {
            "part": part,
            "batch_id": batch_id,
            "schema": merged_df.schema.jsonValue(),
        }
        self._journal.append(state | commit_info | {"parts": parts})

    def ends_with(self, batch_id: int) -> bool:
        """Return whether ``batch_id`` is the last committed batch."""
        return self._state()["batch_id"] == batch_id

    def read(self) -> DataFrame:
        """Read the latest committed snapshot, merging only buckets that have multiple parts."""
        state = self._state()
        if not state["part"]:
            raise InputError(f"nothing has been written to {self.path} yet")
        multi_part = {
            bucket: parts for bucket, parts in state["parts"].items() if len(parts) > 1
        }
        single_part = {
            bucket: parts for bucket, parts in state["parts"].items() if len(parts) == 1
        }
        df = self._read_parts(single_part, state).drop("part")
        return (
            df.unionByName(self.merge(self._read_parts(multi_part, state)))
            if multi_part
            else df
        )

    def unmerged(self, buckets: Iterable[int]) -> DataFrame | None:
        """Read ``buckets`` without merging, so keys may repeat. Return None if they are empty."""
        state = self._state()
        parts = {
            name: state["parts"][name]
            for name in map(str, buckets)
            if name in state["parts"]
        }
        return self._read_parts(parts, state).drop("part") if parts else None

    def superseded_folders(self) -> list[str]:
        """List directories superseded by compaction, which a retention job may delete."""
        state = self._state()
        written_dirs = (
            f"{self._folder(part)}/{name}"
            for part in range(1, state["part"])
            for name in storage.list_names(self.spark, self._folder(part))
            if name.startswith("bucket=")
        )
        active_dirs = set(self._folders(state["parts"]))
        return [directory for directory in written_dirs if directory not in active_dirs]

    @property
    def _journal(self) -> storage.Journal:
        return storage.Journal(self.spark, f"{self.path}/journal")

    def _state(self) -> dict:
        initial_state = {
            "bucket": self.bucket,
            "part": 0,
            "parts": {},
            "batch_id": None,
        }
        state = self._journal.latest() or initial_state
        if state.get("bucket") != self.bucket:
            raise InputError(
                f"{self.path} was written with other buckets: {state.get('bucket')}"
            )
        return state

    def _due_for_folding(self, parts: PartManifest) -> PartManifest:
        parts_to_compact = {}
        rewrites_left = max(1, len(parts) // 8)
        for bucket, entries in sorted(parts.items(), key=lambda item: -len(item[1])):
            if len(entries) < self.max_parts:
                break
            start = len(entries) - 1
            while start and entries[start - 1][1] <= 2 * sum(
                count for _, count in entries[start:]
            ):
                start -= 1
            if start or rewrites_left:
                parts_to_compact[bucket], rewrites_left = entries[
                    start:
                ], rewrites_left - (start == 0)
        return parts_to_compact

    def _folder(self, part: int) -> str:
        return f"{self.path}/rows/part={part}"

    def _folders(self, parts: PartManifest) -> list[str]:
        return [
            f"{self._folder(part)}/bucket={name}"
            for name in parts
            for part, _ in parts[name]
        ]

    def _read_parts(self, parts: PartManifest, state: dict) -> DataFrame:
        schema = (
            StructType.fromJson(state["schema"])
            .add("part", "integer")
            .add("bucket", "long")
        )
        reader = self.spark.read.schema(schema).option("basePath", f"{self.path}/rows")
        return reader.parquet(*self._folders(parts)).drop("bucket")


def merge_latest(keys: Sequence[str]) -> MergeFunction:
    """Return a merge function that keeps the most recently upserted row for each key."""

    def merge(df: DataFrame) -> DataFrame:
        values = F.struct(*df.drop(*keys, "part").columns)
        return (
            df.groupBy(*keys)
            .agg(F.max_by(values, "part").alias("row"))
            .select(*keys, "row.*")
        )

    return merge


def merge_sum(keys: Sequence[str]) -> MergeFunction:
    """Return a merge function that sums each key's values across upserts."""

    def merge(df: DataFrame) -> DataFrame:
        value_cols = df.drop(*keys, "part").columns
        return df.groupBy(*keys).agg(*[F.sum(name).alias(name) for name in value_cols])

    return merge
