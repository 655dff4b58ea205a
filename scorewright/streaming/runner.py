"""Shared streaming utilities: file sources, checkpointing and idempotent micro-batch handling."""

from __future__ import annotations

import posixpath
from collections.abc import Callable
from dataclasses import KW_ONLY, dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader, StreamingQuery
from pyspark.sql.types import StructType

from scorewright.sources import storage
from scorewright.sources.keyed_table import KeyedTable, MergeFunction

MAX_BATCH_BYTES_PER_CORE = 2**30


def create_file_stream_reader(
    spark: SparkSession, schema: StructType | str
) -> DataStreamReader:
    """Create a stream reader whose maximum micro-batch size scales with cluster parallelism."""
    max_bytes = MAX_BATCH_BYTES_PER_CORE * spark.sparkContext.defaultParallelism
    return spark.readStream.schema(schema).option("maxBytesPerTrigger", max_bytes)


def read_parquet_stream(
    spark: SparkSession, path: str, schema: StructType | str
) -> DataFrame:
    """Read the Parquet files at ``path`` as a stream, processing each file once."""
    if storage.is_file(spark, path):
        # Spark's file source needs a directory or glob, so pass a single file as a glob.
        directory, name = posixpath.split(path)
        path = posixpath.join(directory, f"{{{name}}}")
    return create_file_stream_reader(spark, schema).parquet(path)


@dataclass(frozen=True)
class StreamJob:
    """Base class for streaming jobs that store their checkpoint and results under ``output``.

    On restart, the job resumes from its checkpoint and Spark replays the uncommitted batch, so all
    writes must be idempotent. With a trigger ``interval`` such as ``"5 minutes"`` the job runs
    indefinitely; otherwise it processes the available data and stops. Each table bucket is
    compacted when it reaches ``max_parts`` parts.
    """

    spark: SparkSession
    output: str
    _: KW_ONLY
    interval: str | None = None
    max_parts: int = KeyedTable.max_parts

    def _run(
        self,
        stream_df: DataFrame,
        process_batch: Callable[[DataFrame, int], object],
        mode: str = "append",
    ) -> StreamingQuery:
        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        return (
            stream_df.writeStream.outputMode(mode)
            .foreachBatch(process_batch)
            .option("checkpointLocation", f"{self.output}/checkpoint")
            .trigger(**trigger)
            .start()
        )

    def _table(
        self, merge: MergeFunction, bucket: str = "0", name: str = "table"
    ) -> KeyedTable:
        return KeyedTable(
            self.spark, f"{self.output}/{name}", merge, self.max_parts, bucket
        )
