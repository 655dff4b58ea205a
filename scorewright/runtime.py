"""Spark session utilities: tuning settings, shared scratch storage and concurrent jobs."""

from __future__ import annotations

import os
import re
import uuid
from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import Self, TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, Row, SparkSession

from scorewright.errors import InputError
from scorewright.sources import storage

SLICE_ROWS_CONF = "spark.scorewright.sliceRows"
BROADCAST_BYTES_CONF = "spark.scorewright.broadcastBytes"
LOCAL_SCRATCH_ENV_VAR = "SCOREWRIGHT_LOCAL_SCRATCH"

T = TypeVar("T")


def get_skew_threshold(spark: SparkSession) -> int:
    """Return the row count above which a skewed group or join key is split across tasks."""
    return int(spark.conf.get(SLICE_ROWS_CONF, "100000"))


def broadcast_bytes(spark: SparkSession) -> int:
    """Return the maximum measured size, in bytes, at which a lookup table is broadcast."""
    return int(spark.conf.get(BROADCAST_BYTES_CONF, str(32 * 2**20)))


def get_shared_dir(spark: SparkSession) -> str:
    """The folder that all executors can reach, as named by ``spark.checkpoint.dir``.

    Only a local session may leave the setting out. It then uses the folder in the environment
    variable ``SCOREWRIGHT_LOCAL_SCRATCH``, or else one in its warehouse.
    """
    sc = spark.sparkContext
    shared_dir = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not shared_dir:
        if not re.fullmatch(r"local(\[.*\])?", sc.master):
            raise InputError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        warehouse_dir = spark.conf.get("spark.sql.warehouse.dir")
        shared_dir = (
            os.environ.get(LOCAL_SCRATCH_ENV_VAR) or f"{warehouse_dir}/_scratch"
        )
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(shared_dir)
    return shared_dir.rstrip("/")


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique scratch path in the shared directory."""
    return f"{get_shared_dir(spark)}/scorewright/{prefix}-{uuid.uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df`` to the shared directory so it survives executor loss."""
    get_shared_dir(df.sparkSession)
    return df.checkpoint()


def materialize_as_parquet(df: DataFrame) -> DataFrame:
    """Materialize ``df`` as Parquet: slower to write than a checkpoint, much faster to rescan."""
    return _write_and_reload(df, new_scratch_path(df.sparkSession, "rows"))


def _write_and_reload(df: DataFrame, path: str) -> DataFrame:
    df.write.parquet(path, compression="zstd")
    return df.sparkSession.read.schema(df.schema).parquet(path)


class ScratchDirectory:
    """Context manager for a temporary directory of intermediate tables, deleted on exit.

    Data needed after the block must be written elsewhere, for example by ``materialize``.
    """

    def __init__(self, spark: SparkSession, prefix: str):
        self._spark = spark
        self._folder = new_scratch_path(spark, prefix)

    def path(self) -> str:
        """Return a unique path inside the directory."""
        return f"{self._folder}/{uuid.uuid4().hex}"

    def table(self, df: DataFrame) -> DataFrame:
        """Materialize ``df`` as a temporary Parquet table that survives executor loss."""
        return _write_and_reload(df, self.path())

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *exc_info: object) -> None:
        fs, hadoop_path = storage.resolve_hadoop_path(self._spark, self._folder)
        fs.delete(hadoop_path, True)


@contextmanager
def cached(df: DataFrame) -> Iterator[DataFrame]:
    """Persist ``df`` for the duration of a ``with`` block and unpersist it on exit."""
    df.persist()
    try:
        yield df
    finally:
        df.unpersist()


def collect_settings(df: DataFrame, description: str, max_rows: int) -> list[Row]:
    """Collect a settings table to the driver, raising ``InputError`` if it exceeds ``max_rows``."""
    rows = df.take(max_rows + 1)
    if len(rows) > max_rows:
        raise InputError(f"expected at most {max_rows} {description}")
    return rows


def run_concurrently(
    spark: SparkSession, tasks: Iterable[Callable[[], T]], max_workers: int = 6
) -> list[T]:
    """Run independent Spark actions in a thread pool and return their results in input order."""
    with ThreadPoolExecutor(max_workers) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(task)) for task in tasks
        ]
        return [future.result() for future in futures]
