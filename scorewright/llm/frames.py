"""DataFrame utilities shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from scorewright import runtime
from scorewright.functions import sql

_SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_ROW_OVERHEAD_BYTES = 64


def as_column(column: str | Column) -> Column:
    """Return a Column from a Column or a column name, which may contain dots or spaces."""
    return F.col(sql.quoted(column)) if isinstance(column, str) else column


def to_valid_text(column: str | Column) -> Column:
    """Cast to string, replacing null with an empty string and invalid UTF-8 with U+FFFD."""
    return F.make_valid_utf8(F.coalesce(as_column(column).cast("string"), F.lit("")))


def to_utf8_bytes(column: str | Column) -> Column:
    """Cast text to UTF-8 bytes, treating null as empty."""
    return F.coalesce(as_column(column).cast("binary"), F.lit(b""))


def propagate_null(source: str | Column, value: Column) -> Column:
    """Return null where ``source`` is null, and ``value`` otherwise."""
    return F.when(as_column(source).isNotNull(), value)


def estimate_size_bytes(df: DataFrame) -> int:
    """Estimate an upper bound on a materialized table's in-memory size, for broadcast decisions."""
    row_bytes = F.octet_length(F.to_json(F.struct("*"))) + _ROW_OVERHEAD_BYTES
    return df.agg(F.sum(row_bytes)).first()[0] or 0


@contextmanager
def scratch_workspace(
    spark: SparkSession, purpose: str
) -> Iterator[runtime.ScratchDirectory]:
    """Yield a scratch directory for a multi-step job, with shuffle file cleanup enabled.

    Each step is materialized as a table, so its shuffle files are deleted as soon as it is written.
    Peak disk usage then depends on the largest step rather than the sum of all steps.
    """
    previous_setting = spark.conf.get(_SHUFFLE_CLEANUP)
    spark.conf.set(_SHUFFLE_CLEANUP, "true")
    try:
        with runtime.ScratchDirectory(spark, purpose) as scratch:
            yield scratch
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP, previous_setting)
