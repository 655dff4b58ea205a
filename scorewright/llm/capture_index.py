"""Build a sorted index of all captures in a set of web archives using an external merge sort.

Each archive is read once, and its captures are sorted into *runs* stored in a scratch table. Spark
range-partitions the runs into partitions of bounded size, and each task merges the run segments in
its partition with a loser tree. The sort key ends with the archive and record number, so even a
single URL can span many partitions.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator, Sequence
from itertools import count, groupby, islice
from operator import itemgetter
from typing import TypeVar

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from scorewright import runtime
from scorewright.llm import frames, tasks, warc
from scorewright.operators.lookup import lookup

T = TypeVar("T")

_SORT_KEY = ["url_key", "captured_micros", "page_order", "archive", "record_number"]
_CAPTURE_SCHEMA = (
    "url_key string, captured_micros long, page_order long, archive string, record_number long, "
    "page_id long, url string, record_type string, refers_to long, payload_bytes long, "
    "payload_digest string"
)
_URL = re.compile(
    r"(https?)://(?:[^/?#]*@)?([^/?#]*?)(?::(\d*))?(/[^?#]*)?(?:\?([^#]*))?(?:#.*)?"
)
_DEFAULT_PORTS = {"http": "80", "https": "443"}
_EXHAUSTED = object()


def build_capture_index(manifest: DataFrame, run_rows: int = 100_000) -> DataFrame:
    """Return every capture in the archives listed in ``manifest``, numbered in index order.

    Captures are ordered by ``url_key``, ``captured_at``, page id (nulls first), archive and record
    number. ``position`` is the global row number and ``visit`` is the row number within a URL key,
    both 1-based. Captures without a URL get an empty key. Runs and range partitions hold about
    ``run_rows`` captures each, which bounds memory per task.
    """
    spark = manifest.sparkSession
    with frames.scratch_workspace(spark, "captures") as scratch:
        runs = scratch.table(build_sorted_runs(manifest, run_rows))
        n_partitions = max(
            runs.count() // run_rows + 1, spark.sparkContext.defaultParallelism
        )
        partitioned = (
            runs.repartitionByRange(n_partitions, *_SORT_KEY)
            .sortWithinPartitions("archive", "run", "place")
            .select(F.spark_partition_id(), F.col("archive").alias("source"), "*")
            .drop("place")
        )
        schema = f"range int, position long, visit long, {_CAPTURE_SCHEMA}"
        merged = runtime.materialize_as_parquet(
            tasks.map_rows(partitioned, _merge_range, schema)
        )
    numbered = _add_range_offsets(merged)
    captured_at = F.timestamp_micros("captured_micros")
    return numbered.withColumn("captured_at", captured_at).drop(
        "captured_micros", "page_order"
    )


def build_sorted_runs(manifest: DataFrame, run_rows: int) -> DataFrame:
    """Sort each archive's captures into runs, adding a ``run`` id and in-run index ``place``."""

    def generate_runs(paths: Iterator[tuple]) -> Iterator[tuple]:
        for (path,) in paths:
            captures = map(_to_capture_row, warc.read_records(path))
            for run_id, rows in enumerate(
                iter(lambda: sorted(islice(captures, run_rows)), [])
            ):
                yield from ((run_id, i, *row) for i, row in enumerate(rows))

    return tasks.map_rows(
        warc.repartition_archives(manifest),
        generate_runs,
        f"run int, place int, {_CAPTURE_SCHEMA}",
    )


def _to_capture_row(record: warc.Record) -> tuple:
    order = -(2**63) if record.page_id is None else record.page_id
    key = (
        url_key(record.url),
        record.captured_micros,
        order,
        record.archive,
        record.record_number,
    )
    type_info = record.record_type, record.refers_to
    return (
        *key,
        record.page_id,
        record.url,
        *type_info,
        record.payload_bytes,
        record.payload_digest,
    )


def url_key(url: str | None) -> str:
    """Build a SURT-style key: ``https://www.Example.org/a?y&x`` becomes ``org,example)/a?x&y``.

    The scheme, user info, default port and fragment are dropped. Anything other than an HTTP(S) URL
    is only lowercased.
    """
    lowered = (url or "").lower()
    match = _URL.fullmatch(lowered)
    if not match:
        return lowered
    scheme, host, port, path, query = match.groups()
    reversed_host = ",".join(reversed(host.removeprefix("www.").rstrip(".").split(".")))
    port = f":{port}" if port and port != _DEFAULT_PORTS[scheme] else ""
    query = "?" + "&".join(sorted(query.split("&"))) if query else ""
    return f"{reversed_host}{port}){path or '/'}{query}"


def _merge_range(rows: Iterator[tuple]) -> Iterator[tuple]:
    for range_id, range_rows in groupby(rows, itemgetter(0)):
        runs = [
            [row[3:] for row in run] for _, run in groupby(range_rows, itemgetter(1, 2))
        ]
        positions = count(1)
        for _, url_captures in groupby(merge_sorted(runs), itemgetter(0)):
            for visit, capture in enumerate(url_captures, 1):
                yield range_id, next(positions), visit, *capture


def merge_sorted(runs: Sequence[Iterable[T]]) -> Iterator[T]:
    """Merge sorted runs with a loser tree (Knuth, volume 3, 5.4.1). Earlier runs win ties.

    Each internal node stores the run that lost the comparison there. When the winning run advances
    to its next item, only the comparisons on the path from its leaf to the root are repeated.
    """
    sources = list(map(iter, runs))
    heads = [next(source, _EXHAUSTED) for source in sources]
    n_runs = len(sources)

    def precedes(i: int, j: int) -> bool:
        if heads[i] is _EXHAUSTED or heads[j] is _EXHAUSTED:
            return heads[j] is _EXHAUSTED
        return (heads[i], i) < (heads[j], j)

    winners = [0] * n_runs + list(range(n_runs))
    losers = [0] * n_runs
    for node in range(n_runs - 1, 0, -1):
        left = winners[2 * node]
        right = winners[2 * node + 1]
        winners[node], losers[node] = (
            (left, right) if precedes(left, right) else (right, left)
        )

    winner = winners[1] if n_runs else None
    while n_runs and heads[winner] is not _EXHAUSTED:
        yield heads[winner]
        heads[winner], node = next(sources[winner], _EXHAUSTED), winner + n_runs
        while node := node // 2:
            if precedes(losers[node], winner):
                losers[node], winner = winner, losers[node]


def _add_range_offsets(merged: DataFrame) -> DataFrame:
    """Make ``position`` and ``visit`` global, using offsets from a one-row-per-range summary."""
    summary = merged.groupBy("range").agg(
        F.count("*").alias("captures"),
        F.min("url_key").alias("first_key"),
        F.max(F.struct("url_key", "visit")).alias("last"),
    )
    window = Window.orderBy("range")
    visits = F.sum("last.visit").over(
        Window.partitionBy("last.url_key").orderBy("range")
    )
    key_continues = F.lag("last.url_key").over(window) == F.col("first_key")
    offsets = runtime.materialize_as_parquet(
        summary.withColumn("visits", visits).select(
            "range",
            (F.sum("captures").over(window) - F.col("captures")).alias(
                "captures_before"
            ),
            F.when(key_continues, F.lag("visits").over(window))
            .otherwise(0)
            .alias("visits_before"),
        )
    )
    joined = lookup(merged, offsets, ["range"], frames.estimate_size_bytes(offsets))
    is_first_key = F.col("visit") == F.col("position")
    global_numbers = {
        "position": F.col("position") + F.col("captures_before"),
        "visit": F.col("visit")
        + F.when(is_first_key, F.col("visits_before")).otherwise(0),
    }
    return joined.withColumns(global_numbers).drop(
        "range", "captures_before", "visits_before"
    )
