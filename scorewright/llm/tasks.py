"""Helpers for running this package's Python code in Spark tasks on size-bounded Arrow batches."""

from __future__ import annotations

import importlib.util
import io
import zipfile
from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema, to_arrow_type
from pyspark.sql.types import DataType

from scorewright import runtime
from scorewright.sources import storage

CHUNK_BYTES = 4 * 2**20
_ROWS_AT_ONCE = 1024
_BATCH_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch"

Batches = Iterator[pa.RecordBatch]


def prepare_workers(spark: SparkSession) -> None:
    """Ship the package to the executors if it is missing, and limit the Arrow batch size.

    Each batch has several copies, off-heap and in the Python worker, and Spark's default size suits
    short rows rather than documents. A size already configured on the session is not overridden.
    """
    if spark.conf.get(_BATCH_BYTES, None) is None:
        spark.conf.set(
            _BATCH_BYTES, CHUNK_BYTES * 7 // 8
        )  # Batches slightly exceed this limit.
    _ship_package_once(spark.sparkContext)


@cache
def _ship_package_once(sc: SparkContext) -> None:
    spark = SparkSession.active()
    package_dir = Path(runtime.__file__).parent
    zip_buffer = io.BytesIO()

    def check_importable(batches: Batches) -> Batches:
        for _ in batches:
            yield pa.record_batch(
                {"found": [importlib.util.find_spec(package_dir.name) is not None]}
            )

    if (
        spark.range(0, 1, 1, 1)
        .mapInArrow(check_importable, "found boolean")
        .collect()[0]
        .found
    ):
        return
    with zipfile.ZipFile(zip_buffer, "w") as archive:
        for source in sorted(package_dir.rglob("*.py")):
            archive.writestr(
                source.relative_to(package_dir.parent).as_posix(), source.read_bytes()
            )
    path = f"{runtime.new_scratch_path(spark, 'code')}.zip"
    storage.write_bytes(spark, path, zip_buffer.getvalue())
    sc.addPyFile(storage.qualify_path(spark, path))


def column_function(
    column: Column,
    func: Callable[[pa.Array], object],
    return_type: str,
    chunk_bytes: int = CHUNK_BYTES,
) -> Column:
    """Apply ``func`` to a string, binary or array column in chunks of about ``chunk_bytes``.

    ``func`` must return one value of the SQL type ``return_type`` per input value. Values are never
    split across chunks.
    """
    prepare_workers(SparkSession.active())
    spark_type = DataType.fromDDL(return_type)
    arrow_type = to_arrow_type(spark_type)

    def apply_in_chunks(batch: pa.Array) -> pa.Array:
        length_func = (
            pc.list_value_length if pa.types.is_list(batch.type) else pc.binary_length
        )
        sizes = length_func(batch).fill_null(0).to_numpy()
        results = [
            func(batch[row_slice]) for row_slice in slice_by_size(sizes, chunk_bytes)
        ]
        _release_memory()
        return pa.concat_arrays(
            [pa.array(result, arrow_type) for result in results or [[]]]
        )

    return F.arrow_udf(apply_in_chunks, spark_type)(column)


def map_batches(
    rows: DataFrame, func: Callable[[Batches], Iterable], schema: str
) -> DataFrame:
    """Apply ``func`` with ``mapInArrow``. It must yield lists of columns in ``schema`` order."""
    prepare_workers(rows.sparkSession)
    spark_schema = DataType.fromDDL(schema)
    arrow_schema = to_arrow_schema(spark_schema)

    def process_partition(batches: Batches) -> Batches:
        for columns in func(batches):
            yield pa.record_batch(list(columns), schema=arrow_schema)
        _release_memory()

    return rows.mapInArrow(process_partition, spark_schema)


def map_rows(
    rows: DataFrame, func: Callable[[Iterator[tuple]], Iterable[tuple]], schema: str
) -> DataFrame:
    """Stream each partition through ``func`` as tuples, using Arrow batches for serialization."""
    return map_batches(
        rows, lambda batches: _as_columns(func(_as_tuples(batches))), schema
    )


def _release_memory() -> None:
    """Release unused Arrow memory so reused workers do not retain each pool's peak allocation."""
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


def _as_tuples(batches: Batches) -> Iterator[tuple]:
    for batch in batches:
        for start in range(0, len(batch), _ROWS_AT_ONCE):
            yield from zip(
                *(column.to_pylist() for column in batch.slice(start, _ROWS_AT_ONCE))
            )


def _as_columns(rows: Iterable[tuple]) -> Iterator[Iterable[Sequence]]:
    buffer, size = [], 0
    for row in rows:
        buffer.append(row)
        size += _text_size(row)
        if len(buffer) == _ROWS_AT_ONCE or size >= CHUNK_BYTES:
            yield zip(*buffer)
            buffer, size = [], 0
    if buffer:
        yield zip(*buffer)


def _text_size(values: Sequence) -> int:
    size = 0
    for value in values:
        if isinstance(value, (bytes, str)):
            size += len(value)
        elif isinstance(value, (list, tuple)):
            size += _text_size(value)
    return size


def slice_by_size(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Yield consecutive slices totalling at most ``limit``. An oversized item gets its own slice."""
    cumulative_sizes = np.cumsum(sizes, dtype=np.int64)
    start = 0
    while start < len(sizes):
        cutoff = cumulative_sizes[start] - sizes[start] + limit
        stop = max(start + 1, int(np.searchsorted(cumulative_sizes, cutoff, "right")))
        yield slice(start, stop)
        start = stop


class WordCache:
    """Memoize an expensive per-word function in Arrow arrays, using a few bytes per word.

    When the cache exceeds ``capacity`` words, only the oldest ``capacity // 2`` are retained.
    Frequent words tend to be seen early, so they are rarely evicted.
    """

    def __init__(
        self,
        compute: Callable[[list], Sequence],
        return_type: pa.DataType,
        capacity: int = 2_000_000,
    ):
        self._compute, self._capacity = compute, capacity
        self._words = pa.array([], pa.string())
        self._results = pa.array([], return_type)

    def lookup(self, words: pa.Array) -> pa.Array:
        """Return the result for each word, computing and storing any cache misses."""
        if len(self._words) > self._capacity:
            num_retained = self._capacity // 2
            self._words, self._results = (
                self._words[:num_retained],
                self._results[:num_retained],
            )
        encoded = words.dictionary_encode()
        dict_indices = (
            pc.index_in(self._words, encoded.dictionary).fill_null(-1).to_numpy()
        )
        cache_indices = np.full(len(encoded.dictionary), -1)
        cache_indices[dict_indices[dict_indices >= 0]] = np.flatnonzero(
            dict_indices >= 0
        )
        misses = np.flatnonzero(cache_indices < 0)
        cache_indices[misses] = len(self._words) + np.arange(len(misses))
        self._learn(encoded.dictionary.take(misses))
        return self._results.take(cache_indices).take(encoded.indices)

    def _learn(self, words: pa.Array) -> None:
        results = []
        for start in range(0, len(words), _ROWS_AT_ONCE):
            chunk = (
                words.slice(start, _ROWS_AT_ONCE)
                .to_numpy(zero_copy_only=False)
                .tolist()
            )
            results.append(pa.array(self._compute(chunk), self._results.type))
        _release_memory()
        self._words = pa.concat_arrays([self._words, words])
        self._results = pa.concat_arrays([self._results, *results])
        _release_memory()
