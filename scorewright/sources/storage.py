"""Path utilities and small JSON document I/O for any file system accessible to Spark."""

from __future__ import annotations

import json
from collections.abc import Sequence
from contextlib import closing
from dataclasses import dataclass
from typing import Any

from pyspark.sql import SparkSession

from scorewright.errors import InputError

_UNFINISHED_MARKER = {"status": "unfinished"}


def resolve_hadoop_path(spark: SparkSession, path: str) -> tuple[Any, Any]:
    """Return the Hadoop FileSystem and Path, so documents resolve the same way as tables."""
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified ``path``, so it resolves identically on every node."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def is_file(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` exists and is a file."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    return fs.isFile(hadoop_path)


def list_names(spark: SparkSession, directory: str) -> list[str]:
    """Return the sorted entry names in ``directory``, or an empty list if it does not exist."""
    fs, hadoop_path = resolve_hadoop_path(spark, directory)
    if not fs.exists(hadoop_path):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(hadoop_path))


def list_files(spark: SparkSession, directory: str) -> set[str]:
    """Recursively list the data files in a table or partition directory."""
    data_files = set()
    for name in list_names(spark, directory):
        if name.startswith("part-"):
            data_files.add(f"{directory}/{name}")
        elif "=" in name:
            data_files |= list_files(spark, f"{directory}/{name}")
    return data_files


def partition_dir_name(spark: SparkSession, column: str, value: str | None) -> str:
    """Return the directory name Spark uses for the given partition column and value."""
    catalog_utils = getattr(
        spark._jvm, "org.apache.spark.sql.catalyst.catalog.ExternalCatalogUtils"
    )
    return catalog_utils.getPartitionPathString(column, value)


def validate_overwrite_path(
    spark: SparkSession, path: str, partition_cols: Sequence[str] = ()
) -> None:
    """Raise if ``path`` contains anything other than complete or partial table output.

    This prevents a mistyped output path from deleting unrelated files.
    """
    allowed_prefixes = (
        "_",
        ".",
        "part-",
        *[f"{column}=" for column in partition_cols[:1]],
    )
    unexpected = [
        name
        for name in list_names(spark, path)
        if not name.startswith(allowed_prefixes)
    ]
    if unexpected:
        raise InputError(
            f"will not replace {path}: {unexpected[0]} is not from an earlier run"
        )


def write_bytes(spark: SparkSession, path: str, content: bytes) -> None:
    """Write a small file, overwriting it if it exists."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    with closing(fs.create(hadoop_path, True)) as stream:
        stream.write(content)


def write_json(spark: SparkSession, path: str, document: dict) -> None:
    """Write ``document`` to ``path`` as JSON, overwriting any existing file."""
    write_bytes(spark, path, json.dumps(document).encode())


def mark_unfinished(spark: SparkSession, path: str) -> None:
    """Invalidate the document at ``path`` while the files it describes are being overwritten."""
    write_json(spark, path, _UNFINISHED_MARKER)


def read_json(spark: SparkSession, path: str) -> dict:
    """Read a JSON document, raising ``InputError`` if it is missing or incomplete."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    if not fs.isFile(hadoop_path):
        raise InputError(f"{path} does not exist")
    with closing(fs.open(hadoop_path)) as stream:
        content = stream.readAllBytes()
    try:
        document = json.loads(content)
    except json.JSONDecodeError:
        document = _UNFINISHED_MARKER
    if document == _UNFINISHED_MARKER:
        raise InputError(f"{path} is unfinished; run the job that writes it again")
    return document


@dataclass(frozen=True)
class Journal:
    """A single-writer log of sequentially numbered progress records, each committed atomically."""

    spark: SparkSession
    folder: str

    def latest(self) -> dict | None:
        """Return the latest record, or None if the journal is empty."""
        count = self._count()
        return read_json(self.spark, self._path(count)) if count else None

    def records(self) -> list[dict]:
        """Return all records, oldest first."""
        return [read_json(self.spark, self._path(i + 1)) for i in range(self._count())]

    def append(self, record: dict) -> None:
        """Commit ``record`` by writing a temporary file and renaming it."""
        path = self._path(self._count() + 1)
        write_json(self.spark, f"{path}.draft", record)
        fs, hadoop_path = resolve_hadoop_path(self.spark, path)
        if not fs.rename(hadoop_path.suffix(".draft"), hadoop_path):
            raise OSError(f"could not publish {path}; is another job writing there?")

    def _path(self, sequence_number: int) -> str:
        return f"{self.folder}/{sequence_number:08d}.json"

    def _count(self) -> int:
        """Count records by binary search to avoid listing a long history. Numbering has no gaps."""
        low, high = 0, 1
        while is_file(self.spark, self._path(high)):
            low, high = high, 2 * high
        while high - low > 1:
            mid = (low + high) // 2
            if is_file(self.spark, self._path(mid)):
                low = mid
            else:
                high = mid
        return low
