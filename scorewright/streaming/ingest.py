"""Incrementally ingest delimited files as users upload them."""

from __future__ import annotations

import re
from collections.abc import Mapping
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from scorewright import runtime
from scorewright.operators.columns import require_columns, union_tables
from scorewright.sources import delimited
from scorewright.sources.keyed_table import KeyedTable, merge_sum
from scorewright.sources.tables import write_table
from scorewright.streaming.runner import StreamJob, create_file_stream_reader

_BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length long, content binary"
)
_GLOB_METACHARACTER_PATTERN = re.compile(r"[*?\[\]{}\\]")


@dataclass(frozen=True)
class UploadIngester(StreamJob):
    """Casts uploads to ``schema``, appends them to ``rows`` and counts rows by dataset and date."""

    schema: StructType
    target: str
    date: str
    delimiter: str = ","

    def start(self, input_dirs: Mapping[str, str]) -> StreamingQuery:
        """Start watching one directory per dataset. Each file must have its own header line.

        The stream contains only the paths of new files; each micro-batch then reads them in splits.
        """
        reader = create_file_stream_reader(self.spark, _BINARY_FILE_SCHEMA).option(
            "recursiveFileLookup", True
        )
        streams = {
            name: reader.load(directory, "binaryFile")
            for name, directory in input_dirs.items()
        }
        return self._run(union_tables(streams).select("dataset", "path"), self._append)

    def read(self) -> DataFrame:
        """Read all typed rows ingested so far."""
        return self.spark.read.parquet(f"{self.output}/rows").drop("batch")

    @property
    def table(self) -> KeyedTable:
        """The table of total, labelled and positive row counts per dataset and date."""
        return self._table(merge_sum(["dataset", self.date]))

    def _typed(self, paths: list[str]) -> DataFrame:
        escaped_paths = [
            _GLOB_METACHARACTER_PATTERN.sub(r"\\\g<0>", path) for path in paths
        ]
        files = delimited.DelimitedFiles.open(self.spark, escaped_paths, self.delimiter)
        if not files.layouts:
            return self.spark.createDataFrame([], self.schema)
        for names in files.layouts.values():
            require_columns(
                names, [name.lower() for name in self.schema.names], "a header"
            )
        return delimited.apply_schema(files.fields(), self.schema)

    def _append(self, batch_df: DataFrame, batch_id: int) -> None:
        paths_by_dataset = dict(
            batch_df.groupBy("dataset").agg(F.collect_list("path")).collect()
        )
        if not paths_by_dataset:
            return
        typed_dfs = runtime.run_concurrently(
            self.spark,
            [partial(self._typed, paths) for paths in paths_by_dataset.values()],
        )
        written_df = write_table(
            union_tables(dict(zip(paths_by_dataset, typed_dfs))),
            f"{self.output}/rows/batch={batch_id}",
        )
        counts_df = written_df.groupBy("dataset", self.date).agg(
            F.count("*").alias("total"),
            F.count_if(F.col(self.target).isin(0, 1)).alias("labelled"),
            F.count_if(F.col(self.target) == 1).alias("positives"),
        )
        self.table.upsert(counts_df, batch_id)
