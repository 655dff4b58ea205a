"""Read and write delimited text files with headers, using an explicit or inferred schema.

Lines are first parsed into string columns named after the lowercased header. Each field is then
cast separately, so an invalid value never invalidates the rest of its row.
"""

from __future__ import annotations

import csv
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DataType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

from scorewright import runtime
from scorewright.errors import InputError
from scorewright.functions import parsing, sql
from scorewright.operators.columns import require_columns
from scorewright.operators.lookup import lookup
from scorewright.sources import storage
from scorewright.sources.tables import create_small_dataframe, normalize_column_names

MAX_HEADERS = 1000


def csv_dialect_options(delimiter: str, quote: str = '"') -> dict[str, str]:
    """Return Spark CSV options for quoted fields, with embedded quotes escaped by doubling."""
    return {"sep": delimiter, "quote": quote, "escape": '"'}


def csv_reader_options(delimiter: str, quote: str = '"') -> dict[str, str]:
    """Return CSV reader options that fail on a header mismatch instead of misaligning columns."""
    read_options = {
        "header": "true",
        "enforceSchema": "false",
        "recursiveFileLookup": "true",
    }
    return csv_dialect_options(delimiter, quote) | read_options


def text_schema(header: list[str]) -> StructType:
    """Build a schema with one string column for each name in ``header``."""
    return StructType([StructField(name, StringType()) for name in header])


def read_header(spark: SparkSession, path: str, delimiter: str) -> list[str]:
    """Return the lowercased column names of the file or files at ``path``."""
    try:
        names = spark.read.options(**csv_reader_options(delimiter)).csv(path).columns
    except AnalysisException as error:
        raise InputError(f"cannot read {path}: {error.getCondition()}") from error
    if not names:
        raise InputError(f"{path} has no header")
    return normalize_column_names(names)


def percent_decode(text: Column) -> Column:
    """Decode percent-encoded ``text``, such as Spark's file paths, preserving plus signs."""
    return F.url_decode(F.replace(text, F.lit("+"), F.lit("%2B")))


@dataclass(frozen=True)
class DelimitedFiles:
    """Delimited files with per-file headers that may differ in column order and case.

    ``first_lines`` holds each ``file`` and its ``header`` line. ``layouts`` maps each distinct
    header line to its column names.
    """

    paths: Sequence[str]
    delimiter: str
    first_lines: DataFrame
    layouts: dict[str, list[str]]
    listing_bytes: int

    @classmethod
    def open(
        cls, spark: SparkSession, paths: Sequence[str], delimiter: str = ","
    ) -> DelimitedFiles:
        """Read the header of every file in one distributed pass, without parsing the data rows."""
        try:
            lines_df = spark.read.text(list(paths), recursiveFileLookup=True)
        except AnalysisException as error:
            raise InputError(
                f"cannot read {paths[0]}: {error.getCondition()}"
            ) from error
        in_first_split = F.col("_metadata.file_block_start") == 0
        non_blank_df = lines_df.filter(
            in_first_split & F.col("value").rlike(r"[^\x00-\x20]")
        )
        numbered_df = non_blank_df.select(
            "_metadata.file_path", "value", F.monotonically_increasing_id()
        )
        by_file = numbered_df.toDF("file", "line", "place").groupBy("file")
        header = F.lower(F.min_by("line", "place")).alias("header")
        first_lines = runtime.materialize(by_file.agg(header))

        estimated_bytes = F.sum(F.octet_length("file") + 4 * F.octet_length("header"))
        header_sizes_df = first_lines.groupBy("header").agg(estimated_bytes)
        header_sizes = runtime.collect_settings(
            header_sizes_df, "different headers", MAX_HEADERS
        )
        layouts = {
            line: _parse_column_names(line, delimiter)
            for line, _ in sorted(header_sizes)
        }
        return cls(
            paths,
            delimiter,
            first_lines,
            layouts,
            sum(size for _, size in header_sizes),
        )

    @property
    def columns(self) -> list[str]:
        """The distinct column names across all headers."""
        return list(
            dict.fromkeys(name for names in self.layouts.values() for name in names)
        )

    def headers(self) -> DataFrame:
        """Return one row per file and column, with ``path``, ``column_name`` and ``ordinal``."""
        layouts_df = self._per_file(self.layouts, "array<string>")
        columns_df = layouts_df.select(
            "file", F.posexplode("layout").alias("place", "column_name")
        )
        path = percent_decode(F.col("file")).alias("path")
        return columns_df.select(path, "column_name", F.expr("place + 1 AS ordinal"))

    def fields(self, path_column: str | None = None) -> DataFrame:
        """Parse non-blank lines into string columns, adding the file path as ``path_column`` if set.

        Fields that are empty or missing from a line or file are null. Extra fields are ignored.
        """
        if not self.layouts:
            raise InputError(f"{self.paths[0]} has no header")
        field_names = [f"field{i}" for i in range(max(map(len, self.layouts.values())))]
        options = csv_reader_options(self.delimiter) | {"enforceSchema": "true"}
        reader = self.first_lines.sparkSession.read.schema(
            text_schema(field_names)
        ).options(**options)
        df = reader.csv(list(self.paths)).select(
            "*", F.col("_metadata.file_path").alias("file")
        )
        values = list(map(F.col, field_names))
        if len(self.layouts) > 1:
            positions = {
                line: [
                    names.index(name) if name in names else None
                    for name in self.columns
                ]
                for line, names in self.layouts.items()
            }
            layouts_df = self._per_file(positions, "array<int>")
            df = df.select("file", F.array(*field_names).alias("fields"))
            df = lookup(df, layouts_df, ["file"], self.listing_bytes)
            values = [
                F.expr(f"get(fields, layout[{i}])") for i in range(len(self.columns))
            ]
        data_cols = [value.alias(name) for value, name in zip(values, self.columns)]
        path_cols = (
            [percent_decode(F.col("file")).alias(path_column)] if path_column else []
        )
        return df.select(*data_cols, *path_cols)

    def _per_file(self, by_header: dict[str, list], layout_type: str) -> DataFrame:
        spark = self.first_lines.sparkSession
        schema = f"header string, layout {layout_type}"
        layouts_df = F.broadcast(
            create_small_dataframe(spark, by_header.items(), schema)
        )  # At most MAX_HEADERS rows.
        return self.first_lines.join(layouts_df, "header").drop("header")


def _parse_column_names(header: str, delimiter: str) -> list[str]:
    """Parse a header line, naming unnamed columns ``_c<index>`` as Spark's CSV reader does."""
    # Python's csv module only supports single-character delimiters.
    separator = "\t" if delimiter == r"\t" else delimiter
    names = next(csv.reader([header.replace(separator, "\x1f")], delimiter="\x1f"))
    names = [
        name.replace("\x1f", separator) or f"_c{i}" for i, name in enumerate(names)
    ]
    return normalize_column_names(names)


def read_fields(spark: SparkSession, path: str, delimiter: str = ",") -> DataFrame:
    """Read the file or files at ``path`` as string columns, aligned by name."""
    return DelimitedFiles.open(spark, [path], delimiter).fields()


def apply_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Cast string columns to ``schema``, matching by name. Invalid values become null."""
    require_columns(df.columns, [name.lower() for name in schema.names], "the header")
    columns = [(sql.quoted(field.name.lower()), field.dataType) for field in schema]
    return df.selectExpr(
        *[f"{parsing.try_parse(name, dtype)} AS {name}" for name, dtype in columns]
    )


def profile_types(
    df: DataFrame, candidate_types: tuple[DataType, ...] = parsing.INFERRED_TYPES
) -> DataFrame:
    """Return each column's non-null count and the first candidate type that fits all its values."""
    values = sql.array(map(sql.quoted, df.columns), "STRING")
    stats_df = (
        df.selectExpr(f"posexplode({values}) AS (position, value)")
        .groupBy(
            "position",
            F.expr(parsing.narrowest_type("value", candidate_types)).alias("type"),
        )
        .agg(F.count("value").alias("value_count"))
        .groupBy("position")
        .agg(
            F.collect_set("type").alias("types"),
            F.sum("value_count").alias("value_count"),
        )
    )
    header_df = df.sparkSession.sql(
        f"SELECT posexplode({sql.string_array(df.columns)}) AS (position, column_name)"
    )
    return header_df.join(stats_df, "position", "left").selectExpr(
        "column_name",
        "position + 1 AS ordinal",
        f"{parsing.common_type('types')} AS data_type",
        "coalesce(value_count, 0) AS value_count",
    )


def infer_schema(
    df: DataFrame,
    candidate_types: tuple[DataType, ...] = (
        *parsing.INFERRED_TYPES,
        TimestampNTZType(),
    ),
) -> StructType:
    """Infer a schema from all rows. Timestamps are detected so they are not used as features."""
    types = dict(
        profile_types(df, candidate_types).select("column_name", "data_type").collect()
    )
    return StructType.fromDDL(
        ", ".join(f"{sql.quoted(c)} {types[c]}" for c in df.columns)
    )


def read_delimited(
    spark: SparkSession,
    path: str,
    delimiter: str = ",",
    schema: StructType | None = None,
) -> DataFrame:
    """Read the files at ``path`` into a typed DataFrame, inferring ``schema`` if omitted."""
    raw_df = read_fields(spark, path, delimiter)
    return apply_schema(raw_df, schema or infer_schema(raw_df))


def write_delimited(
    df: DataFrame, path: str, delimiter: str = ",", partition_cols: Sequence[str] = ()
) -> None:
    """Write ``df`` as delimited files with headers, overwriting any previous output."""
    storage.validate_overwrite_path(df.sparkSession, path, partition_cols)
    writer = df.write.mode("overwrite").option("partitionOverwriteMode", "static")
    writer.partitionBy(*partition_cols).options(**csv_dialect_options(delimiter)).csv(
        path, header=True, ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False
    )
