"""Restore, parse and validate delimited files archived as a table with one row per line.

An archive has the columns ``file_name``, ``line_no`` (1-based), ``dataset`` and ``line_text``.
Line 1 of each file is its header, and all files in a dataset share the same header.
"""

from __future__ import annotations

import csv
import re
from functools import reduce
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scorewright import runtime
from scorewright.errors import InputError
from scorewright.functions import sql
from scorewright.operators.columns import require_columns
from scorewright.sources import storage
from scorewright.sources.delimited import csv_dialect_options, percent_decode
from scorewright.sources.tables import normalize_column_names

MAX_DATASETS = 1000


def restore_files(lines_df: DataFrame, output_dir: str) -> dict[str, str]:
    """Restore the archived files into a new ``output_dir`` and return the path of each dataset.

    Large files are split into chunks, each with the header, so no single task writes a whole one.
    """
    _write_file_chunks(lines_df, output_dir, ["dataset", "file"])
    return {
        unquote(name.removeprefix("dataset=")): f"{output_dir}/{name}"
        for name in storage.list_names(lines_df.sparkSession, output_dir)
        if name.startswith("dataset=")
    }


def restore_files_flat(lines_df: DataFrame, output_dir: str) -> None:
    """Restore files like ``restore_files``, but without partitioning by dataset."""
    _write_file_chunks(lines_df, output_dir, ["file"])


def archived_file_name(path: Column) -> Column:
    """Extract the original ``file_name`` from the ``path`` of a restored chunk."""
    return percent_decode(F.regexp_extract(path, r"/file=([^/]*)\.\d+/[^/]*$", 1))


def _write_file_chunks(
    lines_df: DataFrame, output_dir: str, partition_cols: list[str]
) -> None:
    chunk_id = F.expr(
        f"(line_no - 1) DIV {runtime.get_skew_threshold(lines_df.sparkSession)}"
    )
    chunked_df = lines_df.withColumn("piece", chunk_id)
    headers_df = lines_df.filter("line_no = 1").join(
        chunked_df.select("file_name", "piece").distinct(), "file_name"
    )
    (
        chunked_df.filter("line_no > 1")
        .unionByName(headers_df)
        .withColumn("file", F.concat_ws(".", "file_name", "piece"))
        .repartition(*partition_cols)
        .sortWithinPartitions(*partition_cols, "line_no")
        .select(*partition_cols, "line_text")
        .write.partitionBy(*partition_cols)
        .text(output_dir)
    )


def read_headers(lines_df: DataFrame, delimiter: str) -> dict[str, list[str]]:
    """Return each dataset's lowercased header, raising if its files have different headers."""
    headers_df = (
        lines_df.filter("line_no = 1")
        .select("dataset", F.lower("line_text"))
        .distinct()
    )
    headers: dict[str, list[str]] = {}
    for dataset, line in sorted(
        runtime.collect_settings(headers_df, "headers", MAX_DATASETS)
    ):
        names = normalize_column_names(next(csv.reader([line], delimiter=delimiter)))
        if headers.setdefault(dataset, names) != names:
            raise InputError(f"the files of dataset {dataset!r} have different headers")
    if not headers:
        raise InputError("the archive holds no file")
    return headers


def parse_lines(
    lines_df: DataFrame, header: list[str], options: dict[str, str]
) -> DataFrame:
    """Parse the lines after the header into string columns. Empty and missing fields are null."""
    # The generator blocks predicate pushdown, so each line is parsed once regardless of filters.
    return lines_df.filter("line_no > 1").select(
        F.inline(F.array(_parse_csv_fields(header, options)))
    )


def parse_lines_by_dataset(
    lines_df: DataFrame, delimiter: str = ","
) -> dict[str, DataFrame]:
    """Parse each dataset into a DataFrame of string columns without restoring the files."""
    return {
        dataset: parse_lines(
            lines_df.filter(F.col("dataset") == dataset),
            header,
            csv_dialect_options(delimiter),
        )
        for dataset, header in read_headers(lines_df, delimiter).items()
    }


def find_invalid_lines(
    lines_df: DataFrame, target: str, delimiter: str = ","
) -> DataFrame:
    """Return the lines a build would pad, truncate or drop, each with its first failed check."""
    separator = re.escape(delimiter)
    unquoted = F.regexp_replace("line_text", f'(?<=^|{separator})(?:"[^"]*+")++', "")
    field_count = F.octet_length(unquoted) - F.octet_length(
        F.replace(unquoted, F.lit(delimiter))
    )
    field_count = (field_count / len(delimiter.encode())).cast("int") + 1
    data_df = lines_df.filter("line_no > 1").select(
        "*",
        F.explode(F.array(F.when(_is_blank(), 0).otherwise(field_count))).alias(
            "field_count"
        ),
    )

    def validate_dataset(dataset: str, header: list[str]) -> DataFrame:
        require_columns(header, [target], f"the header of dataset {dataset!r}")
        label = _parse_csv_fields(header, csv_dialect_options(delimiter))[target]
        label_problem = F.when(~label.isin("0", "1"), "bad_target").when(
            label.isNull(), "no_target"
        )
        problem = (
            F.when(F.col("field_count") == 0, "blank")
            .when(F.col("field_count") < len(header), "too_few_fields")
            .when(F.col("field_count") > len(header), "too_many_fields")
            .otherwise(label_problem)
        )
        return data_df.filter(F.col("dataset") == dataset).withColumn(
            "problem", problem
        )

    validated_dfs = [
        validate_dataset(*entry) for entry in read_headers(lines_df, delimiter).items()
    ]
    return (
        reduce(DataFrame.unionByName, validated_dfs)
        .filter(F.col("problem").isNotNull())
        .select(
            "file_name", "line_no", "dataset", "problem", "field_count", "line_text"
        )
    )


def _is_blank() -> Column:
    return ~F.col("line_text").rlike(r"\S")


def _parse_csv_fields(header: list[str], options: dict[str, str]) -> Column:
    return F.from_csv(
        "line_text", ", ".join(f"{sql.quoted(c)} STRING" for c in header), options
    )
