"""Merge a folder of uploaded files, whose headers may differ, into one typed table."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from scorewright.errors import InputError
from scorewright.functions import parsing, sql
from scorewright.sources import delimited
from scorewright.sources.tables import write_table

FILE_NAME = "file_name"


def base_name(path: Column) -> Column:
    """Return the last component of a path."""
    return F.substring_index(path, "/", -1)


def merge_folder(
    spark: SparkSession,
    folder: str,
    output: str,
    delimiter: str = ",",
    file_name_fn: Callable[[Column], Column] = base_name,
) -> DataFrame:
    """Write all files to one table with a ``file_name`` column and return per-file statistics.

    Columns are matched by name, ignoring case and order, and types are inferred across all files.
    The report has one row per file and header column, with row, non-null and distinct counts
    computed from the written table. ``file_name_fn`` derives a file name from its path.
    """
    files = delimited.DelimitedFiles.open(spark, [folder], delimiter)
    if FILE_NAME in files.columns:
        raise InputError(f"an uploaded column is called {FILE_NAME}; rename it")
    schema = delimited.infer_schema(files.fields(), parsing.INFERRED_TYPES)
    raw_df = files.fields(path_column=FILE_NAME).withColumn(
        FILE_NAME, file_name_fn(F.col(FILE_NAME))
    )
    merged_df = write_table(
        delimited.apply_schema(raw_df, schema[:].add(FILE_NAME, "string")), output
    )

    # Adding zero normalizes -0.0 to 0.0. All other distinct values stay distinct as strings.
    value_exprs = [
        sql.quoted(f.name) + " + 0D" * isinstance(f.dataType, DoubleType)
        for f in schema
    ]
    values_array = sql.array((f"string({expr})" for expr in value_exprs), "STRING")
    counts = (
        merged_df.selectExpr(FILE_NAME, f"posexplode({values_array}) AS (place, value)")
        .groupBy(FILE_NAME, "place", "value")
        .count()
        .groupBy(
            FILE_NAME, F.expr(f"{sql.string_array(schema.names)}[place] AS column_name")
        )
        .agg(
            F.expr("sum(count) AS row_count"),
            F.expr("sum(count) FILTER (WHERE value IS NOT NULL) AS value_count"),
            F.expr("count(value) AS distinct_count"),
        )
    )
    headers = (
        files.headers()
        .withColumn(FILE_NAME, file_name_fn(F.col("path")))
        .drop("path")
        .distinct()
    )
    types = sql.string_array(column.dataType.simpleString() for column in schema)
    data_type = F.expr(
        f"map_from_arrays({sql.string_array(schema.names)}, {types})[column_name]"
    )
    typed_headers = headers.withColumn("data_type", data_type)
    return typed_headers.join(counts, [FILE_NAME, "column_name"], "left").fillna(0)
