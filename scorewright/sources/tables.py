"""Read catalog or Parquet tables and write Parquet output."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Mapping, Sequence
from functools import cache, partial

import pyarrow as pa
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from scorewright.errors import InputError
from scorewright.functions import sql
from scorewright.sources import storage

TableSource = str | DataFrame


def read_table(spark: SparkSession, table: TableSource) -> DataFrame:
    """Load a catalog table, Parquet path or existing DataFrame and lowercase its column names."""
    if isinstance(table, DataFrame):
        return lowercase_columns(table)
    if not table:
        raise InputError("a table is required")
    try:
        return lowercase_columns(
            spark.read.parquet(table) if "/" in table else spark.table(table)
        )
    except AnalysisException as error:
        raise InputError(
            f"cannot read table {table!r}: {error.getCondition()}"
        ) from error


def lowercase_columns(rows: DataFrame) -> DataFrame:
    """Lowercase the column names, raising if any differ only in case."""
    names = normalize_column_names(rows.columns)
    return rows if names == rows.columns else rows.toDF(*names)


def normalize_column_names(names: Iterable[str]) -> list[str]:
    """Lowercase ``names``, raising ``InputError`` on duplicates."""
    normalized = [name.lower() for name in names]
    duplicates = [name for name, count in Counter(normalized).items() if count > 1]
    if duplicates:
        raise InputError(f"repeated column names: {', '.join(duplicates)}")
    return normalized


def write_table(
    rows: DataFrame,
    path: str,
    partition_cols: Sequence[str] = (),
    keep_other_folders: bool = False,
    options: Mapping[str, str] | None = None,
) -> DataFrame:
    """Overwrite the Parquet table at ``path`` with ``rows`` and return the stored table.

    Output is partitioned by ``partition_cols``. ``keep_other_folders`` enables dynamic partition
    overwrite, which replaces only the partitions present in ``rows``.
    """
    storage.validate_overwrite_path(rows.sparkSession, path, partition_cols)
    mode = "dynamic" if keep_other_folders else "static"
    writer = rows.write.mode("overwrite").options(
        partitionOverwriteMode=mode, **(options or {})
    )
    writer.parquet(path, partitionBy=list(partition_cols) or None)
    written_df = rows.sparkSession.read.schema(rows.schema).parquet(path)
    return (
        written_df.selectExpr(*map(sql.quoted, rows.columns))
        if partition_cols
        else written_df
    )


def overwrite_partitions(
    rows: DataFrame,
    path: str,
    partition_cols: Sequence[str],
    expected_partitions: Iterable[Sequence],
    owners: int,
) -> DataFrame:
    """Fully overwrite the given partitions, even those with no new rows, and keep all others.

    ``expected_partitions`` lists values of ``partition_cols`` as strings. The first ``owners``
    values of each entry form a prefix, and every partition under that prefix is overwritten. An
    expected partition with no rows gets an empty file so that the table remains readable.
    """
    spark = rows.sparkSession
    get_dir_name = cache(partial(storage.partition_dir_name, spark))

    def get_partition_path(values: Sequence) -> str:
        return "/".join([path, *map(get_dir_name, partition_cols, values)])

    def write_partition(df: DataFrame, values: Sequence) -> None:
        for column, value in zip(partition_cols, values):
            df = df.filter(F.col(column).cast("string").eqNullSafe(value)).drop(column)
        write_table(df, get_partition_path(values), partition_cols[len(values) :])

    # A single dynamic overwrite covers all partitions that have rows but skips the rest. Any prefix
    # that still contains stale files is then overwritten separately, possibly with no rows.
    leaf_partitions = set(map(tuple, expected_partitions))
    prefixes = {partition[:owners] for partition in leaf_partitions}
    previous_files = {
        prefix: storage.list_files(spark, get_partition_path(prefix))
        for prefix in prefixes
    }
    write_table(rows, path, partition_cols, keep_other_folders=True)
    for prefix, files in previous_files.items():
        if files and files & storage.list_files(spark, get_partition_path(prefix)):
            write_partition(rows, prefix)
    for partition in leaf_partitions:
        if not storage.list_names(spark, get_partition_path(partition)):
            write_partition(rows.limit(0), partition)
    return (
        spark.read.schema(rows.schema)
        .parquet(path)
        .selectExpr(*map(sql.quoted, rows.columns))
    )


def create_small_dataframe(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a DataFrame of per-column or per-model results, using Arrow to avoid Python workers."""
    struct = StructType.fromDDL(schema)
    records = list(rows)
    columns = {
        name: [record[i] for record in records] for i, name in enumerate(struct.names)
    }
    return spark.createDataFrame(pa.table(columns), struct).coalesce(1)
