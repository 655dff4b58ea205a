"""Ingestion, schema inference and validation for delimited files archived as tables of lines."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from scorewright.operators.columns import union_tables
from scorewright.plans import uploads
from scorewright.queries.tables import ROLES, UPLOAD_SCHEMA, load
from scorewright.runtime import run_concurrently, new_scratch_path
from scorewright.sources import delimited, line_archive, prepared
from scorewright.sources.tables import write_table


def restore_archive(
    spark: SparkSession, data_dir: str, archive: str, *datasets: str
) -> dict[str, str]:
    """Restore the files for ``datasets`` (default: all) and return each dataset's directory."""
    lines = load(spark, data_dir, archive)
    selected_lines = (
        lines.filter(F.col("dataset").isin(*datasets)) if datasets else lines
    )
    return line_archive.restore_files(selected_lines, new_scratch_path(spark, archive))


def read_delimited(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the uploaded files into one table with the declared schema, partitioned by dataset."""
    folders = restore_archive(spark, data_dir, "upload_lines")
    schema = StructType.fromDDL(UPLOAD_SCHEMA)
    readers = [
        partial(delimited.read_delimited, spark, f, ",", schema)
        for f in folders.values()
    ]
    typed_df = union_tables(dict(zip(folders, run_concurrently(spark, readers))))
    return write_table(typed_df, new_scratch_path(spark, "uploads"), ["dataset"])


def merge_upload_folder(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the uploads of all datasets by column name and return per-file column statistics."""
    folder = new_scratch_path(spark, "upload-folder")
    output = new_scratch_path(spark, "merged")
    line_archive.restore_files_flat(load(spark, data_dir, "upload_lines"), folder)
    return uploads.merge_folder(
        spark, folder, output, ",", line_archive.archived_file_name
    )


def infer_file_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the column types of each dataset's uploads and flag whether they match dev."""
    datasets = line_archive.parse_lines_by_dataset(
        load(spark, data_dir, "upload_lines")
    )
    types = union_tables(
        {name: delimited.profile_types(fields) for name, fields in datasets.items()}
    )
    dev_type = F.expr("max(IF(dataset = 'dev', data_type, NULL))")
    dev_type = dev_type.over(Window.partitionBy("column_name"))
    return types.withColumn("matches_dev", F.col("data_type").eqNullSafe(dev_type))


def audit_upload_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine uploaded lines that a build would pad, truncate or drop, so users can fix them."""
    invalid_lines = line_archive.find_invalid_lines(
        load(spark, data_dir, "upload_lines"), ROLES.target
    )
    return write_table(invalid_lines, new_scratch_path(spark, "quarantine"))


def read_prepared_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read prepared files as feature vectors in a consistent column order; count skipped lines."""
    datasets = prepared.open_datasets(
        spark, restore_archive(spark, data_dir, "prepared_lines"), ROLES
    )
    write_table(prepared.count_lines(datasets), new_scratch_path(spark, "line-counts"))
    vectors_df = union_tables(
        {name: files.vectors() for name, files in datasets.items()}
    )
    return vectors_df.select("dataset", "row_id", "churned", "features")
