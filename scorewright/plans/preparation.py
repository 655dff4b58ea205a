"""Jobs that load, filter, preprocess and export raw tables for modelling."""

from __future__ import annotations

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from scorewright import runtime
from scorewright.config import DATASETS, MAX_MISSING_RATE, Roles, Split
from scorewright.functions import sql
from scorewright.operators import splitting, targets
from scorewright.operators.columns import feature_names, require_columns
from scorewright.operators.missing import select_dense_features
from scorewright.operators.preparation import FittedPreprocessor
from scorewright.sources import delimited, prepared, storage
from scorewright.sources.tables import TableSource, read_table, write_table


def quarantine_invalid_targets(
    tables: Mapping[str, DataFrame], target: str, output: str
) -> DataFrame:
    """Quarantine rows whose target is neither null, 0 nor 1, and count rows by target kind.

    Writes ``invalid_targets/<table>`` and ``target_audit``, and returns the latter.
    """
    audit_df = targets.audit_targets(tables, target)
    results = {"target_audit": audit_df} | {
        f"invalid_targets/{name}": targets.filter_invalid_targets(df, target)
        for name, df in tables.items()
    }
    write_tasks = [
        partial(write_table, df, f"{output}/{name}") for name, df in results.items()
    ]
    return runtime.run_concurrently(audit_df.sparkSession, write_tasks)[0]


def load_labelled_rows(
    spark: SparkSession, table: TableSource, roles: Roles, output: str
) -> DataFrame:
    """Load the key, features and target of labelled rows.

    Also writes the target audit and quarantines rows with invalid targets.
    """
    df = read_table(spark, table)
    require_columns(df.columns, [*roles.key_columns, roles.target], "the table")
    quarantine_invalid_targets({"dev": df}, roles.target, output)
    columns = [*roles.key_columns, *feature_names(df, roles), roles.target]
    return targets.labelled(df, roles.target).selectExpr(*sql.columns(columns))


def drop_sparse_columns(
    rows: DataFrame,
    roles: Roles,
    output: str,
    max_missing_rate: float = MAX_MISSING_RATE,
) -> DataFrame:
    """Write the labelled rows, dropping features with too many missing values."""
    rows = targets.labelled(rows, roles.target)
    dense_features = select_dense_features(
        rows, feature_names(rows, roles), max_missing_rate
    )
    columns = [*roles.key_columns, *dense_features, roles.target]
    return write_table(rows.selectExpr(*sql.columns(columns)), output)


def fit_preprocessor(
    rows: DataFrame,
    roles: Roles,
    max_missing_rate: float = MAX_MISSING_RATE,
    fill_value: float = 0.0,
) -> FittedPreprocessor:
    """Fit a preprocessor without scaling on the labelled rows, excluding sparse features."""
    rows = targets.labelled(rows, roles.target)
    dense_features = select_dense_features(
        rows, feature_names(rows, roles), max_missing_rate
    )
    return FittedPreprocessor.fit(rows, dense_features, fill_value)


def prepare_modelling_table(
    rows: DataFrame,
    roles: Roles,
    output: str,
    max_missing_rate: float = MAX_MISSING_RATE,
    fill_value: float = 0.0,
) -> DataFrame:
    """Write unscaled labelled vectors to ``rows`` and the preprocessor to ``preparation``."""
    spark = rows.sparkSession
    audit_task = partial(
        quarantine_invalid_targets, {"dev": rows}, roles.target, output
    )
    fit_task = partial(fit_preprocessor, rows, roles, max_missing_rate, fill_value)
    _, preprocessor = runtime.run_concurrently(spark, [audit_task, fit_task])
    preprocessor.save(spark, f"{output}/preparation")
    labelled_df = targets.labelled(rows, roles.target)
    vectors_df = preprocessor.vectors(labelled_df, [*roles.key_columns, roles.target])
    return write_table(vectors_df, f"{output}/rows")


def export_prepared_files(
    tables: Mapping[str, DataFrame],
    preprocessor: FittedPreprocessor,
    roles: Roles,
    output: str,
    split: Split = Split(),
) -> dict[str, str]:
    """Write the five datasets, scaled with ``train`` statistics, as input for the deep-network job.

    ``tables`` holds ``dev`` and any out-of-time tables. Returns the partition path of each
    non-empty dataset.
    """
    tables, roles = splitting.with_key(tables, roles)
    passthrough_cols = [roles.key, roles.target]
    for name, df in tables.items():
        preprocessor.check(df, f"table {name}")
    columns = sql.columns([*passthrough_cols, *preprocessor.names])
    labelled_tables = {
        name: targets.labelled(df, roles.target).selectExpr(*columns)
        for name, df in tables.items()
    }
    train_df = labelled_tables["dev"].filter(
        splitting.split_name(roles.key, split) == "train"
    )
    datasets_df = splitting.evaluation_sets(labelled_tables, roles.key, split)
    scaled_df = preprocessor.scaled_on(train_df).columns(
        datasets_df, ["dataset", *passthrough_cols]
    )
    delimited.write_delimited(scaled_df, output, prepared.DELIMITER, ["dataset"])
    partition_dirs = storage.list_names(scaled_df.sparkSession, output)
    return {
        name: f"{output}/dataset={name}"
        for name in DATASETS
        if f"dataset={name}" in partition_dirs
    }
