"""Preprocess the subscriber tables into model input, as individual steps or end to end."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scorewright.config import OUT_OF_TIME, Split
from scorewright.functions import sql
from scorewright.operators import splitting, targets
from scorewright.operators.columns import (
    CATEGORICAL,
    NUMERIC,
    columns_in_role,
    feature_names,
    union_tables,
)
from scorewright.operators.missing import missing_counts
from scorewright.operators.preparation import FittedPreprocessor
from scorewright.plans import preparation
from scorewright.queries.tables import (
    ROLES,
    labelled,
    load,
    register_table,
    load_subscriber_tables,
)
from scorewright.runtime import new_scratch_path
from scorewright.sources.prepared import open_datasets
from scorewright.sources.tables import write_table

_KEY_AND_TARGET = [ROLES.key, ROLES.target]


def load_labelled_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the key, features and target of labelled dev rows, quarantining invalid targets."""
    table = register_table(spark, data_dir, "subscriber_dev")
    output = new_scratch_path(spark, "loading")
    return preparation.load_labelled_rows(spark, table, ROLES, output)


def attach_target(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join the feed to its latest outcomes, write a new labelled table and return its rows."""
    feed = load(spark, data_dir, "subscriber_feed")
    outcomes = load(spark, data_dir, "outcome_feed")
    joined_df = targets.attach_target(
        feed, outcomes, ROLES.key, ROLES.target, "reported_at"
    )
    written_df = write_table(joined_df, new_scratch_path(spark, "labelled-feed"))
    return written_df.select(
        "row_id", "account_id", "snapshot_date", "churned", "reported_at"
    )


def drop_sparse_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the wide table without sparse features and count non-missing values per feature."""
    wide_df = load(spark, data_dir, "subscriber_wide")
    output = new_scratch_path(spark, "narrowed")
    written_df = preparation.drop_sparse_columns(wide_df, ROLES, output)
    retained_cols = feature_names(written_df, ROLES)
    return missing_counts(written_df, retained_cols).selectExpr(
        "variable",
        f"int(array_position({sql.string_array(retained_cols)}, variable)) AS ordinal",
        "total - missing_count AS present_count",
    )


def split_dataset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the labelled dev rows deterministically into train, valid and test (40/30/30)."""
    dataset = splitting.split_name(ROLES.key, Split()).alias("dataset")
    return labelled(spark, data_dir, "dev").select(*_KEY_AND_TARGET, dataset)


def evaluation_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the five evaluation datasets from dev and oot1, falling back to dev for oot2."""
    tables = {
        p: labelled(spark, data_dir, p).select(*_KEY_AND_TARGET)
        for p in ("dev", "oot1")
    }
    datasets = splitting.evaluation_sets(tables, ROLES.key, Split())
    return datasets.select("input_name", "row_id", "dataset", "churned", "is_fallback")


def label_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label-encode the string features of dev and oot2 using indexes fitted on dev."""
    dev_df = labelled(spark, data_dir, "dev")
    encoders = FittedPreprocessor.fit(
        dev_df, columns_in_role(dev_df, ROLES, CATEGORICAL)
    )
    combined_df = union_tables(load_subscriber_tables(spark, data_dir, "dev", "oot2"))
    return encoders.columns(combined_df, ["dataset", ROLES.key])


def impute_constant(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast numeric and boolean features of all dev rows to double, imputing 0 where missing."""
    dev_df = load(spark, data_dir, "subscriber_dev")
    imputer = FittedPreprocessor.fit(
        dev_df, columns_in_role(dev_df, ROLES, NUMERIC), fill_value=0.0
    )
    return imputer.columns(dev_df, [ROLES.key])


def scale_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return numeric feature vectors scaled by the dev standard deviations, without centring."""
    dev_df = labelled(spark, data_dir, "dev")
    oot1_df = labelled(spark, data_dir, "oot1")
    scaler = FittedPreprocessor.fit(
        dev_df, columns_in_role(dev_df, ROLES, NUMERIC)
    ).scaled_on(dev_df)
    return scaler.vectors(
        union_tables({"dev": dev_df, "oot1": oot1_df}), ["dataset", *_KEY_AND_TARGET]
    )


def prepare_modelling_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the dev table as labelled, unscaled vectors, along with the fitted preprocessor."""
    dev_df = load(spark, data_dir, "subscriber_dev")
    output = new_scratch_path(spark, "prepared")
    return preparation.prepare_modelling_table(dev_df, ROLES, output)


def apply_preparation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transform and scale both out-of-time tables with a preprocessor fitted only on dev."""
    dev_df = labelled(spark, data_dir, "dev")
    preprocessor = preparation.fit_preprocessor(dev_df, ROLES).scaled_on(dev_df)
    oot_tables = {period: labelled(spark, data_dir, period) for period in OUT_OF_TIME}
    return union_tables(
        {
            period: preprocessor.vectors(df, _KEY_AND_TARGET)
            for period, df in oot_tables.items()
        }
    )


def bundle_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save and reload the fitted preprocessor, and return its parameters for each feature."""
    dev_df = labelled(spark, data_dir, "dev")
    output = new_scratch_path(spark, "preparation")
    preprocessor = preparation.fit_preprocessor(dev_df, ROLES).scaled_on(dev_df)
    metadata = {"source": "subscriber_dev", "candidates": feature_names(dev_df, ROLES)}
    preprocessor.save(spark, output, metadata)
    return FittedPreprocessor.load(spark, output).describe(spark)


def export_prepared_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the five prepared datasets for the deep learning job, and read them back."""
    tables = load_subscriber_tables(spark, data_dir, "dev", *OUT_OF_TIME)
    preprocessor = preparation.fit_preprocessor(tables["dev"], ROLES)
    output = new_scratch_path(spark, "export")
    paths = preparation.export_prepared_files(tables, preprocessor, ROLES, output)
    datasets = open_datasets(spark, paths, ROLES)
    vectors_df = union_tables(
        {name: files.vectors(preprocessor.names) for name, files in datasets.items()}
    )
    origin = F.when(F.col("dataset").isin(*OUT_OF_TIME), F.col("dataset")).otherwise(
        "dev"
    )
    return vectors_df.select(
        origin.alias("origin"), "row_id", "dataset", "churned", "features"
    )
