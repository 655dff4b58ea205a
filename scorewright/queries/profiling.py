"""Profile subscriber tables before a build: roles, targets, nulls, labels and feature relevance."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from scorewright.config import OUT_OF_TIME
from scorewright.operators import columns, labels, missing, targets, variable_list
from scorewright.plans import features, requests
from scorewright.queries.tables import ROLES, labelled, load, load_subscriber_tables
from scorewright.runtime import new_scratch_path


def _get_categorical_columns(df: DataFrame) -> list[str]:
    return columns.columns_in_role(df, ROLES, columns.CATEGORICAL)


def column_roles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the role a build would assign to each column of the two development tables."""
    roles_by_table = {
        name: columns.describe_columns(load(spark, data_dir, name), ROLES)
        for name in ("subscriber_dev", "subscriber_wide")
    }
    return columns.union_tables(roles_by_table, "table_name")


def target_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether the dev and out-of-time tables have a valid binary target."""
    return targets.audit_targets(
        load_subscriber_tables(spark, data_dir, "dev", *OUT_OF_TIME), ROLES.target
    )


def missing_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count nulls and NaNs per feature in the labelled dev rows, and flag retained features."""
    dev_df = labelled(spark, data_dir, "dev")
    return missing.missing_profile(dev_df, columns.feature_names(dev_df, ROLES))


def missing_rate_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute out-of-time missing rates and flag features whose keep/drop decision would change."""
    dev_df = labelled(spark, data_dir, "dev")
    oot_tables = {period: labelled(spark, data_dir, period) for period in OUT_OF_TIME}
    return missing.missing_rate_drift(
        dev_df, oot_tables, columns.feature_names(dev_df, ROLES)
    )


def label_dictionary(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the labels of each string feature with their frequencies and encoded indexes."""
    dev_df = labelled(spark, data_dir, "dev")
    return labels.label_dictionary(dev_df, _get_categorical_columns(dev_df))


def unseen_label_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report out-of-time and feed labels unseen during fitting, which all encode to one index."""
    dev_df = labelled(spark, data_dir, "dev")
    comparison_tables = load_subscriber_tables(spark, data_dir, *OUT_OF_TIME, "feed")
    return labels.unseen_labels(
        dev_df, comparison_tables, _get_categorical_columns(dev_df)
    )


def approx_label_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each string feature's cardinality, to detect identifier columns before encoding."""
    tables = {
        f"subscriber_{suffix}": labelled(spark, data_dir, suffix)
        for suffix in ("dev", "wide")
    }
    counts = {
        name: labels.approx_label_cardinality(df, _get_categorical_columns(df))
        for name, df in tables.items()
    }
    return columns.union_tables(counts, "table_name")


def column_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """List features selected by each request's include/exclude rules, with missing-value stats."""
    build_requests = load(spark, data_dir, "build_requests")
    dev_df = load(spark, data_dir, "subscriber_dev")
    return requests.preview_column_rules(
        build_requests, dev_df, ROLES, new_scratch_path(spark, "column-rules")
    )


def resolve_variable_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the manually edited variable list, giving a reason for each rejected entry."""
    entries = load(spark, data_dir, "variable_list")
    dev_df = load(spark, data_dir, "subscriber_dev")
    return variable_list.resolve_variable_list(entries, dev_df, ROLES)


def screen_wide_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the wide table's features by explained variance and select the top 300."""
    wide_df = load(spark, data_dir, "subscriber_wide")
    output = new_scratch_path(spark, "screened")
    feature_cols = columns.feature_names(wide_df, ROLES)
    return features.screen_candidates(wide_df, feature_cols, ROLES.target, output)
