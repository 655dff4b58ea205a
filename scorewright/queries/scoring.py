"""Score new rows with the models in ``saved_models`` and monitor model performance."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scorewright.config import OUT_OF_TIME
from scorewright.operators.columns import union_tables
from scorewright.plans import deep_network, explanation, monitoring, scoring
from scorewright.queries.files import restore_archive
from scorewright.queries.tables import (
    ROLES,
    labelled,
    load,
    load_saved_bundle,
    load_subscriber_tables,
)
from scorewright.runtime import new_scratch_path
from scorewright.sources.tables import write_table


def score_champion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the champion's score for every row of the feed."""
    bundle = load_saved_bundle(spark, data_dir)
    feed_df = load(spark, data_dir, "subscriber_feed")
    output_path = new_scratch_path(spark, "scores")
    return scoring.score_table(spark, bundle, feed_df, output_path, ROLES.id_columns)


def score_named_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the feed with every saved model and write the scores for side-by-side use."""
    bundle = load_saved_bundle(spark, data_dir)
    feed_df = load(spark, data_dir, "subscriber_feed")
    output_path = new_scratch_path(spark, "scores")
    return scoring.score_table(
        spark, bundle, feed_df, output_path, [ROLES.key], list(bundle.models)
    )


def deep_network_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the saved deep network's score for each line of the unlabelled prepared files."""
    model = load_saved_bundle(spark, data_dir).model(deep_network.MODEL_TYPE)
    files = restore_archive(spark, data_dir, "prepared_lines", "unlabelled")[
        "unlabelled"
    ]
    output_path = new_scratch_path(spark, "deep-scores")
    return deep_network.score_prepared_files(
        spark, model, files, ROLES.key, output_path
    )


def explain_champion_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the three features that increase each feed score most, relative to a dev baseline."""
    bundle = load_saved_bundle(spark, data_dir)
    feed_df = load(spark, data_dir, "subscriber_feed")
    dev_df = labelled(spark, data_dir, "dev")
    output_path = new_scratch_path(spark, "reasons")
    return explanation.explain_scores(
        bundle.model(bundle.champion), feed_df, dev_df, ROLES.key, output_path
    )


def top_decile_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the top decile of the feed by churn score as a ranked targeting list."""
    bundle = load_saved_bundle(spark, data_dir)
    feed_df = load(spark, data_dir, "subscriber_feed")
    output_path = new_scratch_path(spark, "top-decile")
    return scoring.write_top_decile(
        bundle, feed_df, ROLES.key, ROLES.identifiers, output_path
    )


def upsert_account_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert champion scores and return the latest score for each account.

    The table is seeded from the last out-of-time period, then the feed is merged in one batch
    per extraction month.
    """
    bundle = load_saved_bundle(spark, data_dir)
    tables = load_subscriber_tables(spark, data_dir, "oot2", "feed")
    output_path = new_scratch_path(spark, "account-scores")
    year_month = "year(extracted_at) * 100 + month(extracted_at)"
    delivery_col = F.expr(f"IF(origin = 'feed', {year_month}, 0) AS delivery")
    passthrough_columns = [*ROLES.id_columns, "extracted_at", "origin", delivery_col]
    scored_df = bundle.score(union_tables(tables, "origin"), passthrough_columns)
    deliveries_df = write_table(scored_df, f"{output_path}/deliveries", ["delivery"])

    account_table = scoring.AccountScoreTable(
        spark,
        f"{output_path}/accounts",
        "account_id",
        ROLES.key,
        "extracted_at",
        origins=list(tables),
    )
    delivery_rows = (
        deliveries_df.filter("delivery != 0").select("delivery").distinct().collect()
    )
    for delivery_id in [0, *sorted(row.delivery for row in delivery_rows)]:
        account_table.merge(deliveries_df.filter(F.col("delivery") == delivery_id))
    return account_table.read()


def revalidate_saved_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate all saved models on the out-of-time tables to check the champion is still best."""
    bundle = load_saved_bundle(spark, data_dir)
    tables = load_subscriber_tables(spark, data_dir, *OUT_OF_TIME)
    return monitoring.revalidate(bundle, tables, ROLES).drop("positives")


def champion_input_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the drift of each champion feature relative to dev, to explain a score shift."""
    comparison_tables = load_subscriber_tables(spark, data_dir, *OUT_OF_TIME, "feed")
    dev_df = load(spark, data_dir, "subscriber_dev")
    return monitoring.compute_input_drift(
        load_saved_bundle(spark, data_dir), dev_df, comparison_tables
    )


def backtest_champion_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the champion's monthly metrics on the feed, using the outcomes reported so far."""
    feed_df = load(spark, data_dir, "subscriber_feed")
    outcomes_df = load(spark, data_dir, "outcome_feed")
    metrics_df = monitoring.backtest_by_month(
        load_saved_bundle(spark, data_dir),
        feed_df,
        outcomes_df,
        ROLES,
        "snapshot_date",
        "reported_at",
    )
    return metrics_df.withColumnRenamed("month", "snapshot_month")
