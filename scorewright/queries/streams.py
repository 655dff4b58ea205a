"""Run each streaming job over all available input and return its result table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from scorewright.queries import tables
from scorewright.queries.files import restore_archive
from scorewright.queries.tables import GROUP, ROLES, load_saved_bundle
from scorewright.runtime import new_scratch_path
from scorewright.streaming.ingest import UploadIngester
from scorewright.streaming.labelling import TargetAttacher
from scorewright.streaming.monitors import ConfusionMonitor, MissingValueMonitor
from scorewright.streaming.runner import read_parquet_stream
from scorewright.streaming.scoring import FeedScorer, ScoreBandMonitor


def _read_feed_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_parquet_stream(
        spark, tables.path(data_dir, "subscriber_feed"), tables.FEED_SCHEMA
    )


def stream_score_champion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the feed stream, writing each observation once even if it is late or duplicated."""
    bundle = load_saved_bundle(spark, data_dir)
    output_path = new_scratch_path(spark, "feed-scores")
    scorer = FeedScorer(
        spark, output_path, bundle, ROLES.key, "extracted_at", ROLES.identifiers
    )
    scorer.start(_read_feed_stream(spark, data_dir)).awaitTermination()
    return scorer.read()


def stream_score_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the champion's daily score distribution to detect drift before outcomes arrive."""
    bundle = load_saved_bundle(spark, data_dir)
    output_path = new_scratch_path(spark, "score-bands")
    monitor = ScoreBandMonitor(spark, output_path, bundle, ROLES.key, "extracted_at")
    monitor.start(_read_feed_stream(spark, data_dir)).awaitTermination()
    return monitor.bands().withColumnRenamed("day", "extract_date")


def stream_missing_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile missing values in the feed by week and flag features that are too sparse."""
    monitor = MissingValueMonitor(
        spark, new_scratch_path(spark, "gaps"), ROLES, "extracted_at"
    )
    monitor.start(_read_feed_stream(spark, data_dir)).awaitTermination()
    return monitor.table.read()


def stream_confusion_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute running confusion matrix counts and accuracy per build, model and dataset."""
    scored_df = read_parquet_stream(
        spark, tables.path(data_dir, "scored_rows"), tables.SCORED_SCHEMA
    )
    monitor = ConfusionMonitor(spark, new_scratch_path(spark, "confusion"), GROUP)
    monitor.start(scored_df).awaitTermination()
    return monitor.table.read()


def stream_attach_target(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each feed row to its latest reported outcome, regardless of arrival order."""
    feed_df = _read_feed_stream(spark, data_dir).select(
        *ROLES.id_columns, "extracted_at"
    )
    outcomes_df = read_parquet_stream(
        spark, tables.path(data_dir, "outcome_feed"), tables.OUTCOME_SCHEMA
    )
    attacher = TargetAttacher(
        spark, new_scratch_path(spark, "labelled-feed"), ROLES, "reported_at"
    )
    attacher.start(feed_df, outcomes_df).awaitTermination()
    return attacher.read()


def stream_ingest_uploads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append uploaded files to a typed table, and count their labelled rows by dataset and day."""
    schema = StructType.fromDDL(tables.UPLOAD_SCHEMA)
    output_path = new_scratch_path(spark, "ingested")
    ingester = UploadIngester(spark, output_path, schema, ROLES.target, "snapshot_date")
    ingester.start(restore_archive(spark, data_dir, "upload_lines")).awaitTermination()
    return ingester.table.read()
