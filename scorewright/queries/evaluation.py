"""Evaluate the predictions in ``scored_rows`` for every build, model and dataset.

Unless stated otherwise, queries use rows with a label of 0 or 1 and a score between 0 and 1, and
do not deduplicate them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scorewright.operators import (
    comparison,
    confusion,
    deciles,
    roc,
    selection,
    sketches,
)
from scorewright.operators.scored import filter_valid_predictions, filter_valid_scores
from scorewright.plans import requests, validation
from scorewright.queries.tables import GROUP, MODEL_KEYS, load
from scorewright.runtime import materialize, new_scratch_path
from scorewright.sources.delimited import write_delimited
from scorewright.sources.tables import write_table


def _scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return filter_valid_scores(load(spark, data_dir, "scored_rows"))


def _compute_confusion_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    predictions = filter_valid_predictions(load(spark, data_dir, "scored_rows"))
    return confusion.confusion_counts(predictions, GROUP)


def _build_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    metrics = validation.evaluate(load(spark, data_dir, "scored_rows"), GROUP)
    return selection.leaderboard(metrics, MODEL_KEYS)


def roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact ROC AUC, which is null for groups with only one class."""
    return roc.roc_auc(_scores(spark, data_dir), GROUP)


def roc_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all ROC curve points: one per distinct score, plus the origin."""
    return roc.roc_curve(_scores(spark, data_dir), GROUP)


def exact_ks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute KS over all thresholds, and the threshold that best separates the classes."""
    return roc.exact_ks(_scores(spark, data_dir), GROUP)


def account_level_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute ROC AUC over billing accounts, weighting each equally regardless of its size."""
    return roc.account_auc(_scores(spark, data_dir), GROUP, "account_id")


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the confusion matrix from the stored predictions, ignoring scores."""
    return confusion.confusion_matrix(_compute_confusion_counts(spark, data_dir), GROUP)


def classification_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute accuracy, precision, recall and F1 from the stored predictions, ignoring scores."""
    return confusion.with_precision_and_recall(
        _compute_confusion_counts(spark, data_dir)
    ).drop(*confusion.OUTCOMES)


def threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute precision and recall at each whole-percent cutoff, for threshold selection."""
    return confusion.threshold_sweep(_scores(spark, data_dir), GROUP)


def score_deciles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank rows by descending score into equal-count deciles; decile 1 has the highest scores."""
    ranked = deciles.score_deciles(_scores(spark, data_dir), GROUP)
    return ranked.select(
        *GROUP, F.col("rank").alias("score_rank"), "row_id", "score", "decile"
    )


def quantile_deciles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank rows by ascending score into the quantile deciles used by the deep learning job."""
    ranked = deciles.quantile_deciles(_scores(spark, data_dir), GROUP)
    return ranked.select(
        *GROUP, F.col("rank").alias("rising_rank"), "row_id", "score", "decile"
    )


def ks_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return KS decile tables, partitioned by group, with the maximum spread flagged."""
    counts = deciles.decile_counts(_scores(spark, data_dir), GROUP)
    ks_df = materialize(deciles.ks_table(counts, GROUP))
    write_table(
        validation.repartition_for_write(ks_df, GROUP),
        new_scratch_path(spark, "ks"),
        GROUP,
    )
    return ks_df


def ks_statistic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the decile KS rounded to two decimal places, with its decile and cutoff score."""
    return deciles.ks_statistic(
        deciles.decile_counts(_scores(spark, data_dir), GROUP), GROUP
    )


def signed_ks_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build KS tables over quantile deciles, with a signed spread to detect inverted models."""
    counts = deciles.decile_counts(_scores(spark, data_dir), GROUP, signed=True)
    return deciles.ks_table(counts, GROUP)


def signed_ks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the unrounded maximum signed spread, which is 0 for a model with inverted ranking."""
    counts = deciles.decile_counts(_scores(spark, data_dir), GROUP, signed=True)
    return deciles.ks_statistic(counts, GROUP, rounded=False)


def decile_lift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute lift, cumulative lift and calibration (mean score vs. target rate) per decile."""
    return deciles.lift_table(
        deciles.decile_counts(_scores(spark, data_dir), GROUP), GROUP
    )


def segment_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute ROC AUC, accuracy and KS per service region to find where a model underperforms."""
    return validation.evaluate(
        load(spark, data_dir, "scored_rows"), [*GROUP, "service_region"]
    )


def validate_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the KS, ROC and confusion reports for all models and return their summary metrics."""
    scored = load(spark, data_dir, "scored_rows")
    return validation.validate_models(
        scored, new_scratch_path(spark, "validation"), MODEL_KEYS
    )


def metrics_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each model's three metrics on the five datasets, and export a CSV for spreadsheets."""
    leaderboard = materialize(_build_leaderboard(spark, data_dir))
    write_delimited(leaderboard, new_scratch_path(spark, "leaderboard"))
    return leaderboard


def stability_counter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the datasets that deviate from the baseline, per model, metric and baseline dataset."""
    return selection.with_stability(_build_leaderboard(spark, data_dir)).drop(
        *selection.METRIC_COLUMNS
    )


def champion_challenger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select each build's champion and challenger using its requested metric and baseline."""
    scored = load(spark, data_dir, "scored_rows")
    build_requests = load(spark, data_dir, "build_requests")
    ranking = requests.select_champions(
        scored, build_requests, new_scratch_path(spark, "selection")
    )
    return ranking.select(*MODEL_KEYS, "baseline_value", "counter", "selected_model")


def decile_migration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the decile migration matrix for each pair of models in a build."""
    return comparison.decile_migration(_scores(spark, data_dir), ["build_id"])


def train_cutoff_stability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each dataset's row share and target rate per score band, using training cutoffs."""
    return comparison.training_bands(_scores(spark, data_dir), ["build_id"])


def score_stability_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the population stability index (PSI) of each dataset's scores against training."""
    return comparison.stability_index(
        train_cutoff_stability(spark, data_dir), ["build_id"]
    )


def approx_roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate ROC AUC to within 0.002 in a single scan, without sorting."""
    return sketches.approx_roc_auc(_scores(spark, data_dir), GROUP)


def approx_ks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate the KS statistic over all thresholds to within 0.5 points in a single scan."""
    return sketches.approx_ks(_scores(spark, data_dir), GROUP)


def approx_roc_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate each ROC curve with 100 points, so it can be plotted at any data size."""
    return sketches.approx_roc_curve(_scores(spark, data_dir), GROUP)


def approx_decile_cutoffs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate the nine decile cutoffs, for binning scores without ranking the rows."""
    return sketches.approx_decile_cutoffs(_scores(spark, data_dir), GROUP)
