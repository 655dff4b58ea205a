"""Validate scored rows before evaluation."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_VALID_LABEL_CONDITION = "actual IN (0, 1)"
_VALID_SCORE_CONDITION = "score >= 0 AND score <= 1"


def filter_valid_scores(df: DataFrame) -> DataFrame:
    """Keep rows with a 0/1 label and a score in [0, 1], which excludes null and NaN scores."""
    return df.filter(f"{_VALID_LABEL_CONDITION} AND {_VALID_SCORE_CONDITION}")


def filter_valid_predictions(df: DataFrame) -> DataFrame:
    """Keep rows whose label and prediction are each 0 or 1, regardless of score."""
    return df.filter(f"{_VALID_LABEL_CONDITION} AND prediction IN (0, 1)")


def count_invalid_rows(df: DataFrame, by: Sequence[str]) -> DataFrame:
    """Count rows dropped by ``filter_valid_scores`` per group and reason, checking labels first."""
    return df.groupBy(*by).agg(
        F.expr(f"count_if(({_VALID_LABEL_CONDITION}) IS NOT TRUE) AS bad_label"),
        F.expr(
            f"count_if({_VALID_LABEL_CONDITION} AND ({_VALID_SCORE_CONDITION}) IS NOT TRUE) AS bad_score"
        ),
    )
