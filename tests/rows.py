"""Test helpers for generating small synthetic DataFrames and collecting results."""

from __future__ import annotations

import contextlib
import io
import math
import random
from bisect import bisect_left, bisect_right

from pyspark.sql import DataFrame

from scorewright.config import Roles
from scorewright.models.bundle import Bundle, Model
from scorewright.models.networks import Layer, Network
from scorewright.models.trees import Node, Tree, TreeEnsemble
from scorewright.operators.preparation import FeatureSpec, FittedPreprocessor
from scorewright.sources.tables import create_small_dataframe

ROLES = Roles("Left", key="ID", identifiers=("owner",))

CUSTOMER_SCHEMA = (
    "id bigint, owner bigint, plan string, note string, calls int, `bill.change` double,"
    " noise double, sparse double, constant int, left int"
)


def customers(spark, num_rows: int, seed: int = 0, first_id: int = 0) -> DataFrame:
    """Generate synthetic customers.

    The churn label ``left`` depends on plan, calls and bill change. Some labels are null or
    invalid.
    """
    rng = random.Random(seed)
    rows = []
    for key in range(first_id, first_id + num_rows):
        plan = rng.choice(["monthly", "yearly", "", None])
        calls = rng.randrange(6)
        bill_change = rng.gauss(0, 1)
        log_odds = 2 * (plan == "monthly") + 0.7 * calls + 1.2 * bill_change - 3.5
        churned = int(rng.random() < 1 / (1 + math.exp(-log_odds)))
        sparse = rng.random() if rng.random() < 0.1 else math.nan
        target = {0: None, 1: 9}.get(key % 100, churned)
        note = f"note {rng.randrange(150)}"
        rows.append(
            (
                key,
                key // 3,
                plan,
                note,
                calls,
                bill_change,
                rng.random(),
                sparse,
                3,
                target,
            )
        )
    return create_small_dataframe(spark, rows, CUSTOMER_SCHEMA)


def make_toy_bundle() -> Bundle:
    """Build a bundle with a champion decision stump and a logistic model on ``plan``.

    The stump scores 0.25 for up to 2 calls and 1 for more.
    """
    stump = Tree(1.0, (Node(0, 1.0, 1, 2), Node(leaf_value=0.25), Node(leaf_value=1.0)))
    tree = Model(
        FittedPreprocessor((FeatureSpec("calls", std=2.0),)), TreeEnsemble((stump,))
    )
    plan_preprocessor = FittedPreprocessor(
        (FeatureSpec("plan", categories=("yearly", "monthly")),)
    )
    logistic = Model(plan_preprocessor, Network((Layer("sigmoid", [[1.0]], [-1.0]),)))
    return Bundle({"decisionTree": tree, "logistic": logistic}, "decisionTree")


def values(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the rows as sorted tuples, with nulls first."""
    rows = [tuple(row) for row in (df.select(*columns) if columns else df).collect()]
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan as a string."""
    with contextlib.redirect_stdout(io.StringIO()) as buffer:
        df.explain()
    return buffer.getvalue()


def compute_pairwise_roc_auc(labelled_scores) -> float | None:
    """Compute ROC AUC from (label, score) pairs by counting negatives below each positive."""
    pairs = list(labelled_scores)
    positives = [score for label, score in pairs if label == 1]
    negatives = sorted(score for label, score in pairs if label == 0)
    u_statistic = (
        sum(bisect_left(negatives, p) + bisect_right(negatives, p) for p in positives)
        / 2
    )
    return (
        u_statistic / len(positives) / len(negatives)
        if positives and negatives
        else None
    )
