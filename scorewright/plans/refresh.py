"""Retrain the production model and promote the candidate only if it outperforms the incumbent."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scorewright import runtime
from scorewright.config import BuildConfig, Roles
from scorewright.functions import sql
from scorewright.functions.scores import predicted_class
from scorewright.models.bundle import Bundle
from scorewright.operators.columns import union_tables
from scorewright.operators.splitting import with_key
from scorewright.operators.targets import labelled
from scorewright.plans.build import auto_build
from scorewright.plans.validation import evaluate
from scorewright.sources.tables import create_small_dataframe, write_table

_METRICS = ("total", "positives", "roc", "ks")
_COMPARISON_SCHEMA = (
    "model_role string, model_type string, pooled_rows bigint,"
    " total bigint, positives bigint, roc double, ks double, is_live boolean"
)


def refresh_champion(
    incumbent: Bundle,
    periods: Mapping[str, DataFrame],
    recent: DataFrame,
    config: BuildConfig,
    output: str,
) -> DataFrame:
    """Build a candidate on all labelled ``periods`` and compare it to the incumbent on ``recent``.

    ``recent`` is held out from the build. The candidate is promoted only if its holdout KS is
    strictly higher. ``output`` receives the ``candidate`` build, the returned ``comparison``, a
    copy of the ``incumbent`` bundle, and the ``live`` bundle, which stays loadable throughout.
    """
    spark = recent.sparkSession
    incumbent.save(spark, f"{output}/incumbent")
    if not Bundle.is_published(spark, f"{output}/live"):
        incumbent.save(spark, f"{output}/live")

    pooled_df = union_tables(periods, "__period").drop("__period")
    candidate_build = auto_build(spark, config, f"{output}/candidate", pooled_df)
    bundles = {"candidate": candidate_build.bundle, "incumbent": incumbent}
    metrics = _evaluate_champions(bundles, recent, config)
    new_ks, old_ks = (metrics[role][-1] for role in bundles)
    live_role = (
        "candidate" if None not in (new_ks, old_ks) and new_ks > old_ks else "incumbent"
    )

    pooled_count = candidate_build.leaderboard.first().dev_rows
    rows = [
        (role, bundles[role].champion, pooled_count, *metrics[role], role == live_role)
        for role in bundles
    ]
    comparison_df = write_table(
        create_small_dataframe(spark, rows, _COMPARISON_SCHEMA), f"{output}/comparison"
    )
    bundles[live_role].save(spark, f"{output}/live")
    return comparison_df


def _evaluate_champions(
    bundles: Mapping[str, Bundle], rows: DataFrame, config: BuildConfig
) -> dict[str, tuple]:
    with runtime.ScratchDirectory(rows.sparkSession, "refresh") as scratch:
        metrics_df = evaluate(
            scratch.table(_score_champions(bundles, rows, config.roles)), ["role"]
        )
        metrics_by_role = dict(metrics_df.select("role", F.struct(*_METRICS)).collect())
    return {
        role: tuple(metrics_by_role.get(role, (0, 0, None, None))) for role in bundles
    }


def _score_champions(
    bundles: Mapping[str, Bundle], rows: DataFrame, roles: Roles
) -> DataFrame:
    """Score labelled rows with all champions in one pass, as the input may be costly to compute."""
    tables, roles = with_key({"recent": rows}, roles)
    rows = labelled(tables["recent"], roles.target)
    score_cols = []
    for role, bundle in bundles.items():
        model = bundle.model(bundle.champion)
        model.preparation.check(rows, "table recent")
        rows = model.preparation.with_vector(rows, f"__{role}")
        score_cols.append(model.classifier.score(f"__{role}").alias(role))
    passthrough_cols = {"row_id": roles.key, "actual": roles.target}
    scored_df = rows.select(
        *[F.col(sql.quoted(old)).alias(new) for new, old in passthrough_cols.items()],
        *score_cols,
    )
    stack_args = ", ".join(f"'{role}', {role}" for role in bundles)
    unpivoted_df = scored_df.selectExpr(
        *passthrough_cols, f"stack({len(bundles)}, {stack_args}) AS (role, score)"
    )
    return unpivoted_df.withColumn("prediction", predicted_class("score"))
