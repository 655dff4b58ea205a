import os
import shutil
from dataclasses import replace

import pytest

from scorewright import (
    BuildConfig,
    Bundle,
    score_table,
)
from scorewright.config import DATASETS
from scorewright.operators.missing import missing_profile
from scorewright.plans import refresh
from scorewright.queries.preparation_sql import ATTACH_TARGET
from scorewright.queries.tables_sql import metrics
from scorewright.runtime import BROADCAST_BYTES_CONF, materialize_as_parquet
from tests.comparing import connect
from tests.rows import (
    ROLES,
    customers,
    compute_pairwise_roc_auc,
    make_toy_bundle,
    values,
)

LOGISTIC_CONFIG = BuildConfig(ROLES, models=("logistic",))


@pytest.fixture(scope="module")
def dev(spark):
    materialize_as_parquet(customers(spark, 1500)).createOrReplaceTempView("customers")
    return spark.table("customers")


def assert_ranked(leaderboard, metric, baseline):
    tolerance = 3 if metric == "ks" else 0.03
    for row in leaderboard:
        deviations = [
            abs(row[f"{metric}_{name}"] - row[f"{metric}_{baseline}"])
            for name in DATASETS
        ]
        assert row.counter == sum(deviation > tolerance for deviation in deviations)
    ranked = sorted(
        leaderboard, key=lambda r: (r.counter, -r[f"{metric}_{baseline}"], r.model_type)
    )
    expected_roles = ["Champion", "Challenger", *[""] * len(leaderboard)]
    assert [row.selected_model for row in ranked] == expected_roles[: len(leaderboard)]


def test_refresh_publishes_candidate_only_if_it_outperforms_incumbent(
    spark, dev, folder, monkeypatch
):
    def run_refresh(recent_df):
        comparison = refresh.refresh_champion(
            make_toy_bundle(), {"a": dev, "b": dev}, recent_df, LOGISTIC_CONFIG, folder
        )
        return values(comparison, "model_role", "pooled_rows", "total", "is_live")

    def simulate_outage(*_):
        raise OSError("made-up outage")

    recent_df = customers(spark, 400, seed=1)
    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(refresh, "auto_build", simulate_outage)
        run_refresh(recent_df)
    assert Bundle.load(spark, f"{folder}/live") == make_toy_bundle()
    assert run_refresh(recent_df) == [
        ("candidate", 2940, 392, True),
        ("incumbent", 2940, 392, False),
    ]
    assert Bundle.load(spark, f"{folder}/live").champion == "logistic"
    assert Bundle.load(spark, f"{folder}/incumbent") == make_toy_bundle()
    assert run_refresh(recent_df.limit(0)) == [
        ("candidate", 2940, 0, False),
        ("incumbent", 2940, 0, True),
    ]
    assert Bundle.load(spark, f"{folder}/live") == make_toy_bundle()


def test_refresh_scans_recent_data_once_for_both_champions(spark, dev, folder):
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    source_df = dev.drop("bill.change")
    recent_df = source_df.mapInArrow(count_rows, source_df.schema)
    comparison = refresh.refresh_champion(
        make_toy_bundle(), {"a": source_df}, recent_df, LOGISTIC_CONFIG, folder
    )
    assert rows_read.value == 1500
    bundles = Bundle.load(spark, f"{folder}/candidate/bundle"), make_toy_bundle()
    for (_, roc), bundle in zip(
        values(comparison, "model_role", "roc"), bundles, strict=True
    ):
        scores = values(bundle.score(source_df, ["left"]), "left", "score")
        assert roc == pytest.approx(compute_pairwise_roc_auc(scores), abs=1e-14)
