import itertools
import math
import re
from datetime import date, datetime

import pytest

from scorewright import Bundle, InputError, Roles, score_table
from scorewright.plans import monitoring, scoring
from scorewright.plans.explanation import explain_scores
from scorewright.queries.tables import load_saved_bundle
from scorewright.sources.keyed_table import (
    KeyedTable,
    merge_sum,
    hash_bucket,
    merge_latest,
)
from scorewright.sources.storage import Journal
from scorewright.sources.tables import lowercase_columns, create_small_dataframe
from tests.rows import get_physical_plan, make_toy_bundle, values


@pytest.fixture
def rows(spark):
    records = [(1, 2, "monthly"), (2, 3, "never seen"), (3, None, None)]
    return create_small_dataframe(spark, records, "ID int, Calls int, plan string")


def test_value_at_split_threshold_goes_left_and_missing_values_are_scored(rows):
    scored_df = make_toy_bundle().score(rows, ["id"], ["decisionTree", "logistic"])
    unknown_category_score = pytest.approx(1 / (1 + math.exp(-1)))
    assert values(scored_df, "model_type", "id", "score", "prediction") == [
        ("decisionTree", 1, 0.25, 0),
        ("decisionTree", 2, 1.0, 1),
        ("decisionTree", 3, 0.25, 0),
        ("logistic", 1, 0.5, 0),
        ("logistic", 2, unknown_category_score, 1),
        ("logistic", 3, unknown_category_score, 1),
    ]
    assert "Exchange" not in get_physical_plan(
        scored_df
    ) and "Python" not in get_physical_plan(scored_df)


def test_scoring_requires_only_columns_of_selected_models(spark, rows, folder):
    assert make_toy_bundle().score(rows.drop("plan")).count() == 3
    with pytest.raises(InputError, match="lacks the columns calls"):
        make_toy_bundle().score(rows.drop("calls"))
    with pytest.raises(InputError, match="unknown model 'randomForest'"):
        make_toy_bundle().score(rows, model_types=["randomForest"])
    with pytest.raises(InputError, match="neither a bundle nor"):
        Bundle.load(spark, folder)


def test_rerun_overwrites_only_scores_of_selected_models(spark, rows, folder):
    def count_rows_by_model():
        return values(spark.read.parquet(folder).groupBy("model_type").count())

    score_table(
        spark, make_toy_bundle(), rows, folder, ["ID"], ["decisionTree", "logistic"]
    )
    score_table(
        spark, make_toy_bundle(), rows.filter("id = 1"), folder, ["id"], ["logistic"]
    )
    assert count_rows_by_model() == [("decisionTree", 3), ("logistic", 1)]
    assert score_table(
        spark, make_toy_bundle(), rows.limit(0), folder, ["id"], ["logistic"]
    ).isEmpty()
    assert count_rows_by_model() == [("decisionTree", 3)]
    score_table(spark, make_toy_bundle(), rows.filter("id > 1"), folder, ["id"])
    assert count_rows_by_model() == [("decisionTree", 2)]


def test_bundle_round_trip_preserves_all_six_models(spark, data_dir, folder):
    make_toy_bundle().save(spark, folder)
    original = load_saved_bundle(spark, data_dir)
    original.save(spark, folder)
    assert len(original.models) == 6 and Bundle.load(spark, folder) == original


def test_top_decile_breaks_ties_and_ignores_duplicates(spark, any_scale, folder):
    df = spark.range(21).selectExpr("id", "IF(id > 5, 9, 0) AS calls")
    top_decile_df = scoring.write_top_decile(
        make_toy_bundle(), df.union(df), "id", [], folder
    )
    assert values(top_decile_df) == [(1, 6, 1.0), (2, 7, 1.0), (3, 8, 1.0)]


def test_backtest_keeps_unlabelled_and_null_date_rows(spark, any_scale):
    january = date(2024, 1, 9)
    reported_at = datetime(2024, 3, 1)
    records = [
        (key, None if key < 20 else january, key % 2 * 9) for key in [*range(24), 0]
    ]
    df = create_small_dataframe(spark, records, "id int, day date, calls int")
    reports = [(key, reported_at, key % 2) for key in range(10)]
    reports = create_small_dataframe(spark, reports, "id int, at timestamp_ntz, y int")
    roles = Roles("y", "id")
    monthly_df = monitoring.backtest_by_month(
        make_toy_bundle(), df, reports, roles, "day", "at"
    )
    assert values(monthly_df) == [
        (None, 20, 0.625, 10, 5, 1.0, 1.0),
        (date(2024, 1, 1), 4, 0.625, 0, 0, None, None),
    ]


def test_account_score_merge_is_atomic_and_ignores_stale_rows(
    spark, folder, monkeypatch
):
    def make_batch(*records):
        schema = "account int, id int, at timestamp_ntz, score double, origin string"
        return create_small_dataframe(spark, records, schema)

    def fail_append(*_):
        raise OSError("made-up outage")

    old = datetime(2024, 1, 1)
    new = datetime(2024, 2, 1)
    accounts = scoring.AccountScoreTable(
        spark, folder, "account", "id", "at", ["start", "feed"]
    )
    initial = [(1, 9, new, 0.1, "start"), (2, 9, old, 0.2, "start")]
    updates = [(2, 3, old, 0.5, "feed"), (3, 4, old, 0.6, "feed")]
    ignored = [
        (1, 10, old, 0.3, "feed"),
        (2, 2, old, 0.4, "feed"),
        (None, 5, new, 0.7, "feed"),
    ]
    accounts.merge(make_batch(*initial))
    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(Journal, "append", fail_append)
        accounts.merge(make_batch(*updates))
    assert values(accounts.read()) == initial
    for records in (updates, ignored, updates):
        accounts.merge(make_batch(*records))
    assert values(accounts.read()) == [initial[0], *updates]


@pytest.mark.parametrize(("merge", "value"), [(merge_sum, 10), (merge_latest, 4)])
def test_keyed_table_compacts_parts_and_ignores_replayed_batch(
    spark, folder, merge, value
):
    table = KeyedTable(spark, folder, merge(["key"]), max_parts=2)
    with pytest.raises(InputError, match="nothing has been written"):
        table.read()
    for batch_id in (1, 2, 2, 3, 4):
        changes = [(None, batch_id), (f"only in {batch_id}", 1)]
        table.upsert(
            create_small_dataframe(spark, changes, "key string, value bigint"), batch_id
        )
    assert values(table.read()) == [
        (None, value),
        *[(f"only in {n}", 1) for n in (1, 2, 3, 4)],
    ]
    assert table.superseded_folders() == [
        f"{folder}/rows/part={part}/bucket=0" for part in (1, 2)
    ]


def test_upsert_write_amplification_is_bounded(spark, folder):
    def upsert(start, end):
        table.upsert(spark.range(start, end).selectExpr("id AS key", "1L AS value"))
        return spark.read.parquet(f"{folder}/rows/part={next(part_ids)}").count()

    table = KeyedTable(
        spark, folder, merge_sum(["key"]), max_parts=4, bucket=hash_bucket("key", 4)
    )
    part_ids = itertools.count(1)
    upsert(0, 20_000)
    assert "Exchange" not in get_physical_plan(table.read())
    upsert(0, 1)
    assert re.findall(r"(\d+) paths", get_physical_plan(table.read())) == ["3", "2"]
    small_write_sizes = [upsert(20 * step, 20 * step + 20) for step in range(40)]
    assert max(small_write_sizes) <= 800 and sum(small_write_sizes) < 8 * 800
    large_write_sizes = [
        upsert(5000 * step, 5000 * step + 5000) for step in (0, 1, 2, 3, 0, 1, 2, 3)
    ]
    assert 5000 < max(large_write_sizes) < 20_000
    totals_df = table.read().selectExpr("count(*)", "sum(value)")
    assert values(totals_df) == [(20_000, 20_000 + 1 + 800 + 40_000)]
    with pytest.raises(InputError, match="other buckets"):
        KeyedTable(spark, folder, merge_sum(["key"])).read()


def test_large_saved_category_list_becomes_lookup_table(spark, any_scale, folder):
    categories_sql = "transform(sequence(0, 49999), n -> concat('label ', n))"
    models_df = spark.sql(f"""
        SELECT 'logistic' AS model_type, true AS is_champion, 0D AS fill_value, array() AS trees,
            array(struct('Plan' AS variable, {categories_sql} AS categories, 1e4 AS std)) AS inputs,
            array(struct('sigmoid' AS activation, array(array(1D)) AS weights, array(0D) AS biases))
                AS layers
    """)
    Bundle.from_table(models_df).save(spark, folder)
    bundle = Bundle.load(spark, folder)
    preprocessor = bundle.model("logistic").preparation
    assert preprocessor.features[0].categories is None
    assert preprocessor.labels(spark).count() == 50_000
    df = create_small_dataframe(
        spark, [("label 0",), ("label 30000",), (None,)], "plan string"
    )
    scores = [score for (score,) in values(bundle.score(df), "score")]
    assert scores == pytest.approx([1 / (1 + math.exp(-logit)) for logit in (0, 3, 5)])


def test_explanations_use_lower_median_or_mode_as_baseline(
    spark, any_scale, rows, folder
):
    def explain(model_type, baseline_df):
        model = make_toy_bundle().model(model_type)
        return values(
            explain_scores(
                model, lowercase_columns(rows.union(rows)), baseline_df, "id", folder
            )
        )

    baseline_rows = [(0, "monthly"), (2, "yearly"), (3, "monthly"), (9, "yearly")] * 5
    baseline_df = create_small_dataframe(spark, baseline_rows, "calls int, plan string")
    assert explain("decisionTree", baseline_df) == [(2, 1, "calls", 1.0, 0.75)]
    residuals = [
        effect + 1 / (1 + math.e) - score
        for *_, score, effect in explain("logistic", baseline_df)
    ]
    assert residuals == pytest.approx([0, 0, 0])
    assert explain("logistic", baseline_df.limit(0)) == []
