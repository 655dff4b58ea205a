import math
import statistics

import pytest

from scorewright import InputError, Split, runtime
from scorewright.operators.preparation import FittedPreprocessor
from scorewright.plans import preparation as jobs
from scorewright.queries import preparation as queries
from scorewright.sources.prepared import open_datasets
from scorewright.sources.tables import create_small_dataframe
from tests.rows import ROLES, customers, get_physical_plan, values


def make_indexed_df(spark, dtype, column_values):
    return create_small_dataframe(
        spark, list(enumerate(column_values)), f"id int, x {dtype}"
    )


def prepared(preprocessor, df):
    return [value for _, value in values(preprocessor.columns(df, ["id"]))]


def assert_proportions(names, expected_fractions):
    for name, fraction in expected_fractions.items():
        assert abs(names.count(name) / len(names) - fraction) <= 2.5 / math.sqrt(
            len(names)
        )


def test_categories_are_indexed_by_frequency_with_unknown_last(spark):
    df = make_indexed_df(spark, "string", ["b", "a", None, "c", "c"])
    preprocessor = FittedPreprocessor.fit(df, ["x"])
    assert prepared(preprocessor, df) == [2, 1, 3, 0, 0]
    assert prepared(
        preprocessor, make_indexed_df(spark, "string", ["C", "c ", "", "c"])
    ) == [3, 3, 3, 0]


def test_category_frequency_ties_are_broken_by_code_point(spark):
    labels = ["", " ", "Z", "a", "e\u0301", "it's", "\u00e9", "\uff5e", "\U0001f600"]
    preprocessor = FittedPreprocessor.fit(
        make_indexed_df(spark, "string", labels[::-1]), ["x"]
    )
    assert prepared(preprocessor, make_indexed_df(spark, "string", labels)) == list(
        range(len(labels))
    )


def test_large_vocabulary_uses_lookup_table_and_round_trips(spark, any_scale, folder):
    seen = (
        ["hot"] * 100
        + ["long " * 1000] * 2
        + [f"note {n:03}" for n in range(200)]
        + [None]
    )
    preprocessor = FittedPreprocessor.fit(make_indexed_df(spark, "string", seen), ["x"])
    assert preprocessor.features[0].categories is None
    preprocessor.save(spark, folder)
    FittedPreprocessor.load(spark, folder).save(spark, folder)
    inference_df = make_indexed_df(spark, "string", seen + ["new and hot"] * 100)
    expected = [0] * 100 + [1] * 2 + list(range(2, 202)) + [202] * 101
    assert prepared(FittedPreprocessor.load(spark, folder), inference_df) == expected


def test_multiple_large_lookup_tables_shuffle_full_rows_once(spark, setting):
    label_exprs = [
        f"IF(id % 3 = 0, NULL, string(id % {n})) AS label{n}" for n in (101, 103, 107)
    ]
    df = runtime.materialize(
        spark.range(900).selectExpr("id", "-id AS payload", *label_exprs)
    )
    preprocessor = FittedPreprocessor.fit(df, df.columns[1:])
    broadcast_rows = values(preprocessor.vectors(df, ["id"]))
    setting(runtime.BROADCAST_BYTES_CONF, 0)
    setting(runtime.SLICE_ROWS_CONF, 100)
    shuffled_df = preprocessor.vectors(df, ["id"])
    assert (
        get_physical_plan(shuffled_df)
        .partition("Scan ExistingRDD")[0]
        .count("Exchange")
        == 1
    )
    assert values(shuffled_df) == broadcast_rows


def test_all_null_column_has_only_the_unknown_index(spark):
    df = make_indexed_df(spark, "string", [None, None])
    assert prepared(
        FittedPreprocessor.fit(df, ["x"]), make_indexed_df(spark, "string", [None, "a"])
    ) == [0, 0]


@pytest.mark.parametrize(
    ("kind", "given", "filled"),
    [
        ("int", [None, -4], [-1.7, -4]),
        ("float", [math.nan, None, 0.5], [-1.7, -1.7, 0.5]),
        ("boolean", [True, False, None], [1, 0, -1.7]),
    ],
)
def test_fractional_fill_value_is_not_truncated(spark, kind, given, filled):
    df = make_indexed_df(spark, kind, given)
    assert prepared(FittedPreprocessor.fit(df, ["x"], fill_value=-1.7), df) == filled


def test_scaling_does_not_centre_and_maps_constant_features_to_zero(spark):
    df = spark.range(1, 4, 1, 3).selectExpr("id", "2 * id AS features", "0.1D AS same")
    preprocessor = FittedPreprocessor.fit(df, ["features", "same"]).scaled_on(df)
    assert values(preprocessor.vectors(df, ["id"])) == [
        (1, [1, 0]),
        (2, [2, 0]),
        (3, [3, 0]),
    ]
    assert "Exchange" not in get_physical_plan(preprocessor.vectors(df))


def test_rejects_missing_feature_or_type_mismatch(spark):
    preprocessor = FittedPreprocessor.fit(make_indexed_df(spark, "int", [1]), ["x"])
    with pytest.raises(InputError, match="lacks the columns x"):
        preprocessor.vectors(spark.range(1))
    with pytest.raises(InputError, match="fitted as numeric"):
        preprocessor.vectors(make_indexed_df(spark, "string", ["1"]))


def test_missing_out_of_time_table_falls_back_to_dev(spark, data_dir):
    split_rows = values(queries.split_dataset(spark, data_dir))
    eval_df = queries.evaluation_sets(spark, data_dir)
    assert (
        values(eval_df.filter("input_name = 'dev'"), "row_id", "churned", "dataset")
        == split_rows
    )
    fallback_rows = values(
        eval_df.filter("is_fallback"), "row_id", "input_name", "dataset"
    )
    assert fallback_rows == [(row_id, "oot2", "oot2") for row_id, _, _ in split_rows]
    for label in (0, 1):
        split_names = [name for _, churned, name in split_rows if churned == label]
        assert_proportions(split_names, {"train": 0.4, "valid": 0.3, "test": 0.3})


def test_loaded_and_audited_row_counts_reconcile_with_input(spark, folder):
    loaded_df = jobs.load_labelled_rows(spark, customers(spark, 200), ROLES, folder)
    audit = spark.read.parquet(f"{folder}/target_audit").first()
    assert "owner" not in loaded_df.columns
    assert (loaded_df.count(), audit.unlabelled, audit.invalid) == (196, 2, 2)
    assert values(spark.read.parquet(f"{folder}/invalid_targets/dev"), "id") == [
        (1,),
        (101,),
    ]


def test_exported_files_are_scaled_by_train_stddev_and_round_trip(spark, folder):
    tables = {
        "dev": customers(spark, 300),
        "oot1": customers(spark, 100, seed=1, first_id=1000),
    }
    preprocessor = jobs.fit_preprocessor(tables["dev"], ROLES)
    assert preprocessor.names == [
        "plan",
        "note",
        "calls",
        "bill.change",
        "noise",
        "constant",
    ]
    jobs.export_prepared_files(tables, preprocessor, ROLES, folder, Split(seed=1))
    paths = jobs.export_prepared_files(tables, preprocessor, ROLES, folder)
    datasets = open_datasets(spark, paths, ROLES)
    loaded = {
        name: values(files.vectors(preprocessor.names))
        for name, files in datasets.items()
    }

    assert sorted(loaded["train"] + loaded["valid"] + loaded["test"]) == loaded["oot2"]
    unscaled = dict(
        values(preprocessor.vectors(tables["dev"].union(tables["oot1"]), ["id"]))
    )
    stddevs = [
        statistics.stdev(x)
        for x in zip(*[unscaled[key] for key, _, _ in loaded["train"]])
    ]
    for key, _, features in loaded["oot1"] + loaded["oot2"]:
        expected = [
            x / stddev if stddev else 0 for x, stddev in zip(unscaled[key], stddevs)
        ]
        assert features == pytest.approx(expected, rel=1e-12)
    assert len(loaded["oot1"]) == 98


def test_export_contains_all_five_datasets(spark, data_dir):
    exported_df = queries.export_prepared_files(spark, data_dir)
    split_rows = values(queries.split_dataset(spark, data_dir), "row_id", "dataset")
    assert (
        values(exported_df.filter("origin = 'dev'"), "row_id", "dataset") == split_rows
    )
    oot_df = exported_df.filter("origin != 'dev'").selectExpr(
        "origin", "dataset", "size(features)"
    )
    assert values(oot_df.distinct()) == [("oot1", "oot1", 41), ("oot2", "oot2", 41)]
