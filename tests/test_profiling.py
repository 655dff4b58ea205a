import math
from datetime import datetime

import pytest

from scorewright import Roles
from scorewright.operators import columns, labels, missing, targets
from scorewright.queries import profiling
from scorewright.queries.tables import labelled
from scorewright.sources.tables import create_small_dataframe
from tests.comparing import connect
from tests.rows import get_physical_plan, values


def test_column_roles_are_assigned_by_name_then_type(spark):
    schema = (
        "Y int, Id string, day date, seen timestamp_ntz, plan string, paid boolean,"
        " bill decimal(9,2), tags array<string>, photo binary"
    )
    metadata_df = columns.describe_columns(
        spark.createDataFrame([], schema), Roles("y", "id")
    )
    assert [role for _, role in values(metadata_df, "ordinal", "column_role")] == [
        "target",
        "identifier",
        "temporal",
        "temporal",
        "categorical",
        "numeric",
        "numeric",
        "unsupported",
        "unsupported",
    ]


def test_missing_rate_at_threshold_is_kept_and_empty_strings_are_not_missing(spark):
    rows = [
        (1.0, None, ""),
        (math.nan, None, "N/A"),
        (None, None, ""),
        (None, None, "NaN"),
    ]
    df = create_small_dataframe(spark, rows, "a float, b boolean, size string")
    assert values(missing.missing_profile(df, df.columns)) == [
        ("a", 4, 3, 0.75, True),
        ("b", 4, 4, 1.0, False),
        ("size", 4, 0, 0.0, True),
    ]
    assert values(missing.missing_profile(df.filter("b"), ["a"])) == [
        ("a", 0, 0, None, None)
    ]


@pytest.mark.parametrize(
    ("kind", "given", "counts"),
    [
        ("int", [1, 0, 0, None, 9, -1], (6, 1, 2, 1, 2, True)),
        ("double", [1.0, 0.0, 0.5, math.nan], (4, 1, 1, 0, 2, True)),
        ("string", ["1", "0", "yes", None], (4, 1, 1, 1, 1, True)),
        ("boolean", [True, None], (2, 1, 0, 1, 0, False)),
        ("int", [], (0, 0, 0, 0, 0, False)),
    ],
)
def test_targets_of_any_type_are_audited(spark, kind, given, counts):
    df = create_small_dataframe(spark, [(value,) for value in given], f"y {kind}")
    audit_df = targets.audit_targets({"dev": df}, "y").drop("dataset", "target_rate")
    assert values(audit_df) == [counts]
    assert values(targets.labelled(df, "y")) == [(0,)] * counts[2] + [(1,)] * counts[1]


def test_label_filter_and_projection_are_pushed_down(spark, data_dir):
    plan = get_physical_plan(
        missing.missing_profile(labelled(spark, data_dir, "dev"), ["tv_hours"])
    )
    assert "PushedFilters: [In(churned, [0,1])]" in plan
    assert "ReadSchema: struct<tv_hours:float,churned:int>" in plan


def test_attach_target_uses_latest_valid_report_and_prefers_positive_on_ties(spark):
    early = datetime(2024, 1, 1)
    late = datetime(2024, 2, 1)
    df = create_small_dataframe(
        spark, zip([1, 1, 2, 3, 4], "aabcd"), "id int, x string"
    )
    reports = [
        (1, early, 1),
        (1, late, 0),
        (2, late, 0),
        (2, late, 1),
        (3, early, 0),
        (3, late, 9),
    ]
    reports = create_small_dataframe(
        spark, [*reports, (5, late, 1)], "id int, at timestamp_ntz, y int"
    )
    assert values(targets.attach_target(df, reports, "id", "y", "at")) == [
        (1, "a", 0, late),
        (2, "b", 1, late),
        (3, "c", 0, early),
    ]


def test_label_cardinality_counts_empty_string_but_not_null(spark):
    df = create_small_dataframe(
        spark, [("", None), ("a", None), ("A", None)], "some string, none string"
    )
    estimates_df = labels.approx_label_cardinality(df, df.columns)
    assert values(estimates_df) == [("none", 0, 0), ("some", 3, 3)]


def test_approx_label_cardinality_is_within_tolerance_on_churn_tables(spark, data_root):
    data_dir = f"{data_root}/sf0.1"
    connection = connect(data_dir)
    for table, variable, non_null_count, estimate in values(
        profiling.approx_label_cardinality(spark, data_dir)
    ):
        count_exprs = f"count({variable}), count(DISTINCT {variable})"
        ((expected_count, cardinality),) = connection.sql(
            f"SELECT {count_exprs} FROM {table} WHERE churned IN (0, 1)"
        ).fetchall()
        assert (
            non_null_count == expected_count
            and abs(estimate - cardinality) <= 0.03 * cardinality
        )
