import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from scorewright import runtime
from scorewright.operators.lookup import lookup
from scorewright.operators.ranking import rank_rows, running_totals
from scorewright.sources.tables import create_small_dataframe
from tests.rows import get_physical_plan, values


def make_edge_case_rows(copies=0):
    """Build rows with skewed, null and single-row groups, many ties, signed zeros and null keys."""
    rng = random.Random(1)
    rows = [
        (
            rng.choice(["big", "big", "big", "other", None]),
            rng.choice([rng.random(), rng.random() * 1e-12, 0.5, 0.5, 0.25, 0.0, -0.0]),
            rng.choice([None, *[f"k{rng.randrange(10**6)}"] * 60]),
        )
        for _ in range(600)
    ]
    return [*rows, ("lone", 1.0, "k"), *[("big", 0.5, "k5")] * copies]


def compute_expected_ranks(rows, descending):
    groups = defaultdict(list)
    for group, value, key in rows:
        groups[group].append((-value if descending else value, key is not None, key))
    for group, members in groups.items():
        members.sort()
        sorted_values = [member[0] for member in members]
        for rank, (value, _, key) in enumerate(members, start=1):
            mid_rank = sorted_values.index(value) + (sorted_values.count(value) + 1) / 2
            yield group, -value if descending else value, key, len(
                members
            ), rank, mid_rank


@pytest.mark.parametrize(("falling", "copies"), [(True, 0), (False, 0), (True, 300)])
def test_ranks_match_python_reference(spark, any_scale, falling, copies):
    rows = make_edge_case_rows(copies)
    df = create_small_dataframe(spark, rows, "team string, value double, key string")
    ranked_df = rank_rows(df, ["team"], "value", ["key"], falling)
    assert Counter(map(tuple, ranked_df.collect())) == Counter(
        compute_expected_ranks(rows, falling)
    )


def test_running_totals_match_python_reference(spark, any_scale):
    rows = make_edge_case_rows(copies=300)
    df = create_small_dataframe(spark, rows, "team string, value double, key string")
    totals_df = running_totals(df, ["team"], "value", {"rows": F.count("*")})
    expected = set()
    for group, value, _ in rows:
        group_values = [other for team, other, _ in rows if team == group]
        cumulative_count = sum(other >= value for other in group_values)
        expected.add(
            (
                group,
                value,
                group_values.count(value),
                cumulative_count,
                len(group_values),
            )
        )
    assert Counter(map(tuple, totals_df.collect())) == Counter(expected)


def test_ranking_empty_input_returns_no_rows(spark):
    empty_df = create_small_dataframe(
        spark, [], "team string, value double, key string"
    )
    assert rank_rows(empty_df, ["team"], "value", ["key"]).count() == 0


@pytest.mark.parametrize(
    ("value", "key"),
    [
        pytest.param("id / 1e9", "id", id="crowded scores"),
        pytest.param("0.5D", "id", id="one tied score"),
        pytest.param("0.1F", "id", id="one tied float"),
        pytest.param("0.5D", "7", id="copies of one row"),
        pytest.param("1L", "concat(repeat('x', 500), id)", id="texts that start alike"),
    ],
)
def test_single_group_is_distributed_across_partitions(spark, setting, value, key):
    setting(runtime.SLICE_ROWS_CONF, 100)
    setting("spark.sql.adaptive.coalescePartitions.enabled", "false")
    df = spark.range(20_000).selectExpr(f"{value} AS value", f"{key} AS key")
    ranked_df = rank_rows(runtime.materialize(df), [], "value", ["key"])
    rows = ranked_df.select("rank", F.spark_partition_id()).collect()
    assert sorted(rank for rank, _ in rows) == list(range(1, 20_001))
    assert max(Counter(partition for _, partition in rows).values()) < 0.4 * 20_000


def test_large_lookup_table_is_not_broadcast_and_hot_keys_are_salted(spark, setting):
    setting(runtime.SLICE_ROWS_CONF, 100)
    setting("spark.sql.adaptive.coalescePartitions.enabled", "false")
    skewed_key = (
        "CASE WHEN id % 10 < 7 THEN 1 WHEN id % 10 = 7 THEN NULL ELSE id END AS key"
    )
    df = spark.range(0, 4000, 1, 40).selectExpr("id", skewed_key)
    lookup_df = spark.range(2000).selectExpr("id AS key", "-id AS found")
    broadcast_df, salted_df = (
        lookup(df, lookup_df, ["key"], size) for size in (1, 2**40)
    )
    assert "Broadcast" in get_physical_plan(
        broadcast_df
    ) and "Broadcast" not in get_physical_plan(salted_df)
    assert values(salted_df, "id", "found") == values(broadcast_df, "id", "found")
    row_counts = Counter(
        partition for (partition,) in salted_df.select(F.spark_partition_id()).collect()
    )
    assert max(row_counts.values()) < 0.5 * 4000
