import math
import random
from fractions import Fraction

import pytest
from pyspark.sql import functions as F

from scorewright import evaluate, runtime, validate_models
from scorewright.functions import scores
from scorewright.operators import comparison, confusion, deciles, ranking, roc
from scorewright.operators.scored import count_invalid_rows
from scorewright.sources.tables import create_small_dataframe
from tests.rows import compute_pairwise_roc_auc, values

GROUP_COLUMNS = ["model_type", "dataset"]
SCHEMA = "model_type string, dataset string, row_id bigint, actual int, score double, prediction double"


def scored(spark, dataset="train", **models):
    """Build a scored DataFrame from each model's list of (label, score) pairs."""
    rows = [
        (
            model,
            dataset,
            row_id,
            label,
            score,
            None if score is None else float(score > 0.5),
        )
        for model, pairs in models.items()
        for row_id, (label, score) in enumerate(pairs)
    ]
    return create_small_dataframe(spark, rows, SCHEMA)


def generate_labelled_scores(num_rows, levels):
    rng = random.Random(levels)
    probabilities = [rng.randrange(levels + 1) / levels for _ in range(num_rows)]
    return [
        (int(rng.random() < probability), probability) for probability in probabilities
    ]


def compute_ks_at_rank(labels, rank):
    positives = sum(labels)
    true_positives = sum(labels[:rank])
    return abs(
        Fraction(true_positives, positives)
        - Fraction(rank - true_positives, len(labels) - positives)
    )


def test_metrics_match_brute_force(spark, any_scale):
    models = {
        "smooth": generate_labelled_scores(307, 10**6),
        "tied": generate_labelled_scores(223, 3),
    }
    df = scored(spark, **models)
    metrics_by_model = {
        row.model_type: row for row in evaluate(df, GROUP_COLUMNS).collect()
    }
    auc_by_model = dict(values(roc.roc_auc(df, GROUP_COLUMNS), "model_type", "roc"))
    exact_ks_by_model = dict(
        values(roc.exact_ks(df, GROUP_COLUMNS), "model_type", "ks")
    )
    for model, pairs in models.items():
        labels = [label for label, _ in sorted(pairs, key=lambda pair: -pair[1])]
        decile_end_ranks = [
            d * (len(pairs) // 10) + min(d, len(pairs) % 10) for d in range(1, 11)
        ]
        decile_ks = max(compute_ks_at_rank(labels, rank) for rank in decile_end_ranks)
        threshold_ranks = {
            sum(score >= threshold for _, score in pairs) for _, threshold in pairs
        }
        assert (
            metrics_by_model[model].ks
            == math.floor(10_000 * decile_ks + Fraction(1, 2)) / 100
        )
        assert metrics_by_model[model].roc == pytest.approx(
            compute_pairwise_roc_auc(pairs), abs=1e-14
        )
        assert auc_by_model[model] == pytest.approx(
            compute_pairwise_roc_auc(pairs), abs=1e-14
        )
        assert exact_ks_by_model[model] == pytest.approx(
            100 * max(compute_ks_at_rank(labels, rank) for rank in threshold_ranks)
        )


@pytest.mark.parametrize("signed", [False, True])
@pytest.mark.parametrize("broadcast_bytes", [0, 2**20])
def test_sorting_only_decile_boundaries_matches_full_sort(
    spark, setting, signed, broadcast_bytes
):
    df = scored(
        spark,
        smooth=generate_labelled_scores(407, 10**6),
        tied=generate_labelled_scores(323, 3),
        few=[(1, 0.5)],
    )
    duplicates_df = (
        df.filter("row_id = 5")
        .withColumn("copy", F.explode(F.lit([0] * 90)))
        .drop("copy")
    )
    df = runtime.materialize(df.union(duplicates_df))
    expected = values(
        deciles.ks_table(
            deciles.decile_summary(df, GROUP_COLUMNS, signed), GROUP_COLUMNS
        )
    )
    setting(runtime.SLICE_ROWS_CONF, 8)
    setting(runtime.BROADCAST_BYTES_CONF, broadcast_bytes)
    assert (
        values(
            deciles.ks_table(
                deciles.decile_counts(df, GROUP_COLUMNS, signed), GROUP_COLUMNS
            )
        )
        == expected
    )


def test_degenerate_models(spark):
    df = scored(
        spark,
        constant=[(i % 2, 0.3) for i in range(20)],
        inverted=[(int(i < 10), i / 20) for i in range(20)],
        one_class=[(0, 0.1), (0, 0.9)],
        tied=[
            (1, 0.9),
            (1, 0.5),
            (0, 0.5),
            (0, 0.1),
            (None, 0.5),
            (1, math.nan),
            (0, None),
        ],
    )
    assert values(evaluate(df, GROUP_COLUMNS), "model_type", "total", "roc", "ks") == [
        ("constant", 20, 0.5, 0.0),
        ("inverted", 20, 0.0, 100.0),
        ("one_class", 2, None, None),
        ("tied", 4, 0.875, 100.0),
    ]
    assert values(count_invalid_rows(df, ["model_type"]))[-1] == ("tied", 1, 2)
    signed_summary = deciles.decile_summary(
        df.filter("model_type = 'inverted'"), GROUP_COLUMNS, signed=True
    )
    assert values(
        deciles.headline_metrics(signed_summary, GROUP_COLUMNS, rounded=False),
        "roc",
        "ks",
    ) == [(0.0, 0.0)]


@pytest.mark.parametrize(
    ("cut", "count", "sizes"),
    [
        (deciles.score_deciles, 23, dict(enumerate([3, 3, 3, 2, 2, 2, 2, 2, 2, 2], 1))),
        (deciles.score_deciles, 3, {1: 1, 2: 1, 3: 1}),
        (
            deciles.quantile_deciles,
            23,
            dict(enumerate([3, 2, 2, 2, 2, 3, 2, 2, 2, 3], 1)),
        ),
        (deciles.quantile_deciles, 1, {10: 1}),
    ],
)
def test_decile_sizes(spark, cut, count, sizes):
    df = scored(spark, model=[(0, i / count) for i in range(count)])
    assert dict(values(cut(df, GROUP_COLUMNS).groupBy("decile").count())) == sizes


def test_ks_is_rounded_exactly_even_for_trillions_of_rows(spark):
    trillion = 10**12
    at_midpoint = 123_450_000_000
    below_midpoint = 123_449_999_999
    counts = create_small_dataframe(
        spark,
        [
            (true_positives, trillion, 0, 9 * trillion)
            for true_positives in (below_midpoint, at_midpoint)
        ],
        "a bigint, all_a bigint, b bigint, all_b bigint",
    )
    scaled_difference = scores.scaled_share_difference(*map(F.col, counts.columns))
    percentage = scores.rounded_percentage(
        scaled_difference, scores.exact_product(counts.all_a, counts.all_b)
    )
    assert values(counts.select(percentage)) == [(12.34,), (12.35,)]


def test_roc_curve_starts_at_origin_and_groups_tied_scores(spark, any_scale):
    df = scored(spark, model=[(1, 0.9), (1, 0.5), (0, 0.5), (0, 0.1)] * 5)
    assert values(roc.roc_curve(df, GROUP_COLUMNS), "tpr", "fpr", "threshold") == [
        (0.0, 0.0, None),
        (0.5, 0.0, 0.9),
        (1.0, 0.5, 0.5),
        (1.0, 1.0, 0.1),
    ]


def test_confusion_metrics_with_no_positive_predictions(spark):
    counts = confusion.confusion_counts(
        scored(spark, model=[(1, 0.2), (0, 0.1), (0, 0.3)]), GROUP_COLUMNS
    )
    matrix = confusion.confusion_matrix(counts, GROUP_COLUMNS)
    assert values(matrix.drop(*GROUP_COLUMNS)) == [
        (0, 0, 2),
        (0, 1, 0),
        (1, 0, 1),
        (1, 1, 0),
    ]
    metrics = confusion.with_precision_and_recall(counts)
    assert values(metrics, "precision_score", "recall_score", "f1_score") == [
        (0.0, 0.0, 0.0)
    ]


def test_threshold_sweep_handles_boundary_scores(spark):
    boundary_scores = [
        math.nextafter(t / 100, direction)
        for t in range(101)
        for direction in (0, t / 100, 1)
    ]
    sweep = confusion.threshold_sweep(
        scored(spark, model=[(1, score) for score in boundary_scores]), GROUP_COLUMNS
    )
    true_positive_counts = [
        sum(score > t / 100 for score in boundary_scores) for t in range(101)
    ]
    expected = [
        (t, count, len(boundary_scores) - count)
        for t, count in enumerate(true_positive_counts)
    ]
    assert values(sweep, "threshold_pct", "true_pos", "false_neg") == expected


def test_decile_migration_deduplicates_rows(spark, any_scale):
    ascending_pairs = [(i % 2, i / 10) for i in range(10)]
    df = scored(
        spark,
        a=ascending_pairs,
        b=[(label, 1 - score) for label, score in ascending_pairs],
    )
    migration_df = comparison.decile_migration(df.union(df.filter("row_id = 3")), [])
    assert values(migration_df, "decile_a", "decile_b", "total") == [
        (d, 11 - d, 1) for d in range(1, 11)
    ]


def test_training_bands_and_population_stability_index(spark, any_scale):
    uniform_pairs = [(0, i / 20) for i in range(20)]
    df = (
        scored(spark, model=uniform_pairs, too_small=uniform_pairs[:9])
        .union(scored(spark, "oot1", model=uniform_pairs))
        .union(scored(spark, "oot2", model=[(1, 0.9), (0, 1.0), (1, 0.0), (1, 0.0)]))
    )
    bands = runtime.materialize(comparison.training_bands(df, []))
    assert values(bands.filter("dataset = 'oot2'").drop(*GROUP_COLUMNS)) == [
        (1, 2, 0.5, 0.5),
        (10, 2, 0.5, 1),
    ]
    stability_by_dataset = {
        r.dataset: r for r in comparison.stability_index(bands, []).collect()
    }
    assert {row.model_type for row in bands.collect()} == {"model"}
    assert (
        stability_by_dataset["oot1"].psi == 0
        and stability_by_dataset["oot2"].psi > 0.25
    )


def test_psi_is_zero_for_identical_distributions_of_different_sizes(spark):
    df = scored(spark, model=[(0, 0.3)] * 5000).union(
        scored(spark, "oot1", model=[(0, 0.3)] * 50)
    )
    assert (
        comparison.stability_index(comparison.training_bands(df, []), []).first().psi
        == 0
    )


@pytest.mark.parametrize("signed", [False, True])
def test_deciles_from_score_levels_match_full_ranking(spark, any_scale, signed):
    models = {
        f"m{levels}": generate_labelled_scores(97, levels) for levels in (1, 7, 500)
    }
    df = scored(spark, tiny=[(1, 0.5)], **models).union(
        scored(spark, None, m7=models["m7"])
    )
    levels = roc.score_levels(
        df, GROUP_COLUMNS, F.expr("count_if(prediction = actual) AS correct")
    )
    with runtime.ScratchDirectory(spark, "levels") as scratch:
        actual = deciles.summary_from_levels(
            scratch.table(levels), df, GROUP_COLUMNS, signed, scratch
        )
        expected = deciles.decile_summary(df, GROUP_COLUMNS, signed)
        assert values(actual.drop("score_sum")) == values(expected.drop("score_sum"))


@pytest.mark.parametrize(
    "key", ["id - 9000", "nullif(id + shiftleft(1L, 55), shiftleft(1L, 55))"]
)
def test_sorts_only_tied_rows_near_decile_boundaries(spark, setting, monkeypatch, key):
    def count_and_rank(rows, *window_args):
        sorted_row_counts.append(rows.count())
        return original_with_ranks(rows, *window_args)

    df = spark.range(20_000).selectExpr(
        "'tree' AS model_type",
        "'train' AS dataset",
        f"{key} AS row_id",
        "pmod(hash(id), 2) AS actual",
        "id % 3 / 4 AS score",
        "0D AS prediction",
    )
    expected = values(deciles.decile_summary(df, GROUP_COLUMNS))
    levels = roc.score_levels(
        df, GROUP_COLUMNS, F.expr("count_if(prediction = actual) AS correct")
    )
    sorted_row_counts = []
    original_with_ranks = ranking._with_ranks
    monkeypatch.setattr(ranking, "_with_ranks", count_and_rank)
    setting(runtime.SLICE_ROWS_CONF, 200)
    with runtime.ScratchDirectory(spark, "levels") as scratch:
        assert (
            values(
                deciles.summary_from_levels(levels, df, GROUP_COLUMNS, False, scratch)
            )
            == expected
        )
    assert 0 < sum(sorted_row_counts) < 2000


def test_removes_stale_reports_for_model_with_no_valid_scores(spark, folder):
    def read_model_types(report):
        return {
            row.model_type for row in spark.read.parquet(f"{folder}/{report}").collect()
        }

    perfect_pairs = [(0, 0.1), (1, 0.9)]
    nan_pairs = [(0, math.nan), (1, math.nan)]
    validate_models(scored(spark, **{"a": perfect_pairs, "b/c": perfect_pairs}), folder)
    for model, remaining_models in (("b/c", {"a"}), ("a", set())):
        metrics = validate_models(scored(spark, **{model: nan_pairs}), folder)
        assert {row.model_type for row in metrics.collect()} == remaining_models
        for report in ("metrics", "ks_tables", "roc_points", "confusion"):
            assert read_model_types(report) == remaining_models
    assert values(spark.read.parquet(f"{folder}/left_out"), "bad_score") == [(2,), (2,)]


def test_rerun_overwrites_reports_only_for_revalidated_model(spark, folder):
    perfect_pairs = [(0, 0.1), (1, 0.9)]
    inverted_pairs = [(0, 0.9), (1, 0.1)]
    validate_models(
        scored(spark, a=perfect_pairs, b=perfect_pairs).union(
            scored(spark, "test", b=perfect_pairs)
        ),
        folder,
    )
    metrics = validate_models(scored(spark, b=inverted_pairs), folder)
    assert values(metrics, *GROUP_COLUMNS, "roc", "accuracy") == [
        ("a", "train", 1, 1),
        ("b", "train", 0, 0),
    ]
    confusion_df = spark.read.parquet(f"{folder}/confusion")
    assert values(confusion_df, *GROUP_COLUMNS, "accuracy") == values(
        metrics, *GROUP_COLUMNS, "accuracy"
    )
    max_ks_df = spark.read.parquet(f"{folder}/ks_tables").filter("is_ks")
    assert values(max_ks_df, *GROUP_COLUMNS, "spread") == values(
        metrics, *GROUP_COLUMNS, "ks"
    )
    assert spark.read.parquet(f"{folder}/roc_points").count() == 6
