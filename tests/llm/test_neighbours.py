from itertools import islice

import numpy as np
import pytest

from scorewright.llm import queries
from scorewright.llm.neighbours import ForestSettings, NeighbourIndex
from scorewright.llm.projection_forest import Forest
from tests.llm.corpus import stored, table

VECTORS_SCHEMA = "vec_id long, embedding array<double>"


def generate_clustered_vectors(count, seed):
    """Generate vectors around 40 cluster centres, each randomly scaled by 0.5 to 1.5."""
    rng = np.random.default_rng(seed)
    centres = np.random.default_rng(0).normal(size=(40, 24))
    points = centres[rng.integers(40, size=count)] + 0.4 * rng.normal(size=(count, 24))
    return points * rng.uniform(0.5, 1.5, (count, 1))


def collect_neighbours_by_query(result_df):
    neighbours = {}
    for row in result_df.orderBy("query_id", "rank").collect():
        neighbours.setdefault(row.query_id, []).append((row.vec_id, row.score))
        assert row.rank == len(neighbours[row.query_id])
    return neighbours


def test_forest_meets_recall_target_scanning_small_fraction_of_points():
    points = generate_clustered_vectors(12_000, 1)
    query_vectors = generate_clustered_vectors(100, 2)
    forest = Forest.grow(np.arange(len(points)), points, 16, 32, 1).calibrated(
        20, 0.96, 1
    )
    forest = Forest.from_bytes(forest.to_bytes())
    recalls = [
        np.isin(forest.search(q, 20)[0], np.argsort(-points @ q)[:20]).mean()
        for q in query_vectors
    ]
    visited_leaves = islice(
        forest._leaves_by_promise(query_vectors[0]), int(forest.leaf_budget)
    )
    assert np.mean(recalls) >= 0.9
    assert len(set(np.concatenate(list(visited_leaves)))) < 0.15 * len(points)


def test_recall_holds_across_shards_and_blocks(spark):
    points = generate_clustered_vectors(3000, 3)
    vectors_df = table(spark, enumerate(points.tolist()), VECTORS_SCHEMA)
    settings = ForestSettings(
        10, trees=4, leaf_size=16, shard_rows=800, block_queries=40
    )
    index = NeighbourIndex.build(vectors_df, settings)
    queries_df = vectors_df.filter("vec_id % 30 = 0")
    recalls = []
    for query_id, neighbours in collect_neighbours_by_query(
        index.search(queries_df)
    ).items():
        expected_ids = [
            vec_id
            for vec_id in np.argsort(-points @ points[query_id])
            if vec_id != query_id
        ][:10]
        recalls.append(len(dict(neighbours).keys() & set(expected_ids)) / 10)
    assert len(recalls) == 100
    assert index.measure_recall(queries_df) == pytest.approx(np.mean(recalls))
    assert np.mean(recalls) >= 0.9


def test_breaks_ties_between_duplicate_vectors_by_smallest_id(spark):
    points = np.concatenate(
        [generate_clustered_vectors(400, 4), np.full((400, 24), 9.1)]
    )
    vectors_df = table(spark, enumerate(points.tolist()), VECTORS_SCHEMA)
    index = NeighbourIndex.build(
        vectors_df, ForestSettings(5, trees=4, leaf_size=8, shard_rows=300)
    )
    actual = collect_neighbours_by_query(
        index.search(vectors_df.filter("vec_id IN (401, 799)"))
    )
    assert {
        query_id: list(dict(neighbours)) for query_id, neighbours in actual.items()
    } == {
        401: [400, 402, 403, 404, 405],
        799: [400, 401, 402, 403, 404],
    }


def test_ignores_invalid_vectors(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, np.nan],
        [-np.inf, 1.0],
    ]
    rows = [
        (1, [1.0, 0.0]),
        (2, [-2.0, 1.0]),
        (2, [-2.0, 1.0]),
        (3, [0.5, 0.0]),
        (4, [1.0, 1.0, 1.0]),
    ]
    vectors_df = table(
        spark,
        [*rows, (None, [1.0, 1.0]), *enumerate(invalid_vectors, 10)],
        VECTORS_SCHEMA,
    )
    assert collect_neighbours_by_query(
        NeighbourIndex.build(vectors_df).search(vectors_df)
    ) == {
        1: [(3, 0.5), (2, -2.0)],
        2: [(3, -1.0), (1, -2.0)],
        3: [(1, 0.5), (2, -1.0)],
    }


def test_empty_index_or_query_set_returns_no_rows(spark):
    vectors_df = table(spark, [(1, [1.0])], VECTORS_SCHEMA)
    empty_df = table(spark, [], VECTORS_SCHEMA)
    assert NeighbourIndex.build(empty_df).search(vectors_df).count() == 0
    assert NeighbourIndex.build(vectors_df).search(empty_df).count() == 0


def test_nearest_embeddings_query_has_exact_scores_and_90_percent_recall(
    spark, data_root
):
    rows = sorted(
        stored(f"{data_root}/sf0.1", "embeddings"), key=lambda row: row["vec_id"]
    )
    ids, points = (
        np.array([row[name] for row in rows]) for name in ("vec_id", "embedding")
    )
    actual = collect_neighbours_by_query(
        queries.find_nearest_embeddings(spark, f"{data_root}/sf0.1")
    )
    assert list(actual) == [vec_id for vec_id in ids if vec_id % 20 == 0]
    hits = 0
    for query_id, neighbours in actual.items():
        scores = dict(zip(ids, points @ points[ids == query_id][0]))
        del scores[query_id]
        assert len(neighbours) == 20 and neighbours == sorted(
            neighbours, key=lambda hit: (-hit[1], hit[0])
        )
        assert dict(neighbours) == pytest.approx(
            {vec_id: scores[vec_id] for vec_id, _ in neighbours}, abs=1e-14
        )
        hits += len(dict(neighbours).keys() & sorted(scores, key=scores.get)[-20:])
    assert hits >= 0.9 * 20 * len(actual)
