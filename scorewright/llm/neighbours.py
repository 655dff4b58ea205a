"""Approximate nearest-neighbour search by inner product, using one forest per shard of vectors.

Vectors are sharded by a hash of the id, so duplicate vectors are distributed evenly. Queries are
searched in blocks: each task loads one forest and one block, then the per-shard top k are merged.

Rows are dropped if the id is null, or if the vector is null, empty, all zeros or contains a null or
non-finite value. Only vectors of the same dimension are compared, duplicate rows count once, and
other columns are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from scorewright import runtime
from scorewright.errors import InputError
from scorewright.llm import frames, tasks
from scorewright.llm.projection_forest import Forest

_TASK_KEY = ["dimensions", "shard", "block"]


@dataclass(frozen=True)
class ForestSettings:
    """Index and search settings. ``recall`` is the target recall for the top ``neighbours``.

    Each forest's leaf budget is calibrated against brute-force search, for the shard's share of the
    neighbours, on a sample of at most 2000 vectors per shard. All vectors are indexed.
    """

    neighbours: int = 20
    recall: float = 0.96
    trees: int = 32
    leaf_size: int = 64
    shard_rows: int = 16_384
    block_queries: int = 4096
    seed: int = 42

    def __post_init__(self):
        if min(self.neighbours, self.trees, self.shard_rows, self.block_queries) < 1:
            raise InputError(
                "neighbours, trees, shard_rows and block_queries must be positive"
            )
        if self.leaf_size < 2 or not 0 < self.recall <= 1:
            raise InputError(
                "leaf_size must be at least 2, and recall must lie in (0, 1]"
            )


@dataclass(frozen=True)
class NeighbourIndex:
    """A materialized table of forests, with one row per shard and vector dimension."""

    forests: DataFrame
    shards: int
    settings: ForestSettings

    @classmethod
    def build(
        cls,
        vectors: DataFrame,
        settings: ForestSettings = ForestSettings(),
        id_col: str = "vec_id",
        vector_col: str = "embedding",
    ) -> NeighbourIndex:
        """Build an index over all valid rows of ``vectors``."""

        def build_shard_forest(
            key: tuple[pa.Scalar, ...], shard_table: pa.Table
        ) -> pa.Table:
            seed = settings.seed + key[1].as_py()
            forest = Forest.grow(
                *_as_arrays(shard_table), settings.trees, settings.leaf_size, seed
            )
            k_per_shard = -(-settings.neighbours // num_shards)
            serialized = forest.calibrated(
                k_per_shard, settings.recall, seed
            ).to_bytes()
            return pa.table(
                {"dimensions": key[:1], "shard": key[1:], "forest": [serialized]}
            )

        tasks.prepare_workers(vectors.sparkSession)
        sharded, num_shards = _assign_buckets(
            _filter_valid_vectors(vectors, id_col, vector_col),
            settings.shard_rows,
            "shard",
        )
        grouped = sharded.repartition(num_shards, "shard").groupBy(
            "dimensions", "shard"
        )
        forests = grouped.applyInArrow(
            build_shard_forest, "dimensions int, shard long, forest binary"
        )
        return cls(runtime.materialize_as_parquet(forests), num_shards, settings)

    def search(
        self,
        queries: DataFrame,
        id_col: str = "vec_id",
        vector_col: str = "embedding",
        exhaustive: bool = False,
    ) -> DataFrame:
        """Return ``query_id``, 1-based ``rank``, ``vec_id`` and exact ``score`` for each neighbour.

        The query's own id is excluded, and ties are broken by ascending id. If there are fewer
        candidates than requested, all are returned. ``exhaustive`` runs a brute-force search.
        """
        k = self.settings.neighbours
        query_df = _filter_valid_vectors(queries, id_col, vector_col)
        query_df, num_blocks = _assign_buckets(
            query_df, self.settings.block_queries, "block"
        )
        query_df = query_df.withColumn(
            "shard", F.expr(f"explode(sequence(0L, {self.shards - 1}))")
        )
        forests = self.forests.withColumn(
            "block", F.expr(f"explode(sequence(0L, {num_blocks - 1}))")
        )
        inputs = [
            df.repartition(self.shards * num_blocks, *_TASK_KEY)
            for df in (query_df, forests)
        ]
        matches = inputs[0].groupBy(*_TASK_KEY).cogroup(inputs[1].groupBy(*_TASK_KEY))
        matches = matches.applyInArrow(
            lambda block, shard: _search_block(block, shard, k, exhaustive),
            "query_id long, vec_id long, score double",
        )
        score_window = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
        ranked = matches.withColumn("rank", F.dense_rank().over(score_window))
        top_k = ranked.filter(F.col("rank") <= k)
        return top_k.select("query_id", "rank", "vec_id", "score").distinct()

    def measure_recall(
        self, queries: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding"
    ) -> float:
        """Return recall against brute-force search, or 1 if there are no true neighbours."""
        exact = self.search(queries, id_col, vector_col, exhaustive=True)
        approximate = self.search(queries, id_col, vector_col).withColumn(
            "found", F.lit(1.0)
        )
        joined = exact.join(approximate, ["query_id", "vec_id"], "left")
        return joined.selectExpr("coalesce(avg(coalesce(found, 0)), 1)").first()[0]


def _filter_valid_vectors(
    vectors: DataFrame, id_col: str, vector_col: str
) -> DataFrame:
    columns = frames.as_column(id_col).cast("long"), frames.as_column(vector_col).cast(
        "array<double>"
    )
    df = vectors.select(*columns).toDF("id", "vector")
    is_finite = F.forall("vector", lambda value: F.abs(value) < float("inf"))
    is_nonzero = F.exists("vector", lambda value: value != 0)
    df = df.filter(F.col("id").isNotNull() & is_finite & is_nonzero)
    return df.withColumn("dimensions", F.size("vector"))


def _assign_buckets(
    df: DataFrame, bucket_size: int, bucket_col: str
) -> tuple[DataFrame, int]:
    """Hash ids into buckets of about ``bucket_size`` rows; return the rows and the bucket count."""
    num_buckets = max(1, -(-df.count() // bucket_size))
    return (
        df.withColumn(bucket_col, F.pmod(F.xxhash64("id"), F.lit(num_buckets))),
        num_buckets,
    )


def _as_arrays(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    values = table["vector"].combine_chunks().flatten().to_numpy()
    return table["id"].to_numpy(), values.reshape(len(table), -1)


def _search_block(
    block: pa.Table, shard: pa.Table, k: int, exhaustive: bool
) -> pa.Table:
    matches = [(np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0))]
    if len(block) and len(shard):
        matches += _search_queries(
            Forest.from_bytes(shard["forest"][0].as_py()), block, k, exhaustive
        )
    return pa.table(
        list(map(np.concatenate, zip(*matches))), ["query_id", "vec_id", "score"]
    )


def _search_queries(
    forest: Forest, block: pa.Table, k: int, exhaustive: bool
) -> Iterator[tuple]:
    exact_search = partial(forest.rerank, candidates=np.arange(len(forest.points)))
    for query_id, query in zip(*_as_arrays(block)):
        ids, scores = (exact_search if exhaustive else forest.search)(
            query, count=k + 1
        )
        non_self_idx = np.flatnonzero(ids != query_id)[:k]
        yield np.full(len(non_self_idx), query_id), ids[non_self_idx], scores[
            non_self_idx
        ]
