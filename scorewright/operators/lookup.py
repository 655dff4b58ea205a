"""Joins against lookup tables of any size, with salting for skewed join keys."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scorewright import runtime

SALT_BUCKETS = 512
_SALT_COLUMN = "__salt"


def lookup(
    df: DataFrame,
    lookup_df: DataFrame,
    join_keys: Sequence[str],
    lookup_bytes: int,
    key_source_df: DataFrame | None = None,
) -> DataFrame:
    """Left join ``df`` to ``lookup_df``, which must have one row per join key.

    Broadcasts the lookup table if its measured size ``lookup_bytes`` allows, and otherwise joins
    as in ``salted_join``. ``key_source_df`` is an optional cheaper plan with the same keys as
    ``df``, used to detect hot keys.
    """
    if lookup_bytes <= runtime.broadcast_bytes(df.sparkSession):
        return df.join(F.broadcast(lookup_df), list(join_keys), "left")
    keys_df = df if key_source_df is None else key_source_df
    hot_key_hashes = _find_hot_keys(keys_df.groupBy(F.xxhash64(*join_keys)).count())
    return _join_with_salt(df, lookup_df, join_keys, hot_key_hashes, "left")


def salted_join(
    df: DataFrame,
    lookup_df: DataFrame,
    join_keys: Sequence[str],
    key_counts_df: DataFrame,
    how: str = "inner",
) -> DataFrame:
    """Run a sort-merge join, salting hot keys and replicating their lookup rows.

    ``key_counts_df`` holds the row ``count`` of each key. Only the ``SALT_BUCKETS`` most frequent
    keys need salting: no other key can hold more than 1 / ``SALT_BUCKETS`` of the rows.
    """
    hot_key_hashes = _find_hot_keys(
        key_counts_df.select(F.xxhash64(*join_keys), "count")
    )
    return _join_with_salt(df, lookup_df, join_keys, hot_key_hashes, how)


def _find_hot_keys(key_counts_df: DataFrame) -> list[int]:
    hot_keys_df = key_counts_df.filter(
        F.col("count") > runtime.get_skew_threshold(key_counts_df.sparkSession)
    )
    return [row[0] for row in hot_keys_df.orderBy(F.desc("count")).take(SALT_BUCKETS)]


def _join_with_salt(
    df: DataFrame,
    lookup_df: DataFrame,
    join_keys: Sequence[str],
    hot_key_hashes: list[int],
    how: str,
) -> DataFrame:
    if not hot_key_hashes:
        return df.join(lookup_df.hint("merge"), list(join_keys), how)
    num_salts = F.when(
        F.xxhash64(*join_keys).isin(hot_key_hashes), SALT_BUCKETS
    ).otherwise(1)
    salted_df = df.withColumn(_SALT_COLUMN, F.spark_partition_id() % num_salts)
    salted_lookup_df = lookup_df.withColumn(
        _SALT_COLUMN, F.explode(F.sequence(F.lit(0), num_salts - 1))
    )
    return salted_df.join(
        salted_lookup_df.hint("merge"), [*join_keys, _SALT_COLUMN], how
    ).drop(_SALT_COLUMN)
