"""Production scoring with a saved bundle. Nothing is refitted."""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scorewright import runtime
from scorewright.config import Roles
from scorewright.functions import sql
from scorewright.models.bundle import Bundle
from scorewright.operators.columns import require_columns, union_tables
from scorewright.operators.ranking import rank_rows
from scorewright.operators.splitting import with_key
from scorewright.operators.targets import labelled
from scorewright.sources.keyed_table import KEY_BUCKETS, KeyedTable, hash_bucket
from scorewright.sources.tables import (
    TableSource,
    read_table,
    overwrite_partitions,
    write_table,
)


def score_table(
    spark: SparkSession,
    bundle: Bundle | str,
    table: TableSource,
    output: str,
    id_cols: Sequence[str] | None = None,
    model_types: Sequence[str] | None = None,
) -> DataFrame:
    """Score a raw table with a bundle or bundle path, writing one partition per model.

    Without ``model_types``, the champion's scores overwrite all of ``output``. Otherwise only the
    named models' partitions are overwritten, even if the table is empty. ``id_cols`` are copied to
    the result and default to the bundle's identifier columns that are present in the table.
    """
    bundle = Bundle.load(spark, bundle) if isinstance(bundle, str) else bundle
    df = read_table(spark, table)
    if id_cols is None:
        id_cols = [c for c in bundle.details.get("identifiers", []) if c in df.columns]
    id_cols = [name.lower() for name in id_cols]
    require_columns(df.columns, id_cols, "the table")
    scored_df = bundle.score(df, id_cols, model_types)
    if not model_types:
        return write_table(scored_df, output, ["model_type"])
    written_df = overwrite_partitions(
        scored_df, output, ["model_type"], zip(model_types), owners=1
    )
    return written_df.filter(F.col("model_type").isin(*model_types))


def score_and_deduplicate(
    bundle: Bundle, df: DataFrame, key: str, passthrough_cols: Sequence[str] = ()
) -> DataFrame:
    """Return the champion's ``score`` and ``prediction``, deduplicated by key.

    Rows with the same key are assumed to be identical. Duplicates are dropped after scoring so that
    only a few narrow columns are shuffled.
    """
    return (
        bundle.score(df, [key, *passthrough_cols])
        .drop("model_type")
        .dropDuplicates([key])
    )


def score_labelled_tables(
    bundle: Bundle,
    tables: Mapping[str, DataFrame],
    roles: Roles,
    table_name_col: str = "dataset",
) -> DataFrame:
    """Score each table's labelled rows with all models. Materialize the result before evaluation."""
    tables, roles = with_key(tables, roles)
    for name, df in tables.items():
        for model in bundle.models.values():
            model.preparation.check(df, f"table {name}")
    columns = sql.columns(
        [roles.key, roles.target, *bundle.feature_names(list(bundle.models))]
    )
    labelled_tables = {
        n: labelled(df, roles.target).selectExpr(*columns) for n, df in tables.items()
    }
    aliases = {"__table": table_name_col, roles.key: "row_id", roles.target: "actual"}
    passthrough_cols = [
        F.col(sql.quoted(old)).alias(new) for old, new in aliases.items()
    ]
    return bundle.score(
        union_tables(labelled_tables, "__table"), passthrough_cols, list(bundle.models)
    )


def write_top_decile(
    bundle: Bundle,
    df: DataFrame,
    key: str,
    passthrough_cols: Sequence[str],
    output: str,
) -> DataFrame:
    """Write the top score decile of the deduplicated rows, with their ``score_rank``.

    To avoid a full sort, rows are prefiltered on a quantile known to lie just below the cutoff.
    """
    with runtime.ScratchDirectory(df.sparkSession, "top-decile") as scratch:
        scored_df = scratch.table(
            score_and_deduplicate(bundle, df, key, passthrough_cols)
        )
        row_count, lower_bound = scored_df.agg(
            F.count("*"), F.percentile_approx("score", 0.89)
        ).collect()[0]
        ranked_df = rank_rows(
            scored_df.filter(F.col("score") >= lower_bound), [], "score", [key]
        )
        top_df = ranked_df.filter(F.col("rank") <= math.ceil(row_count / 10))
        result_df = top_df.select(
            F.col("rank").alias("score_rank"),
            *sql.columns([key, *passthrough_cols]),
            "score",
        )
        return write_table(result_df, output)


@dataclass(frozen=True)
class AccountScoreTable:
    """A table of the latest score per account, maintained by upserting scored batches.

    The row with the latest ``time`` is kept. Ties go to the ``origin`` listed later in ``origins``,
    then to the larger key, so merges are idempotent and independent of batch order. Accounts are
    hashed into ``buckets``, each of which is compacted independently.
    """

    spark: SparkSession
    path: str
    account: str
    key: str
    time: str
    origins: Sequence[str]
    buckets: int = KEY_BUCKETS

    def merge(self, batch_df: DataFrame) -> None:
        """Upsert a batch of scored rows by account. Rows with a null account are ignored."""
        updates_df = batch_df.select(
            self.account, self.key, self.time, "score", "origin"
        )
        self._table.upsert(updates_df.filter(F.col(self.account).isNotNull()))

    def read(self) -> DataFrame:
        """Read the table as of the last completed merge."""
        return self._table.read()

    @property
    def _table(self) -> KeyedTable:
        bucket = hash_bucket(self.account, self.buckets)
        return KeyedTable(self.spark, self.path, self._newest, bucket=bucket)

    def _newest(self, df: DataFrame) -> DataFrame:
        precedence = F.expr(f"array_position({sql.string_array(self.origins)}, origin)")
        record = F.struct(self.key, self.time, "score", "origin")
        latest_record = F.max_by(
            record, F.struct(self.time, precedence, self.key)
        ).alias("newest")
        return (
            df.groupBy(self.account).agg(latest_record).select(self.account, "newest.*")
        )
