"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the directory of the corpus tables.
Results are materialized as Parquet between stages, so losing an executor recomputes only part of
one stage. Every stage except the last preserves its input columns. Null texts stay null, empty
input yields empty output, and columns other than ``doc_id``, ``text`` and ``n_chars`` pass through
unchanged.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scorewright import runtime
from scorewright.llm import packing, queries, repeats, simhash
from scorewright.llm.secret_scan import SecretScanner
from scorewright.llm.toxicity import THRESHOLD


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter out documents classified as toxic.

    The classifier is fit on the ``documents`` and ``labels`` tables, so ``docs`` needs no labels.
    """
    train_docs, labels = (
        queries.table(spark, sf_dir, name) for name in ("documents", "labels")
    )
    return docs.filter(
        queries.fit_toxicity(train_docs, labels).score("text") < THRESHOLD
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop exact and near duplicates, keeping the document with the smallest id in each cluster."""
    return simhash.drop_near_duplicates(
        docs, queries.SHINGLE_WORDS, queries.MAX_DIFFERING_BITS
    )


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove all remaining duplicated substrings of at least 200 bytes."""
    deduped = repeats.remove_repeats(docs, as_text=True)
    text = F.when(F.size("spans") > 0, F.col("kept")).otherwise(F.col("doc.text"))
    return _recompute_n_chars(
        deduped.select(F.col("doc").withField("text", text).alias("doc")).select(
            "doc.*"
        )
    )


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each credential with a placeholder, preserving the surrounding text."""
    return _recompute_n_chars(docs.withColumn("text", SecretScanner().redact("text")))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize the documents and bin-pack the chunks into sequences of 2048 tokens.

    The chunks include their ids, so ``packing.assemble_sequences`` can build training rows.
    """
    return packing.pack(queries.build_training_pieces(docs), queries.CONTEXT_TOKENS)


STAGES = [
    ("toxicity", drop_toxic),
    ("simhash_near_dedup", drop_near_duplicates),
    ("suffix_array_dedup", cut_repeated_passages),
    ("secret_scans", redact_secrets),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, then delete the intermediate tables."""
    docs = queries.table(spark, sf_dir, "documents")
    *cleaning_stages, (_, final_stage) = STAGES
    with runtime.ScratchDirectory(spark, "corpus") as scratch:
        for _, stage in cleaning_stages:
            docs = scratch.table(stage(spark, docs, sf_dir))
        # Packing materializes its chunks, so its result does not depend on the scratch tables.
        return final_stage(spark, docs, sf_dir)


def _recompute_n_chars(docs: DataFrame) -> DataFrame:
    if "n_chars" not in docs.columns:
        return docs
    return docs.withColumn(
        "n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)
    )
