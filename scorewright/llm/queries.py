"""Queries that apply the corpus operators to full tables with production settings.

Each query takes a directory containing ``documents``, ``labels``, ``pages`` and ``embeddings`` as
Parquet. Where an operator's output is large, the query reports its sizes and digests instead, so
that two runs or two tools can be compared row by row.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from scorewright import runtime
from scorewright.errors import InputError
from scorewright.llm import (
    capture_index,
    packing,
    quality,
    repeats,
    secret_scan,
    simhash,
    warc,
)
from scorewright.llm.bpe import BytePairCodec
from scorewright.llm.neighbours import NeighbourIndex
from scorewright.llm.pieces import tokenize_pieces
from scorewright.llm.toxicity import THRESHOLD, ToxicityModel

CONTEXT_TOKENS = 2048
END_OF_DOCUMENT = 0
SHINGLE_WORDS = 3
MAX_DIFFERING_BITS = 3
QUERY_EVERY = 20


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a corpus table from Parquet."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def tokenizer_file(name: str, tokenizer_dir: str | None = None) -> str:
    """Return a tokenizer file's path in ``tokenizer_dir``, which defaults to ``$TOKENIZER_DIR``."""
    tokenizer_dir = tokenizer_dir or os.environ.get("TOKENIZER_DIR")
    if not tokenizer_dir:
        raise InputError("set TOKENIZER_DIR to the folder of the tokenizer files")
    return os.path.join(tokenizer_dir, name)


def evaluate_document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply quality rules calibrated to reject at most 5% of each language's good documents."""
    docs = table(spark, data_dir, "documents")
    labels = table(spark, data_dir, "labels")
    count_cols = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    results = quality.evaluate_quality(docs, labels, stratum="lang")
    return results.select(
        "doc_id", *count_cols, "base_failed", "kept", "stratum", "severity", "cutoff"
    )


def archive_and_index_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive every page as WARC, read the archives back and merge their indexes into one."""
    archive_dir = runtime.new_scratch_path(spark, "archives")
    manifest = warc.write_archives(table(spark, data_dir, "pages"), archive_dir)
    record_cols = [
        "page_id",
        "payload_bytes",
        "payload_digest",
        "record_type",
        "refers_to",
    ]
    return capture_index.build_capture_index(manifest).select(
        *record_cols, "url_key", "position", "visit"
    )


def token_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode every document with byte-level BPE, and report digests of both results."""
    codec = BytePairCodec(spark, tokenizer_file("byte_bpe_50k.json"))
    docs = table(spark, data_dir, "documents")
    return docs.select("doc_id", codec.round_trip("text").alias("coded")).select(
        "doc_id",
        F.size("coded.ids").cast("long").alias("n_tokens"),
        _sha256(F.concat_ws(",", F.col("coded.ids").cast("array<string>"))).alias(
            "ids_sha256"
        ),
        _sha256(F.col("coded.decoded")).alias("decoded_sha256"),
    )


def report_repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove all duplicated 200-byte substrings and report the bytes removed per document."""
    removed_bytes = F.expr(
        "aggregate(spans, 0L, (total, span) -> total + span.end - span.start)"
    )
    docs = table(spark, data_dir, "documents").select("doc_id", "text")
    return repeats.remove_repeats(docs).select(
        "doc.doc_id",
        (F.length("kept") + removed_bytes).alias("n_bytes"),
        removed_bytes.alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"),
        _sha256(F.col("kept")).alias("kept_sha256"),
    )


def find_near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and near-duplicate group."""
    docs = table(spark, data_dir, "documents")
    groups = simhash.find_near_duplicates(docs, SHINGLE_WORDS, MAX_DIFFERING_BITS)
    return groups.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def score_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for toxicity. One third is held out from training for evaluation."""
    docs = table(spark, data_dir, "documents")
    score = fit_toxicity(docs, table(spark, data_dir, "labels")).score("text")
    scored = docs.select(
        "doc_id", _is_holdout().alias("held_out"), score.alias("score")
    )
    return scored.withColumn("predicted", (F.col("score") >= THRESHOLD).cast("int"))


def fit_toxicity(docs: DataFrame, labels: DataFrame) -> ToxicityModel:
    """Fit the toxicity model, excluding the labels of the holdout set."""
    return ToxicityModel.fit(docs, labels.filter(~_is_holdout()))


def _is_holdout() -> Column:
    return F.crc32(F.col("doc_id").cast("string")) % 3 == 1


def find_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the credentials in every document, with counts and a digest for the base rules."""
    base_kinds = [rule.kind for rule in secret_scan.BASE_RULES]

    def filter_spans(*kinds: str) -> Column:
        return F.filter("found", lambda span: span.kind.isin(*kinds))

    def format_spans(spans: Column) -> Column:
        entries = F.transform(
            spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
        )
        return F.array_join(entries, ",")

    docs = table(spark, data_dir, "documents")
    return docs.select(
        "doc_id", secret_scan.SecretScanner().spans("text").alias("found")
    ).select(
        "doc_id",
        *[
            F.size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in base_kinds
        ],
        _sha256(format_spans(filter_spans(*base_kinds))).alias("base_sha256"),
        format_spans(F.col("found")).alias("spans"),
    )


def pack_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all documents into 2048-token sequences, replacing each piece's ids with a checksum."""
    pieces = build_training_pieces(table(spark, data_dir, "documents"))
    return packing.pack(pieces.drop("ids"), CONTEXT_TOKENS)


def build_training_pieces(docs: DataFrame) -> DataFrame:
    """Tokenize ``docs`` into pieces and add a checksum of each piece's token ids."""
    tokenizer_path = tokenizer_file("word_bpe_49k.json")
    pieces = tokenize_pieces(docs, tokenizer_path, CONTEXT_TOKENS, END_OF_DOCUMENT)
    return pieces.withColumn("ids_crc32", F.crc32("ids"))


def find_nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top 20 neighbours by inner product for each vector whose id is divisible by 20."""
    vectors = table(spark, data_dir, "embeddings")
    return NeighbourIndex.build(vectors).search(
        vectors.filter(F.col("vec_id") % QUERY_EVERY == 0)
    )


def _sha256(content: Column) -> Column:
    return F.sha2(content, 256)
