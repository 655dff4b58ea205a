"""Helpers for building small test corpora. All texts are synthetic."""

import random

import pyarrow.parquet as pq

from scorewright.sources.tables import create_small_dataframe

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n",
    "one",
    "Two WORDS",
    "naïve café crème 😀 東京 ΟΔΟΣ İ",
    "a\x0bb\x0cc\rd\x1ce\x85f\x00g h",
]

# Column names that could collide with those the operators use internally.
CONFLICTING_COLUMN_NAMES = (
    "doc",
    "count",
    "content",
    "spans",
    "kept",
    "score",
    "label",
    "length",
    "a.b",
    "__salt",
)


def generate_random_text(num_words, seed):
    """Generate reproducible random words; different seeds give non-overlapping texts."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices("abcdefghijklmnoprstué", k=6)) for _ in range(num_words)
    )


def table(spark, rows, schema):
    """Create a multi-partition DataFrame with extra columns to expose name collisions."""
    df = create_small_dataframe(spark, rows, schema)
    extra_cols = [
        f"'extra' AS `{name}`"
        for name in CONFLICTING_COLUMN_NAMES
        if name not in df.columns
    ]
    return df.selectExpr("*", *extra_cols).repartition(3)


def documents(spark, texts):
    """Create a documents DataFrame with sequential IDs starting at 0."""
    return table(spark, enumerate(texts), "doc_id long, text string")


def stored(data_dir, table_name):
    """Read a Parquet table from ``data_dir`` as a list of dictionaries."""
    return pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()


def collect_rows_by_key(df, key="doc_id"):
    """Collect rows into a dictionary by ``key``, asserting that the key is unique."""
    rows = df.collect()
    rows_by_key = {row[key]: row for row in rows}
    assert len(rows_by_key) == len(rows)
    return rows_by_key
