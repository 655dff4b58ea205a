import math
import random
import re
from collections import Counter
from fractions import Fraction

import pytest
from pyspark.sql import functions as F

from scorewright.llm import quality, queries
from scorewright.llm.binomial import lower_tail
from scorewright.sources.tables import create_small_dataframe
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_rows_by_key,
    documents,
    generate_random_text,
    stored,
    table,
)

DOCS_SCHEMA = "doc_id long, text string, lang string"
LABELS_SCHEMA = "doc_id long, quality int"
HOLDOUT_SCHEMA = "stratum int, severity double, good boolean"


def compute_expected_counts(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text := text or "")
    lines = [line for line in text.split("\n") if line.strip(" \t\r\x0b\x0c")]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    repeated_positions = {
        start + offset
        for start, trigram in enumerate(trigrams)
        if trigram_counts[trigram] > 1
        for offset in range(3)
    }
    num_symbols = sum(character in "#*$%&|<>" for character in text)
    return (
        len(words),
        len("".join(words)),
        num_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def test_text_statistics_match_reference_counts(spark):
    sample_texts = [
        "a a a a",
        "a b c",
        "a b c x a b c",
        "x\n\n \n \nx\nx\r\nx",
        "#1 <b> 5% & $|*",
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *sample_texts,
        generate_random_text(40_000, 1) * 2,
        "spam " * 100_000,
    ]
    stats_df = documents(spark, texts).select(
        "doc_id", quality.text_statistics("text").alias("counts")
    )
    assert {
        doc_id: row.counts[:5] for doc_id, row in collect_rows_by_key(stats_df).items()
    } == dict(enumerate(map(compute_expected_counts, texts)))


def test_binomial_lower_tail_matches_exact_values(spark):
    cases = [
        (0, 1),
        (0, 59),
        (1, 21),
        (3, 100),
        (20, 500),
        (21, 500),
        (240, 5000),
        (249, 5000),
    ]
    cases_df = create_small_dataframe(
        spark, [*cases, (0, 0), (5, 100)], "k long, n long"
    )
    actual = [
        row[0]
        for row in cases_df.select(lower_tail(F.col("k"), F.col("n"), 0.05)).collect()
    ]
    expected = [
        float(
            Fraction(sum(math.comb(n, i) * 19 ** (n - i) for i in range(k + 1)), 20**n)
        )
        for k, n in cases
    ]
    assert actual == pytest.approx([*expected, 1, 1], rel=1e-9)


def test_certification_corrects_for_multiple_testing_across_strata(spark):
    def count_certified(num_strata):
        rows = [
            (stratum, 0.1, True) for stratum in range(num_strata) for _ in range(60)
        ]
        return (
            quality.certify_cutoffs(create_small_dataframe(spark, rows, HOLDOUT_SCHEMA))
            .filter("certified")
            .count()
        )

    # Zero rejections among 60 good documents gives p = 0.046: significant at 0.05, not at 0.025.
    assert (count_certified(1), count_certified(2)) == (len(quality.CUTOFFS), 0)


def test_chosen_cutoffs_bound_false_rejection_rate_in_every_stratum(spark):
    rng = random.Random(3)
    tolerance = quality.RiskTolerance(false_rejection=0.1)
    rows = [(s, rng.expovariate(1), True) for s in range(40) for _ in range(300)]
    rows += [(s, rng.uniform(1, 9), False) for s in range(40) for _ in range(900)]
    cutoffs_df = quality.certify_cutoffs(
        create_small_dataframe(spark, rows, HOLDOUT_SCHEMA), tolerance
    )
    true_rates = [
        math.exp(-row.cutoff) for row in quality.choose_cutoffs(cutoffs_df).collect()
    ]
    assert len(true_rates) == 40
    assert 0.03 < max(true_rates) <= 0.1


def test_quality_filter_is_applied_per_stratum(spark, any_scale):
    def generate_noisy_text(seed):
        return generate_random_text(60, seed).replace(" ", "$$ ")

    docs = [
        (
            i,
            generate_noisy_text(i) if i >= 200 else generate_random_text(60, i),
            ["en", None][i % 2],
        )
        for i in range(230)
    ]
    labels = [(i, int(i < 200)) for i in range(220)] + [
        (0, 1),
        (1, 0),
        (2, None),
        (None, 1),
        (3, 9),
    ]
    docs += [
        (300, generate_noisy_text(300), "unlabelled"),
        (301, None, "en"),
        (302, "", "en"),
        docs[0],
    ]
    evaluated_df = quality.evaluate_quality(
        table(spark, docs, DOCS_SCHEMA), table(spark, labels, LABELS_SCHEMA), "lang"
    )
    rows = evaluated_df.collect()
    assert len(rows) == len(docs)
    assert sorted(row.doc_id for row in rows if row.kept) == [0, *range(200), 300]
    assert {row.doc_id for row in rows if row.base_failed} == {301, 302}


def test_handles_empty_labels_and_documents(spark):
    docs_df = table(spark, [(1, generate_random_text(60, 1), "en")], DOCS_SCHEMA)
    labels_df = table(spark, [], LABELS_SCHEMA)
    assert quality.evaluate_quality(docs_df, labels_df, "lang").first().kept
    assert quality.evaluate_quality(docs_df.limit(0), labels_df, "lang").count() == 0


def test_quality_query_matches_reference_counts_and_keeps_good_documents(
    spark, data_dir
):
    actual = collect_rows_by_key(queries.evaluate_document_quality(spark, data_dir))
    expected = {
        doc["doc_id"]: compute_expected_counts(doc["text"])
        for doc in stored(data_dir, "documents")
    }
    assert {doc_id: row[1:6] for doc_id, row in actual.items()} == expected
    labelled_rows = [
        (row["quality"], actual[row["doc_id"]]) for row in stored(data_dir, "labels")
    ]
    confusion_matrix = Counter(
        (label, row.kept)
        for label, row in labelled_rows
        if row.cutoff and not row.base_failed
    )
    assert confusion_matrix[1, False] <= 0.05 * confusion_matrix[1, True]
    assert confusion_matrix[0, False] > 9 * confusion_matrix[0, True]
