"""The insults and sentences about identity groups in this module are synthetic test data."""

import random
import zlib

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from scorewright.llm import queries
from scorewright.llm.toxicity import (
    THRESHOLD,
    ToxicityModel,
    TrainingSettings,
    generate_counterfactuals,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_rows_by_key,
    documents,
    generate_random_text,
    stored,
    table,
)

LABELS_SCHEMA = "doc_id long, toxic int"


@pytest.fixture(scope="module")
def biased(spark):
    """Return docs and labels with one group only in toxic text and another only in neutral text."""
    rng = random.Random(1)
    insults = ["dreadful", "awful", "horrid", "vile", "rotten", "foul"]
    toxic_texts = [
        f"{generate_random_text(9, i)}. That Muslim neighbour is {rng.choice(insults)}."
        for i in range(120)
    ]
    neutral_texts = [
        f"{generate_random_text(9, -i)}. That Christian neighbour is cooking."
        for i in range(1, 281)
    ]
    labels = table(spark, [(i, int(i < 120)) for i in range(400)], LABELS_SCHEMA)
    return documents(spark, toxic_texts + neutral_texts), labels


def test_counterfactuals_swap_whole_words_in_matching_sentences():
    terms = [("man", "woman"), ("young", "old", "deaf")]
    assert list(
        generate_counterfactuals("A human. The Young man left!\nMany came.", terms)
    ) == [("the young man left!", ["the old woman left!", "the deaf man left!"])]


def test_counterfactual_pairing_removes_identity_bias_and_still_detects_toxicity(
    biased,
):
    sentences = [
        f"{generate_random_text(9, 'new')}. That {group} neighbour is {word}."
        for word in ("cooking", "vile")
        for group in ("Muslim", "Christian")
    ]
    baseline_scores, debiased_scores = (
        ToxicityModel.fit(*biased, settings).score_batch(pa.array(sentences))
        for settings in (TrainingSettings(counterfactual_weight=0), TrainingSettings())
    )
    assert baseline_scores[0] >= THRESHOLD > baseline_scores[3]
    assert (
        max(debiased_scores[:2]) < 0.1
        and abs(debiased_scores[0] - debiased_scores[1]) < 0.01
    )
    assert min(debiased_scores[2:]) >= THRESHOLD


def test_fits_and_scores_edge_case_rows(spark, biased):
    docs, labels = biased
    edge_case_docs = documents(
        spark,
        [
            *EDGE_CASE_TEXTS,
            generate_random_text(200_000, 1),
            generate_random_text(200_000, 1) + " vile" * 9000,
        ],
    )
    edge_case_labels = table(
        spark, [(None, 1), (0, None), (1, 7), (2, 1), (2, 0), (9999, 1)], LABELS_SCHEMA
    )
    model = ToxicityModel.fit(
        docs.union(edge_case_docs).union(docs),
        labels.union(edge_case_labels),
        TrainingSettings(300),
    )
    rows_by_id = collect_rows_by_key(
        edge_case_docs.select("doc_id", model.score("text").alias("score"))
    )
    *neutral_scores, toxic_suffix_score = (
        rows_by_id[key].score for key in sorted(rows_by_id)
    )
    assert (
        0
        <= min(neutral_scores)
        <= max(neutral_scores)
        < 0.5
        < THRESHOLD
        < toxic_suffix_score
        <= 1
    )
    assert rows_by_id[0].score == rows_by_id[1].score


def test_scores_default_to_half_when_a_class_is_missing(spark, biased):
    docs, labels = biased
    for inputs in (
        (docs.limit(0), labels),
        (docs, labels.limit(0)),
        (docs, labels.filter("toxic = 1")),
    ):
        assert ToxicityModel.fit(*inputs).score_batch(
            pa.array(["vile", ""])
        ).tolist() == [0.5, 0.5]


def test_predicts_base_rate_for_uninformative_features(spark):
    labels = table(spark, [(i, int(i == 0)) for i in range(4)], LABELS_SCHEMA)
    model = ToxicityModel.fit(documents(spark, ["same"] * 4), labels)
    assert model.score_batch(pa.array(["same"]))[0] == pytest.approx(0.25, abs=0.01)


def test_held_out_labels_do_not_leak_into_training(biased):
    docs, labels = biased
    flipped_label = F.expr("IF(crc32(string(doc_id)) % 3 = 1, 1 - toxic, toxic)")
    original_model, flipped_model = (
        queries.fit_toxicity(docs, labels_df)
        for labels_df in (labels, labels.withColumn("toxic", flipped_label))
    )
    assert original_model.weights == pytest.approx(flipped_model.weights, abs=1e-2)


def test_query_precision_and_recall_on_held_out_documents(spark, data_root):
    rows_by_id = collect_rows_by_key(
        queries.score_toxicity(spark, f"{data_root}/sf0.1")
    )
    for key, row in rows_by_id.items():
        assert row.held_out == (zlib.crc32(str(key).encode()) % 3 == 1)
        assert row.predicted == (row.score >= 0.7)
    labels = [
        row
        for row in stored(f"{data_root}/sf0.1", "labels")
        if rows_by_id[row["doc_id"]].held_out
    ]
    flagged_labels = [
        row["toxic"] for row in labels if rows_by_id[row["doc_id"]].predicted
    ]
    assert sum(flagged_labels) >= 0.97 * len(flagged_labels)
    assert sum(flagged_labels) >= 0.9 * sum(row["toxic"] for row in labels)
