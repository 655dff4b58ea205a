"""Tests for the corpus pipeline. The toxic phrases and the credential are synthetic."""

import corpus_pipeline
from scorewright.llm import queries
from tests.llm.corpus import generate_random_text, table

DOCS_SCHEMA = "doc_id long, text string, n_chars long"


def write_tables(spark, folder, texts, labels):
    rows = [
        (doc_id, text, None if text is None else len(text)) for doc_id, text in texts
    ]
    table(spark, rows, DOCS_SCHEMA).write.parquet(f"{folder}/documents.parquet")
    table(spark, labels, "doc_id long, toxic int").write.parquet(
        f"{folder}/labels.parquet"
    )


def test_each_stage_applies_its_transform_and_preserves_clean_documents(spark, folder):
    clean = {doc_id: generate_random_text(60, doc_id) for doc_id in range(100)}
    toxic = {
        doc_id: f"{generate_random_text(60, doc_id)} you vile rotten fool"
        for doc_id in range(100, 140)
    }
    long_text = generate_random_text(3000, "long")
    passage = generate_random_text(60, "passage")
    edge_cases = {
        200: long_text,
        201: long_text,
        202: f"{long_text} more",
        203: f"{generate_random_text(200, 203)}1{passage}1",
        204: f"2{passage}2{generate_random_text(200, 204)}",
        205: "so password = 'made-up-value' it is",
        206: None,
        207: "",
    }
    texts = [*(clean | toxic | edge_cases).items(), (0, clean[0])]
    write_tables(
        spark,
        folder,
        texts,
        [(doc_id, int(doc_id in toxic)) for doc_id in range(10, 130)],
    )

    docs_df = queries.table(spark, folder, "documents")
    snapshots = []
    input_dtypes = docs_df.dtypes
    for name, stage in corpus_pipeline.STAGES:
        assert docs_df.dtypes == input_dtypes
        assert docs_df.filter("NOT n_chars <=> length(text)").isEmpty()
        snapshots.append(dict(docs_df.select("doc_id", "text").collect()))
        stage(spark, docs_df, folder).write.parquet(f"{folder}/{name}")
        docs_df = spark.read.parquet(f"{folder}/{name}")

    _, non_toxic, deduplicated, without_repeats, redacted = snapshots
    assert non_toxic == clean | edge_cases
    assert deduplicated == {
        doc_id: text
        for doc_id, text in non_toxic.items()
        if doc_id not in (201, 202, 207)
    }
    assert without_repeats == deduplicated | {
        doc_id: edge_cases[doc_id].replace(passage, "") for doc_id in (203, 204)
    }
    assert redacted == without_repeats | {205: "so [SECRET]' it is"}
    chunks = docs_df.drop("sequence_id", "offset").collect()
    assert sorted(row.doc_id for row in chunks if row.piece == 0) == sorted(redacted)
    assert sorted(
        row[:6] for row in corpus_pipeline.run(spark, folder).collect()
    ) == sorted(chunks)


def test_toxicity_filter_generalizes_to_unlabelled_documents(spark, folder):
    def generate_text(doc_id):
        return generate_random_text(60, doc_id) + " you vile rotten fool" * (
            doc_id % 4 == 0
        )

    labelled_ids = range(160)
    unlabelled_ids = range(1000, 1020)
    labels = [(doc_id, int(doc_id % 4 == 0)) for doc_id in labelled_ids]
    write_tables(
        spark,
        folder,
        [(doc_id, generate_text(doc_id)) for doc_id in labelled_ids],
        labels,
    )
    unlabelled_df = table(
        spark,
        [(doc_id, generate_text(doc_id), 0) for doc_id in unlabelled_ids],
        DOCS_SCHEMA,
    )
    non_toxic_rows = corpus_pipeline.drop_toxic(spark, unlabelled_df, folder).collect()
    assert sorted(row.doc_id for row in non_toxic_rows) == [
        doc_id for doc_id in unlabelled_ids if doc_id % 4
    ]


def test_empty_corpus_produces_no_sequences(spark, folder):
    write_tables(spark, folder, [], [])
    assert corpus_pipeline.run(spark, folder).count() == 0
