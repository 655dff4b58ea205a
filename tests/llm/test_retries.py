"""Verify that results are unchanged when tasks are retried, e.g. after executor loss.

All texts, chat turns and failures in these tests are synthetic.
"""

from collections import Counter

import pytest
from pyspark import TaskContext

from scorewright.llm import chat, packing, queries, repeats, simhash, tasks, warc
from scorewright.llm.capture_index import build_capture_index
from scorewright.llm.pieces import tokenize_pieces
from tests.llm.corpus import documents, generate_random_text

TEXTS = [generate_random_text(40 + seed % 20, seed % 20) for seed in range(30)]


def inject_first_attempt_failures(monkeypatch):
    """Patch ``map_batches`` so each task's first attempt fails after processing all its batches."""
    original_map_batches = tasks.map_batches

    def failing_map_batches(df, func, schema):
        def process_then_fail(batches):
            yield from func(batches)
            if TaskContext.get().attemptNumber() == 0:
                raise RuntimeError("first attempt lost")

        return original_map_batches(df, process_then_fail, schema)

    monkeypatch.setattr(tasks, "map_batches", failing_map_batches)


def run_near_duplicate_detection(docs_df):
    return simhash.find_near_duplicates(docs_df, max_distance=6)


def run_substring_deduplication(docs_df):
    return repeats.remove_repeats(docs_df).select("doc.doc_id", "kept")


def run_sequence_packing(docs_df):
    chunks_df = tokenize_pieces(
        docs_df, queries.tokenizer_file("word_bpe_49k.json"), 64, 0
    )
    return packing.pack(chunks_df, 64).select("sequence_id", "offset", "length")


def run_chat_formatting(docs_df):
    role_expr = "IF(doc_id % 2 = 0, 'user', 'assistant') role"
    turns_df = docs_df.selectExpr(
        "doc_id div 10 conv_id", "doc_id turn", role_expr, "text"
    )
    return chat.format_conversations(turns_df, part_turns=4)


@pytest.mark.parametrize(
    "job",
    [
        run_near_duplicate_detection,
        run_substring_deduplication,
        run_sequence_packing,
        run_chat_formatting,
    ],
)
def test_task_retries_produce_identical_rows(spark, monkeypatch, job):
    docs_df = documents(spark, TEXTS)
    expected = Counter(map(repr, job(docs_df).collect()))
    inject_first_attempt_failures(monkeypatch)
    assert expected and Counter(map(repr, job(docs_df).collect())) == expected


def test_capture_index_ignores_archives_from_failed_attempts(
    spark, monkeypatch, tmp_path
):
    inject_first_attempt_failures(monkeypatch)
    pages_df = documents(spark, TEXTS).selectExpr(
        "doc_id page_id", "'about:blank' url", "text html"
    )
    manifest_df = warc.write_archives(pages_df, str(tmp_path))
    assert len(list(tmp_path.glob("*.warc.gz"))) == 2 * manifest_df.count()
    index_rows = (
        build_capture_index(manifest_df).select("position", "page_id").collect()
    )
    assert sorted(map(tuple, index_rows)) == [
        (page_id + 1, page_id) for page_id in range(len(TEXTS))
    ]
