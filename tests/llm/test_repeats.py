import hashlib
import os
import random
import re
from collections import Counter

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from scorewright.llm import bwt, queries
from scorewright.llm.repeats import RepeatSearchSettings, remove_repeats
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_rows_by_key,
    documents,
    generate_random_text,
    stored,
    table,
)

BYTE_STRING_STRATEGY = st.lists(st.sampled_from([0, 1, 255]), max_size=12).map(bytes)


def compute_expected_deduplication(texts, window):
    """Return each text's removed spans and retained bytes, using brute-force window counts."""
    contents = [(text or "").encode() for text in texts]
    window_counts = Counter(
        c[start : start + window]
        for c in contents
        for start in range(len(c) - window + 1)
    )
    results = []
    for content in contents:
        removal_mask = bytearray(len(content))
        for start in range(len(content) - window + 1):
            if window_counts[content[start : start + window]] > 1:
                removal_mask[start : start + window] = b"\1" * window
        retained_bytes = bytes(
            byte for byte, is_removed in zip(content, removal_mask) if not is_removed
        )
        results.append(
            ([run.span() for run in re.finditer(b"\1+", removal_mask)], retained_bytes)
        )
    return results


def assert_matches_reference(spark, texts, search_settings):
    rows = (
        remove_repeats(documents(spark, texts), search_settings)
        .orderBy("doc.doc_id")
        .collect()
    )
    actual = [(list(map(tuple, row.spans)), row.kept) for row in rows]
    assert actual == compute_expected_deduplication(texts, search_settings.min_bytes)


@settings(max_examples=300, deadline=None)
@given(
    st.lists(
        st.lists(BYTE_STRING_STRATEGY, min_size=1, max_size=4), min_size=1, max_size=4
    ),
    st.integers(1, 14),
)
def test_merged_bwt_matches_naive_suffix_order_and_lcp(shards, depth):
    strings = [string for shard in shards for string in shard]
    merged = bwt.merge(list(map(bwt.transform, shards)), depth)
    suffixes = list(zip(merged.string.tolist(), merged.length.tolist()))
    assert sorted(suffixes) == [
        (i, n) for i, s in enumerate(strings) for n in range(len(s) + 1)
    ]
    prefixes = [
        strings[i][len(strings[i]) - length :][:depth] for i, length in suffixes
    ]
    assert prefixes == sorted(prefixes)
    lcp_lengths = [
        len(os.path.commonprefix(pair)) for pair in zip(prefixes, prefixes[1:])
    ]
    assert merged.common.tolist() == [0, *lcp_lengths]


def test_minimum_repeat_length_is_byte_exact(spark):
    long_repeat, short_repeat, split_repeat = (
        generate_random_text(60, seed).replace("é", "e") for seed in range(3)
    )
    texts = [
        *EDGE_CASE_TEXTS,
        *(
            f"{delimiter}{long_repeat[:200]}{delimiter}{generate_random_text(40, delimiter)}"
            for delimiter in "12"
        ),
        *(
            f"{delimiter}{short_repeat[:199]}{delimiter}{generate_random_text(40, delimiter)}"
            for delimiter in "34"
        ),
        split_repeat[:150],
        split_repeat[150:],
        split_repeat,
        "z" * 200,
        "y" * 201,
        "ab" * 101,
        generate_random_text(50, 5) * 2,
        *[generate_random_text(50, 6)] * 3,
    ]
    assert_matches_reference(spark, texts, RepeatSearchSettings())


def test_removes_repeats_from_very_long_texts(spark):
    passage = generate_random_text(30_000, 1)
    assert_matches_reference(
        spark,
        [
            generate_random_text(9000, 2) + passage,
            passage + generate_random_text(9000, 3),
            "-" * 300_000,
        ],
        RepeatSearchSettings(),
    )


@pytest.mark.parametrize("window", [1, 12, 40])
def test_splitting_skewed_anchors_finds_all_repeats(spark, setting, window):
    setting("spark.scorewright.sliceRows", 100)
    rng = random.Random(window)
    line = generate_random_text(5, 0)
    texts = [
        "".join(rng.choices(["a", "b", "é", line], [9, 9, 1, 1], k=40))
        for _ in range(150)
    ]
    assert_matches_reference(
        spark,
        texts + texts[:5],
        RepeatSearchSettings(window, 8, anchor_fragments=4, shards=3),
    )


def test_rows_with_null_or_duplicate_ids_keep_their_own_spans_and_columns(spark):
    shared_text = generate_random_text(40, 1)
    unique_text = generate_random_text(40, 2)
    rows = [
        (None, f"ä{shared_text}é"),
        (None, unique_text),
        (7, f"Ĥ{shared_text}è!"),
        (7, generate_random_text(40, 3)),
    ]
    docs_df = table(
        spark, rows + [(8, generate_random_text(40, 4))] * 2, "doc_id long, text string"
    )
    deduplicated_df = remove_repeats(docs_df, as_text=True)
    assert deduplicated_df.select("doc.*").columns == docs_df.columns
    assert Counter(
        (row.doc.doc_id, row.kept) for row in deduplicated_df.collect()
    ) == Counter([(None, ""), (None, unique_text), (7, "!"), rows[3], (8, ""), (8, "")])


def test_empty_input_returns_no_rows(spark):
    assert remove_repeats(documents(spark, [])).count() == 0


def test_repeated_passages_query_matches_reference(spark, data_root):
    docs = stored(f"{data_root}/sf0.001", "documents")
    actual = collect_rows_by_key(
        queries.report_repeated_passages(spark, f"{data_root}/sf0.001")
    )
    assert len(actual) == len(docs)
    for doc, (spans, retained_bytes) in zip(
        docs, compute_expected_deduplication([doc["text"] for doc in docs], 200)
    ):
        size = len(doc["text"].encode())
        digest = hashlib.sha256(retained_bytes).hexdigest()
        assert actual[doc["doc_id"]][1:] == (
            size,
            size - len(retained_bytes),
            len(spans),
            digest,
        )
