import zlib
from collections import Counter
from itertools import accumulate, groupby
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from scorewright import InputError
from scorewright.llm import packing_plan, queries
from scorewright.llm.packing import assemble_sequences, pack
from scorewright.llm.pieces import _Encoder, tokenize_pieces
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_rows_by_key,
    documents,
    generate_random_text,
    stored,
    table,
)


def compute_expected_chunks(texts, tokenizer_file, capacity):
    tokenizer = Tokenizer.from_file(tokenizer_file)
    chunks = {}
    for doc_id, text in texts.items():
        ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0], "<u4"
        )
        for chunk_index, start in enumerate(range(0, len(ids), capacity)):
            chunk = ids[start : start + capacity]
            chunks[doc_id, chunk_index, start, len(chunk)] = chunk.tobytes()
    return chunks


def count_gapless_sequences(rows, capacity):
    sorted_rows = sorted(rows, key=lambda row: (row.sequence_id, row.offset))
    sequences = [
        list(chunks) for _, chunks in groupby(sorted_rows, lambda row: row.sequence_id)
    ]
    for chunks in sequences:
        *offsets, total = accumulate((row.length for row in chunks), initial=0)
        assert [row.offset for row in chunks] == offsets and total <= capacity
    return len(sequences)


def count_sequences(layouts):
    return sum(layout.sequences for layout in layouts)


@settings(deadline=None)
@given(
    st.dictionaries(st.integers(1, 60), st.integers(1, 40) | st.integers(1, 10**10)),
    st.integers(1, 30),
    st.sampled_from([0, 0.1, 0.3]),
)
def test_plan_assigns_every_chunk_exactly_once(histogram, num_groups, small_fraction):
    packed_counts = Counter()
    for layout in packing_plan.plan_packing(histogram, 60, num_groups, small_fraction):
        assert (
            0
            <= layout.room
            == 60 - sum(length * count for length, count in layout.contents)
            < 60
        )
        for length, count in layout.contents:
            packed_counts[length] += count * layout.sequences
    assert packed_counts == histogram


def test_groups_have_equal_cardinality_and_round_up():
    groups = packing_plan.group_lengths({9: 1, 8: 3, 7: 1, 6: 2, 5: 2}, 3)
    assert {size: list(runs) for size, runs in groups.items()} == {
        9: [(9, 1), (8, 2)],
        8: [(8, 1), (7, 1), (6, 1)],
        6: [(6, 1), (5, 2)],
    }


@given(st.lists(st.integers(1, 30), max_size=60))
def test_histogram_best_fit_matches_naive_best_fit_decreasing(lengths):
    free_space = []
    for length in sorted(lengths, reverse=True):
        if not any(space >= length for space in free_space):
            free_space.append(30)
        free_space[
            free_space.index(min(space for space in free_space if space >= length))
        ] -= length
    layouts = packing_plan.best_fit([], Counter(lengths), 30)
    assert [
        layout.room for layout in layouts for _ in range(layout.sequences)
    ] == sorted(free_space)


def test_plan_is_optimal_on_best_fit_worst_case():
    histogram = {510: 6000, 270: 6000, 260: 6000, 230: 12_000}
    assert count_sequences(packing_plan.best_fit([], histogram, 1000)) == 11_000
    assert count_sequences(packing_plan.plan_packing(histogram, 1000, 10, 0.2)) == 9000


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_chunk_token_ids_match_reference_tokenizer(spark, name):
    tokenizer_edge_cases = [
        "It's <|endoftext|>x <|ENDOFTEXT|> e ́ é J̌ 12.5",
        "one",
        "a \0 b",
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *tokenizer_edge_cases,
        *(" ".join("a" * num_words) for num_words in (14, 15, 16, 31)),
        generate_random_text(9000, 1),
    ]
    path = queries.tokenizer_file(name)
    rows = tokenize_pieces(documents(spark, texts), path, 16, 0).collect()
    assert sorted((row[:4], row.ids) for row in rows) == sorted(
        compute_expected_chunks(dict(enumerate(texts)), path, 16).items()
    )


@pytest.fixture(scope="module")
def encoders():
    path = queries.tokenizer_file("word_bpe_49k.json")
    return _Encoder(Path(path).read_text(encoding="utf-8")), Tokenizer.from_file(path)


@settings(max_examples=500, deadline=None)
@given(
    st.text()
    | st.text(st.characters(max_codepoint=0x17F))
    | st.text("'stReVdl É×ß1.<|>")
)
def test_per_word_encoding_matches_reference_tokenizer(encoders, text):
    encoder, reference_tokenizer = encoders
    expected = reference_tokenizer.encode(text, add_special_tokens=False).ids
    assert encoder.encode(pa.array([text])).to_pylist() == [expected]


def test_sequences_contain_each_chunk_at_its_offset(spark, any_scale):
    docs_df = documents(
        spark, [None] * 90 + [generate_random_text(i % 25, i) for i in range(200)]
    )
    chunks_df = tokenize_pieces(
        docs_df.union(docs_df), queries.tokenizer_file("word_bpe_49k.json"), 64, 0
    )
    packed_df = pack(chunks_df, 64, groups=12)
    rows = packed_df.collect()
    sequences = collect_rows_by_key(assemble_sequences(packed_df), "sequence_id")
    assert Counter(row[:5] for row in rows) == Counter(map(tuple, chunks_df.collect()))
    assert sorted(sequences) == list(range(count_gapless_sequences(rows, 64)))
    assert all(
        sequences[row.sequence_id].ids.startswith(row.ids, 4 * row.offset)
        for row in rows
    )


def test_pack_does_not_shuffle_token_ids(spark):
    chunks_df = spark.range(0, 3000, 1, 3).selectExpr(
        "IF(id % 3 = 0, 64, id % 61 + 1) length", "encode(string(id), 'utf-8') ids"
    )
    packed_df = pack(chunks_df, 64)
    count_gapless_sequences(packed_df.collect(), 64)
    partition_pairs = packed_df.selectExpr(
        "int(string(ids)) div 1000", "spark_partition_id()"
    ).collect()
    assert len(partition_pairs) == 3000 and len(set(partition_pairs)) == 3


def test_pack_preserves_extra_columns_and_rejects_invalid_lengths(spark):
    def create_chunks(*lengths):
        return table(
            spark,
            [(n, "old", 1) for n in lengths],
            "length int, offset string, rank int",
        )

    packed_df = pack(create_chunks(3, 5), 8)
    assert packed_df.columns == [
        *create_chunks().drop("offset").columns,
        "sequence_id",
        "offset",
    ]
    assert count_gapless_sequences(packed_df.collect(), 8) == 1
    assert pack(create_chunks(), 8).count() == 0
    with pytest.raises(InputError, match="3 pieces"):
        pack(create_chunks(None, 0, 9, 8), 8)


def test_packing_query_is_within_one_percent_of_lower_bound(spark, data_dir):
    texts = {doc["doc_id"]: doc["text"] for doc in stored(data_dir, "documents")}
    expected = compute_expected_chunks(
        texts, queries.tokenizer_file("word_bpe_49k.json"), 2048
    )
    rows = queries.pack_documents(spark, data_dir).collect()
    assert sorted(row[:5] for row in rows) == sorted(
        (*k, zlib.crc32(v)) for k, v in expected.items()
    )
    assert (
        count_gapless_sequences(rows, 2048)
        <= 1.01 * sum(row.length for row in rows) / 2048
    )
