import hashlib
import json
import random
import sys
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from scorewright import InputError
from scorewright.llm import queries
from scorewright.llm.bpe import BytePairCodec, Vocabulary
from scorewright.llm.tasks import WordCache
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_rows_by_key,
    documents,
    generate_random_text,
    stored,
    table,
)

TEXT_FRAGMENTS = [
    "a",
    "aa",
    "e",
    "the",
    " ",
    "  ",
    "\n",
    "'s",
    "'",
    "0",
    "=",
    "-",
    "é",
    "😀",
    "<|endoftext|>",
]


@pytest.fixture(scope="module")
def path():
    return queries.tokenizer_file("byte_bpe_50k.json")


@pytest.fixture(scope="module")
def library(path):
    return Tokenizer.from_file(path)


@pytest.fixture(scope="module")
def assert_same_ids(path, library):
    vocabulary = Vocabulary.read(path)

    def assert_ids_match(texts):
        expected = [
            library.encode(text, add_special_tokens=False).ids for text in texts
        ]
        assert vocabulary.encode(pa.array(texts)).to_pylist() == expected

    return assert_ids_match


@settings(max_examples=300, deadline=None)
@given(st.text() | st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=40).map("".join))
def test_token_ids_match_reference_tokenizer(assert_same_ids, text):
    assert_same_ids([text])


def test_tokenization_matches_reference_across_unicode_range(assert_same_ids):
    code_points = [
        code for code in range(0, sys.maxunicode, 97) if not 0xD800 <= code < 0xE000
    ]
    assert_same_ids(
        [f"a{chr(code)}'s 1{chr(code)}2" for code in [*range(256), 0x558, *code_points]]
    )


def test_token_unreachable_by_merges_is_not_emitted(path, tmp_path):
    spec = json.loads(Path(path).read_text())
    base_vocab = {
        token: token_id
        for token, token_id in spec["model"]["vocab"].items()
        if len(token) == 1
    }
    spec["model"]["vocab"] = base_vocab | {"bc": 256, "ab": 257, "abc": 258}
    spec["model"]["merges"], spec["added_tokens"] = [
        ["b", "c"],
        ["a", "b"],
        ["ab", "c"],
    ], []
    (tmp_path / "small.json").write_text(json.dumps(spec))
    assert Vocabulary.read(tmp_path / "small.json").encode_word("abc") == [
        base_vocab["a"],
        256,
    ]


def test_edge_case_and_long_texts_round_trip(spark, path, library):
    texts = [
        *EDGE_CASE_TEXTS,
        "one",
        "a" * 100_001,
        " " * 5000,
        generate_random_text(20_000, 1),
        "x<|endoftext|> y",
    ]
    codec = BytePairCodec(spark, path)
    docs_df = documents(spark, texts)
    encoded_df = docs_df.select("doc_id", codec.encode("text").alias("ids"))
    actual = collect_rows_by_key(encoded_df.withColumn("decoded", codec.decode("ids")))
    for doc_id, text in enumerate(texts):
        assert (
            actual[doc_id].ids
            == library.encode(text or "", add_special_tokens=False).ids
        )
        assert actual[doc_id].decoded == (text or "")
    assert docs_df.limit(0).select(codec.round_trip("text")).collect() == []


def test_decoding_arbitrary_ids_matches_reference_tokenizer(spark, path, library):
    rng = random.Random(1)
    id_lists = [rng.choices([*range(300), 50256, 99_999], k=8) for _ in range(200)]
    ids_df = table(
        spark,
        enumerate([*id_lists, None, [None, -1, 64]]),
        "doc_id long, ids array<int>",
    )
    actual = collect_rows_by_key(
        ids_df.select("doc_id", BytePairCodec(spark, path).decode("ids").alias("text"))
    )
    expected = [library.decode(ids, skip_special_tokens=False) for ids in id_lists]
    assert [actual[doc_id].text for doc_id in sorted(actual)] == [*expected, "", "a"]


def test_rejects_non_byte_level_tokenizer():
    with pytest.raises(InputError, match="not byte-level"):
        Vocabulary.read(queries.tokenizer_file("word_bpe_49k.json"))


def test_word_cache_eviction_does_not_change_results():
    cache = WordCache(lambda words: list(map(len, words)), pa.int64(), capacity=4)
    for start in range(6):
        lengths = [0, start, start + 1, start + 5, start]
        assert (
            cache.lookup(pa.array(["x" * length for length in lengths])).to_pylist()
            == lengths
        )


def test_round_trip_query_digests_match_reference_tokenizer(spark, data_dir, library):
    def compute_expected(text):
        ids = library.encode(text, add_special_tokens=False).ids
        contents = ",".join(map(str, ids)), text
        return len(ids), *(
            hashlib.sha256(content.encode()).hexdigest() for content in contents
        )

    actual = collect_rows_by_key(queries.token_round_trip(spark, data_dir))
    assert {doc_id: row[1:] for doc_id, row in actual.items()} == {
        doc["doc_id"]: compute_expected(doc["text"])
        for doc in stored(data_dir, "documents")
    }
