"""All credentials in this module are synthetic test data."""

import hashlib
import re

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from scorewright import InputError
from scorewright.llm import automaton, queries
from scorewright.llm.secret_scan import BASE_RULES, RULES, SecretScanner
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_rows_by_key,
    documents,
    generate_random_text,
    stored,
)

SCANNER = SecretScanner()
BASE_SCANNER = SecretScanner(BASE_RULES)
TEXT_FRAGMENTS = [
    *"\"':= \né😀ſ.x",
    *"token PassWd api_key apiKey ecret AKIA Q7Q7Q7Q7 0a1b2c3d".split(),
]
SECRET_ASSIGNMENT_PATTERN = r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
REGEX_STRATEGY = st.recursive(
    st.sampled_from(["a", "b", "[ab]", "[^a]", "."]),
    lambda inner: (
        st.builds("{}{}".format, inner, inner)
        | st.builds("({}|{})".format, inner, inner)
        | st.builds(
            "(?:{}){}".format,
            inner,
            st.sampled_from([*"?*+", "{2}", "{2,}", "{0,2}", "{1,3}"]),
        )
    ),
    max_leaves=4,
).filter(lambda pattern: not re.fullmatch(pattern, ""))


def compute_expected_base_spans(text):
    rules = [
        ("assign", SECRET_ASSIGNMENT_PATTERN, 2, 6),
        ("access", "AKIA[A-Z0-9]+", 0, 20),
        ("hex", "[0-9a-f]+", 0, 24),
    ]
    spans = [
        (kind, *match.span())
        for kind, pattern, group, min_length in rules
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]
    return sorted(spans, key=lambda span: span[1])


@settings(max_examples=300, deadline=None)
@given(REGEX_STRATEGY, st.text("abc", max_size=9))
def test_automata_match_python_regex_engine(pattern, text):
    reverse_matcher = automaton.build_reverse_matcher([pattern])
    matcher = automaton.build_matcher([pattern])
    data = text.encode()
    start_flags = reverse_matcher.accepts[reverse_matcher.states(data[::-1])[::-1]]
    for start in range(len(text)):
        ends = [
            end
            for end in range(start, len(text) + 1)
            if re.fullmatch(pattern, text[start:end])
        ]
        assert bool(start_flags[start]) == bool(ends)
        assert matcher.longest_match(data, start)[0] == max(ends, default=start)


def test_automata_are_minimal():
    # The minimal DFA for this language has four states, plus a dead state for all other bytes.
    assert len(automaton.build_matcher(["(a|b)*abb"]).transitions) == 5
    assert len(automaton.build_matcher(["(a*b*)*a(bb|bb)"]).transitions) == 5


@pytest.mark.parametrize(
    "pattern", ["a*", "^a", r"\ba", "a(?=b)", "a+?", r"(a)\1", "(a", "é", "a{,2}"]
)
def test_rejects_unsupported_patterns(pattern):
    with pytest.raises(InputError):
        automaton.build_matcher([pattern])


@settings(max_examples=500, deadline=None)
@given(
    st.lists(
        st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=30).map("".join),
        min_size=1,
        max_size=3,
    )
)
def test_base_spans_match_per_rule_regex_search(texts):
    assert BASE_SCANNER.find(pa.array(texts)) == list(
        map(compute_expected_base_spans, texts)
    )


def test_each_extended_rule_detects_its_secret_format():
    samples = {
        "private_key": "-----BEGIN RSA PRIVATE KEY-----\nRkFLRQ==\n-----END RSA PRIVATE KEY-----",
        "jwt": "eyJmade.eyJup.for-test",
        "url_password": "://someone:made-up@",
        "bearer": "Authorization: Bearer " + "x" * 16,
        "github": "ghp_" + "x" * 36,
        "google": "AIza" + "x" * 35,
        "slack": "xoxb-" + "x" * 10,
        "stripe": "sk_live_" + "x" * 24,
    }
    assert list(samples) == [rule.kind for rule in RULES[len(BASE_RULES) :]]
    actual = SCANNER.find(
        pa.array([f"é {sample} ghp_short" for sample in samples.values()])
    )
    assert actual == [[(kind, 2, 2 + len(sample))] for kind, sample in samples.items()]


def test_scans_and_redacts_edge_case_and_long_texts(spark):
    boundary_texts = [
        "token=token = abcdefg",
        "token=",
        "abcdef",
        "f" * 23,
        "f" * 24,
        "f" * 24,
        "AKIA" * 5,
    ]
    long_texts = [
        "token" + " " * 5000 + "=" + " " * 5000 + "abcdef",
        generate_random_text(800_000, 1) + " " + "0" * 9000,
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *boundary_texts,
        *long_texts,
        f"é token = '{'ab' * 20}' é",
    ]
    docs = documents(spark, texts)
    columns = SCANNER.spans("text").alias("found"), SCANNER.redact("text").alias(
        "clean"
    )
    rows = docs.select("doc_id", *columns).orderBy("doc_id").collect()
    assert [list(map(tuple, row.found)) for row in rows] == list(
        map(compute_expected_base_spans, texts)
    )
    assert [row.clean for row in rows[: len(EDGE_CASE_TEXTS)]] == EDGE_CASE_TEXTS
    assert rows[-1].clean == "é [SECRET]' é"
    assert docs.limit(0).select(*columns).collect() == []


def test_query_matches_per_rule_regex_search(spark, data_dir):
    rows_by_id = collect_rows_by_key(queries.find_secrets(spark, data_dir))
    assert any(row.spans for row in rows_by_id.values())
    for doc in stored(data_dir, "documents"):
        spans = compute_expected_base_spans(doc["text"])
        serialized_spans = ",".join("{}:{}:{}".format(*span) for span in spans)
        counts = [sum(span[0] == rule.kind for span in spans) for rule in BASE_RULES]
        assert rows_by_id[doc["doc_id"]][1:5] == (
            *counts,
            hashlib.sha256(serialized_spans.encode()).hexdigest(),
        )
