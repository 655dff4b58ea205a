import gzip
import hashlib
import random
from collections import Counter
from datetime import UTC, datetime
from pathlib import Path
from types import SimpleNamespace

import pytest
from hypothesis import given
from hypothesis import strategies as st

from scorewright import InputError
from scorewright.llm import capture_index, queries, warc
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_rows_by_key,
    generate_random_text,
    stored,
    table,
)

PAGES_SCHEMA = "page_id long, url string, html string"


def to_local_path(archive_uri):
    return Path(archive_uri.removeprefix("file:"))


@given(st.lists(st.lists(st.integers(0, 20)).map(sorted), max_size=13))
def test_loser_tree_merges_any_number_of_sorted_runs(runs):
    assert list(capture_index.merge_sorted(runs)) == sorted(
        item for run in runs for item in run
    )


def test_merge_sorted_is_stable():
    merged = capture_index.merge_sorted([[1.0], [1], [True]])
    assert [type(item) for item in merged] == [float, int, bool]


@pytest.mark.parametrize(
    ("url", "key"),
    [
        ("https://www.Example.org/A?y=1&x=2#top", "org,example)/a?x=2&y=1"),
        ("http://me@blog.example.org:80", "org,example,blog)/"),
        ("http://example.org:8080?a", "org,example:8080)/?a"),
        ("Mailto:someone", "mailto:someone"),
        (None, ""),
    ],
)
def test_url_keys(url, key):
    assert capture_index.url_key(url) == key


def test_payloads_round_trip_and_large_duplicates_become_revisit_records(
    spark, folder, any_scale
):
    # Synthetic pages, including one with a forged record boundary and one with a header injection.
    forged_html = "x\r\n\r\nWARC/1.1\r\nContent-Length: 0\r\n\r\n"
    htmls = [
        "é" * 50,
        "é" * 50,
        "s" * 99,
        "s" * 99,
        "é" * 50,
        forged_html,
        generate_random_text(300_000, 1),
        *EDGE_CASE_TEXTS,
    ]
    rows = [(i, f"http://example.org/{i}", html) for i, html in enumerate(htmls)]
    rows += [
        rows[0],
        (50, None, "a"),
        (51, "http://é.org/\r\nPage-ID: 7", "b"),
        (None, "", "é" * 50),
    ]
    manifest = warc.write_archives(
        table(spark, rows, PAGES_SCHEMA), f"{folder}/my crawl", archive_bytes=900
    )
    records = warc.read_archives(manifest).collect()

    assert manifest.count() > 3
    assert Counter(record.page_id for record in records) == Counter(
        row[0] for row in rows
    )
    payloads = {page_id: (html or "").encode() for page_id, _, html in rows}
    for record in records:
        payload = payloads[record.page_id]
        is_revisit = record.page_id in (1, 4, None)
        actual = record.record_type, record.refers_to, record.payload
        assert actual == (
            ("revisit", 0, None) if is_revisit else ("response", None, payload)
        )
        assert record.payload_bytes == len(payload)
        assert record.payload_digest == hashlib.sha256(payload).hexdigest()
    urls = {record.page_id: record.url for record in records}
    assert (urls[50], urls[51]) == (None, "http://%C3%A9.org/%0D%0APage-ID:%207")


def test_capture_index_is_sorted_across_runs_and_ranges(spark, folder):
    rng = random.Random(2)
    hosts = ["hot"] * 5 + list("abcxyz")
    rows = [
        (
            i,
            f"http://{rng.choice(hosts)}.org",
            "",
            datetime(2024, 1, rng.randint(1, 9), tzinfo=UTC),
        )
        for i in range(300)
    ]
    pages = table(spark, rows, f"{PAGES_SCHEMA}, fetched timestamp")
    manifest = warc.write_archives(pages, folder, time_col="fetched")
    index_rows = (
        capture_index.build_capture_index(manifest, run_rows=25)
        .orderBy("position")
        .collect()
    )

    expected, visits = [], Counter()
    for page_id, url, *_ in sorted(rows, key=lambda row: (row[1], row[3], row[0])):
        visits[url] += 1
        expected.append((len(expected) + 1, page_id, visits[url]))
    assert [(row.position, row.page_id, row.visit) for row in index_rows] == expected


def test_archives_are_standard_gzip_and_corruption_is_detected(spark, tmp_path):
    pages = table(spark, [(1, "http://example.org/", "<p>hello</p>")], PAGES_SCHEMA)
    manifest = warc.write_archives(pages, str(tmp_path))
    content = gzip.decompress(to_local_path(manifest.first().archive).read_bytes())
    assert content.startswith(b"WARC/1.1\r\nWARC-Type: response\r\n")
    assert content.endswith(b"\r\n\r\n<p>hello</p>\r\n\r\n")
    # Simulate corrupt part files left behind by a lost executor.
    for name, corrupt_content in {
        "cut": content[:-9],
        "cut-in-header": content[:60],
        "altered": content.replace(b"hello", b"jello"),
        "bad-length": content.replace(b"Content-Length: ", b"Content-Length: x", 1),
    }.items():
        (tmp_path / f"part-{name}.warc").write_bytes(corrupt_content)
        with pytest.raises(InputError, match="damaged"):
            list(warc.read_records(str(tmp_path / f"part-{name}.warc")))
    assert warc.read_archives(warc.read_manifest(spark, str(tmp_path))).count() == 1
    with pytest.raises(InputError, match="already holds"):
        warc.write_archives(pages, str(tmp_path))


@pytest.mark.parametrize(
    ("hadoop", "arrow"), [("s3a", "s3"), ("s3n", "s3"), ("hdfs", "hdfs")]
)
def test_maps_hadoop_uri_schemes_to_arrow_schemes(monkeypatch, hadoop, arrow):
    monkeypatch.setattr(
        warc.fs, "FileSystem", SimpleNamespace(from_uri=lambda uri: (None, uri))
    )
    assert (
        warc._resolve_file_system(f"{hadoop}://example/crawl")[1]
        == f"{arrow}://example/crawl"
    )


def test_empty_input_produces_empty_index(spark, folder):
    manifest = warc.write_archives(table(spark, [], PAGES_SCHEMA), folder)
    assert capture_index.build_capture_index(manifest).count() == 0


def test_query_round_trips_all_pages(spark, data_dir):
    rows_by_id = collect_rows_by_key(
        queries.archive_and_index_pages(spark, data_dir), "page_id"
    )
    pages = {
        page["page_id"]: page["html"].encode() for page in stored(data_dir, "pages")
    }
    assert {key: row.payload_digest for key, row in rows_by_id.items()} == {
        key: hashlib.sha256(html).hexdigest() for key, html in pages.items()
    }
    keys = [
        row.url_key for row in sorted(rows_by_id.values(), key=lambda row: row.position)
    ]
    assert keys == sorted(keys)
