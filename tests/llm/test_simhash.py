import random
import re

import pytest
import xxhash
from pyspark.sql import functions as F

from scorewright import runtime
from scorewright.llm import queries, simhash
from scorewright.llm.components import connected_components
from scorewright.sources.tables import create_small_dataframe
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_rows_by_key,
    documents,
    generate_random_text,
    stored,
    table,
)


def compute_expected_fingerprint(text):
    lowered = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowered)
    shingles = [
        words[start : start + 3] for start in range(max(len(words) - 2, bool(words)))
    ]
    hashes = [
        xxhash.xxh64_intdigest(" ".join(shingle).encode(), 42) for shingle in shingles
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def compute_expected_components(fingerprints, max_distance):
    components = {}
    for root in sorted(fingerprints):
        frontier = [] if root in components else [root]
        while frontier:
            components |= dict.fromkeys(frontier, root)
            frontier = [
                key
                for key in fingerprints.keys() - components.keys()
                if any(
                    (fingerprints[key] ^ fingerprints[node]).bit_count() <= max_distance
                    for node in frontier
                )
            ]
    return components


def test_fingerprints_of_edge_case_and_long_texts(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        "two words",
        "a b c d",
        "a b c " * 9,
        generate_random_text(70_000, 1),
    ]
    rows_by_id = collect_rows_by_key(
        simhash.find_near_duplicates(documents(spark, texts))
    )
    fingerprints = dict(enumerate(map(compute_expected_fingerprint, texts)))
    assert {
        key: row.fingerprint % 2**64 for key, row in rows_by_id.items()
    } == fingerprints
    assert {
        key: row.component_id for key, row in rows_by_id.items()
    } == compute_expected_components(fingerprints, 3)


@pytest.mark.parametrize(
    ("max_distance", "tile_points"), [(3, 1024), (3, 8), (0, 8), (6, 16)]
)
def test_range_join_connects_all_pairs_within_max_distance(
    spark, monkeypatch, setting, max_distance, tile_points
):
    setting(runtime.SLICE_ROWS_CONF, 10 * tile_points)
    rng = random.Random(tile_points)

    def flip_random_bits(value, num_bits, bit_width=64):
        return value ^ sum(1 << bit for bit in rng.sample(range(bit_width), num_bits))

    fingerprints = [rng.getrandbits(64) for _ in range(300)] + [0, 2**64 - 1]
    fingerprints += [
        flip_random_bits(value, max_distance + rng.randint(0, 1))
        for value in fingerprints
    ]
    fingerprints += [
        flip_random_bits(fingerprints[0], rng.randint(0, 9), bit_width=30)
        for _ in range(250)
    ] + fingerprints[:1] * 100
    for _ in range(60):
        fingerprints.append(flip_random_bits(fingerprints[-1], max_distance))
    rng.shuffle(fingerprints)

    monkeypatch.setattr(
        simhash, "fingerprint", lambda text, _: F.col(text).cast("long")
    )
    docs = documents(
        spark, [str(value - (value >> 63 << 64)) for value in fingerprints]
    )
    rows_by_id = collect_rows_by_key(
        simhash.find_near_duplicates(
            docs, max_distance=max_distance, tile_points=tile_points
        )
    )
    expected = compute_expected_components(dict(enumerate(fingerprints)), max_distance)
    assert {key: row.component_id for key, row in rows_by_id.items()} == expected


def test_long_chain_forms_single_component(spark):
    nodes = random.Random(1).sample(range(-100, 100), 200)
    edges = [(max(pair), min(pair)) for pair in zip(nodes, nodes[1:])]
    with runtime.ScratchDirectory(spark, "chain") as scratch:
        components_df = connected_components(
            create_small_dataframe(spark, edges, "node long, parent long"), scratch
        )
        assert sorted(map(tuple, components_df.collect())) == [
            (node, -100) for node in range(-99, 100)
        ]


def test_deduplication_keeps_one_full_row_per_group(spark):
    text = generate_random_text(3000, 1)
    other_text = generate_random_text(50, 2)
    rows = [
        (4, f"{text} end"),
        (2, text),
        (2, text),
        (9, other_text),
        (None, other_text),
        (5, None),
        (6, ""),
    ]
    docs = table(spark, rows, "doc_id long, text string")
    deduplicated_df = simhash.drop_near_duplicates(docs)
    assert deduplicated_df.dtypes == docs.dtypes
    assert sorted(row[:2] for row in deduplicated_df.collect()) == [
        (2, text),
        (5, None),
        (9, other_text),
    ]


def test_deduplication_keeps_texts_with_only_null_ids(spark):
    text_with_id, unique_text, duplicate_text = (
        generate_random_text(50, seed) for seed in range(3)
    )
    rows = [
        (1, text_with_id),
        (None, text_with_id),
        (None, unique_text),
        (None, duplicate_text),
        (None, duplicate_text),
    ]
    deduplicated_df = simhash.drop_near_duplicates(
        table(spark, rows, "doc_id long, text string")
    )
    assert {
        text: row.doc_id
        for text, row in collect_rows_by_key(deduplicated_df, "text").items()
    } == {text_with_id: 1, unique_text: None, duplicate_text: None}


def test_deduplication_handles_empty_input(spark):
    assert simhash.drop_near_duplicates(documents(spark, [])).count() == 0


def test_query_matches_all_pairs_comparison(spark, data_dir):
    fingerprints = {
        doc["doc_id"]: compute_expected_fingerprint(doc["text"])
        for doc in stored(data_dir, "documents")
    }
    components = compute_expected_components(fingerprints, 3)
    rows_by_id = collect_rows_by_key(
        queries.find_near_duplicate_groups(spark, data_dir)
    )
    assert {key: row[1:] for key, row in rows_by_id.items()} == {
        key: (f"{value:016x}", components[key]) for key, value in fingerprints.items()
    }
