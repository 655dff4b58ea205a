"""Remove every substring that occurs more than once in a corpus (Lee et al., 2022).

A *window* is a substring of ``min_bytes`` bytes within one document. Sorting suffixes across the
whole corpus would take one shuffle per byte of a window. Instead, the corpus is partitioned into
buckets that share no window, and each bucket's suffixes are sorted in a single task:

1. Each window's *anchor* (minimizer) is the minimum hash of its fixed-length substrings, so equal
   windows have equal anchors. Consecutive windows with the same anchor form a *fragment*.
2. Fragments whose anchor occurs only once cannot contain a repeat and are dropped. Identical
   fragments are deduplicated and counted. Skewed anchors, those with too many distinct fragments,
   are split using longer anchors.
3. The Burrows-Wheeler transform (BWT) of each shard in a bucket is computed independently.
4. Each bucket's BWTs are merged by interleave refinement, which yields the longest common prefix
   (LCP) array. Intervals where the LCP reaches ``min_bytes`` are the repeated windows.

Anchors only determine partitioning: a hash collision adds work but does not affect the result.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scorewright import runtime
from scorewright.errors import InputError
from scorewright.llm import arrays, bwt, frames, tasks
from scorewright.llm.spans import merge_spans, split_around_spans
from scorewright.operators.lookup import lookup, salted_join

# The text hash distinguishes rows that share an id.
_DOC_KEY = ["doc_key", "text_key"]
_LOCATION_SCHEMA = "doc_key long, text_key int, anchor long, start int"
_FRAGMENT_SCHEMA = f"{_LOCATION_SCHEMA}, content binary, digest binary"
_DIGEST_BYTES = 16
_ANCHOR_BYTES = 64
_HASH_CHUNK_BYTES = 2**17
_ODD_MULTIPLIER = 0x9E3779B97F4A7C15


@dataclass(frozen=True)
class RepeatSearchSettings:
    """Minimum repeat length, plus partitioning settings that do not affect the result."""

    min_bytes: int = 200
    bucket_fragments: int = 2048
    anchor_fragments: int = 1024
    shards: int = 16

    def __post_init__(self):
        if not 1 <= self.min_bytes <= bwt.MAX_SHARD_ROWS // 2:
            raise InputError(
                f"min_bytes must lie between 1 and {bwt.MAX_SHARD_ROWS // 2}"
            )

    @property
    def anchor_lengths(self) -> list[int]:
        """Increasing anchor lengths, from a fifth of a window to the full window.

        At full length, each anchor has one distinct fragment. Each step shrinks the remaining gap
        to a quarter, so a fragment is split into only a few smaller ones.
        """
        lengths = [-(-self.min_bytes // 5)]
        while lengths[-1] < self.min_bytes:
            lengths.append(self.min_bytes - (self.min_bytes - lengths[-1]) // 4)
        return lengths


def remove_repeats(
    docs: DataFrame,
    settings: RepeatSearchSettings = RepeatSearchSettings(),
    id_col: str = "doc_id",
    text_col: str = "text",
    as_text: bool = False,
) -> DataFrame:
    """Remove every byte covered by a window that also occurs elsewhere, in any document.

    Returns one row per input row: ``doc``, the original row as a struct to avoid column name
    collisions; ``spans``, the merged byte ranges that were removed; and ``kept``, the remaining
    bytes. All occurrences are removed, including the first and overlapping ones. Null texts are
    treated as empty, and duplicate rows count as repeats. Ids are integers and may be null or
    non-unique.

    With ``as_text``, ``kept`` is a string, and characters partly covered by a span are dropped.
    """
    keyed_docs = docs.select(
        F.coalesce(
            frames.as_column(id_col).cast("long"),
            F.xxhash64(frames.as_column(text_col)),
        ),
        F.hash(frames.as_column(text_col)),
        F.struct("*"),
    ).toDF(*_DOC_KEY, "doc")
    content = frames.to_utf8_bytes(F.col("doc")[text_col])
    texts = keyed_docs.select(*_DOC_KEY, content.alias("content"))
    texts = texts.filter(F.length("content") >= settings.min_bytes)

    with frames.scratch_workspace(docs.sparkSession, "repeats") as scratch:
        fragments, distinct_count = _split_skewed_anchors(
            _find_candidate_fragments(texts, settings, scratch), settings, scratch
        )
        repeated_ranges = scratch.table(
            _find_repeated_ranges(fragments, distinct_count, settings)
        )
        matches = salted_join(
            fragments.drop("content"), repeated_ranges, ["digest"], repeated_ranges
        )
        span = F.expr(
            "named_struct('start', start + first_byte, 'end', start + end_byte)"
        )
        ranges = matches.groupBy(*_DOC_KEY).agg(F.collect_set(span).alias("ranges"))
        ranges = runtime.materialize_as_parquet(ranges)

    spans = tasks.column_function(
        F.col("ranges"), _merge_ranges, "array<struct<start:int,end:int>>"
    )
    docs_with_spans = keyed_docs.join(
        ranges.select(*_DOC_KEY, spans.alias("spans")).hint("merge"), _DOC_KEY, "left"
    )
    docs_with_spans = docs_with_spans.select(
        "doc", F.coalesce("spans", F.array()).alias("spans")
    )
    remove_spans_udf = (
        F.arrow_udf(_remove_spans_as_text, "string")
        if as_text
        else F.arrow_udf(_remove_spans_as_bytes, "binary")
    )
    return docs_with_spans.withColumn("kept", remove_spans_udf(content, "spans"))


def _find_candidate_fragments(
    texts: DataFrame, settings: RepeatSearchSettings, scratch: runtime.ScratchDirectory
) -> DataFrame:
    """Return the fragments that may contain a repeat, extracting content only for those."""

    def locate_fragments(batches: tasks.Batches) -> Iterator[list]:
        for batch in batches:
            for row_indices, *fragment_cols in _iter_fragments(
                batch["content"], settings.anchor_lengths[0], settings
            ):
                yield [
                    *batch.select(_DOC_KEY).take(row_indices).columns,
                    *fragment_cols,
                ]

    def extract_candidates(batches: tasks.Batches) -> Iterator[list]:
        for batch in batches:
            row_indices = batch["at"].value_parent_indices().to_numpy()
            anchors, starts, lengths = map(np.asarray, batch["at"].flatten().flatten())
            fragment_cols = _extract_fragments(
                batch["content"].to_pylist(), row_indices, starts, lengths
            )
            yield [
                *batch.select(_DOC_KEY).take(row_indices).columns,
                anchors,
                starts,
                *fragment_cols,
            ]

    locations = scratch.table(
        tasks.map_batches(
            texts, locate_fragments, f"{_LOCATION_SCHEMA}, length int, sites int"
        )
    )
    location = F.struct("anchor", "start", "length")
    candidate_locations = (
        _filter_shared_anchors(locations, scratch)
        .groupBy(*_DOC_KEY)
        .agg(F.collect_set(location).alias("at"))
    )
    candidate_texts = texts.join(candidate_locations.hint("merge"), _DOC_KEY)
    return scratch.table(
        tasks.map_batches(candidate_texts, extract_candidates, _FRAGMENT_SCHEMA)
    )


def _extract_fragments(
    contents: list[bytes],
    row_indices: np.ndarray,
    starts: np.ndarray,
    lengths: np.ndarray,
) -> tuple[list[bytes], list[bytes]]:
    """Return the fragments' bytes and their 128-bit digests, used as the join key for results."""
    locations = zip(row_indices.tolist(), starts.tolist(), (starts + lengths).tolist())
    fragments = [contents[row_idx][start:end] for row_idx, start, end in locations]
    return fragments, list(map(xxhash.xxh3_128_digest, fragments))


def _filter_shared_anchors(
    fragments: DataFrame, scratch: runtime.ScratchDirectory
) -> DataFrame:
    counts = fragments.groupBy("anchor").agg(F.sum("sites").alias("count"))
    counts = scratch.table(counts.filter("count > 1"))
    return salted_join(fragments.drop("sites"), counts, ["anchor"], counts, "left_semi")


def _split_skewed_anchors(
    fragments: DataFrame,
    settings: RepeatSearchSettings,
    scratch: runtime.ScratchDirectory,
) -> tuple[DataFrame, int]:
    """Split anchors that have more than ``anchor_fragments`` distinct fragments.

    Returns the resulting fragments and their distinct count.

    For example, a short line shared by a third of all documents produces one anchor with a different
    fragment in each. Longer anchors extend past the line, so most of them occur only once.
    """
    balanced_dfs, distinct_count = [], 0
    is_skewed = F.col("kinds") > settings.anchor_fragments
    for anchor_length in settings.anchor_lengths[1:]:
        anchor_counts = fragments.groupBy("anchor").agg(
            F.count_distinct("digest").alias("kinds")
        )
        anchor_counts = scratch.table(anchor_counts)
        agg_exprs = F.count_if(is_skewed), F.sum(F.when(~is_skewed, F.col("kinds")))
        num_skewed_anchors, num_balanced_fragments = anchor_counts.agg(
            *agg_exprs
        ).first()
        distinct_count += num_balanced_fragments or 0
        if not num_skewed_anchors:
            break
        flagged_fragments = lookup(
            fragments,
            anchor_counts.filter(is_skewed),
            ["anchor"],
            num_skewed_anchors * _ANCHOR_BYTES,
        )
        balanced_dfs.append(flagged_fragments.filter("kinds IS NULL").drop("kinds"))
        skewed_fragments = flagged_fragments.filter("kinds IS NOT NULL")
        reanchored = scratch.table(
            _reanchor_fragments(skewed_fragments, anchor_length, settings)
        )
        fragments = scratch.table(_filter_shared_anchors(reanchored, scratch))
    else:
        distinct_count += fragments.select("digest").distinct().count()
    return reduce(DataFrame.unionByName, balanced_dfs, fragments), distinct_count


def _reanchor_fragments(
    fragments: DataFrame, anchor_length: int, settings: RepeatSearchSettings
) -> DataFrame:
    def split_fragments(batches: tasks.Batches) -> Iterator[list]:
        for batch in batches:
            contents = batch["content"].to_pylist()
            for locations in _iter_fragments(batch["content"], anchor_length, settings):
                row_indices, anchors, starts, lengths, sites = locations
                fragment_cols = _extract_fragments(
                    contents, row_indices, starts, lengths
                )
                starts = starts + batch["start"].to_numpy()[row_indices]
                key_cols = batch.select(_DOC_KEY).take(row_indices).columns
                yield [*key_cols, anchors, starts, *fragment_cols, sites]

    return tasks.map_batches(
        fragments, split_fragments, f"{_FRAGMENT_SCHEMA}, sites int"
    )


def _iter_fragments(
    texts: pa.Array, anchor_length: int, settings: RepeatSearchSettings
) -> Iterator[tuple]:
    """Yield (row index, anchor, start, length, sites) arrays for the fragments of ``texts``.

    Each window belongs to exactly one fragment, which holds at most ``min_bytes`` windows. ``sites``
    is 2 if the anchor recurs closely enough for a repeat within the fragment itself, otherwise 1.
    """
    window_size = settings.min_bytes
    sizes = pc.binary_length(texts).to_numpy()
    for row_slice in tasks.slice_by_size(sizes, _HASH_CHUNK_BYTES):
        data = np.frombuffer(b"".join(texts[row_slice].to_pylist()), np.uint8)
        offsets = arrays.offsets(sizes[row_slice])
        last_starts = offsets[1:] - window_size
        for chunk_start in range(0, len(data) - window_size + 1, _HASH_CHUNK_BYTES):
            chunk = data[
                chunk_start : chunk_start + _HASH_CHUNK_BYTES + window_size - 1
            ]
            hashes = _rolling_hashes(chunk, anchor_length)
            anchors = _sliding_minimum(hashes, window_size - anchor_length + 1)
            is_run_start = arrays.run_start_mask(anchors)
            boundaries = np.concatenate([offsets, last_starts + 1]) - chunk_start
            is_run_start[
                boundaries[(boundaries >= 0) & (boundaries < len(is_run_start))]
            ] = True

            starts = np.flatnonzero(is_run_start)
            run_indices, index_in_run = arrays.expand_counts(
                -(-np.diff(starts, append=len(is_run_start)) // window_size)
            )
            starts = starts[run_indices] + index_in_run * window_size
            lengths = np.diff(starts, append=len(is_run_start)) + window_size - 1
            row_indices = np.searchsorted(offsets, chunk_start + starts, "right") - 1
            in_bounds = chunk_start + starts <= last_starts[row_indices]
            row_indices = row_indices[in_bounds]
            starts = starts[in_bounds]
            lengths = lengths[in_bounds]

            sites = 1 + np.isin(
                anchors[starts],
                _find_recurring_hashes(hashes, anchors.max(), 2 * window_size),
            )
            anchor_keys = anchors[starts].view(np.int64)
            yield row_slice.start + row_indices, anchor_keys, chunk_start + starts - offsets[
                row_indices
            ], lengths, sites


def _find_recurring_hashes(
    hashes: np.ndarray, max_hash: np.uint64, distance: int
) -> np.ndarray:
    """Return the hashes up to ``max_hash`` that recur fewer than ``distance`` positions apart."""
    positions = np.flatnonzero(hashes <= max_hash)
    positions = positions[np.argsort(hashes[positions], kind="stable")]
    return hashes[
        positions[
            ~arrays.run_start_mask(hashes[positions])
            & (np.diff(positions, prepend=0) < distance)
        ]
    ]


def _rolling_hashes(data: np.ndarray, length: int) -> np.ndarray:
    """Hash every ``length``-byte substring by prefix doubling over overlapping machine words."""
    current_length = 4 if length >= 4 else 1
    words = np.ndarray(
        len(data) - current_length + 1, f"<u{current_length}", data, strides=1
    )
    hashes = words.astype(np.uint64)
    while current_length < length:
        step = min(current_length, length - current_length)
        hashes = (
            hashes[:-step] * np.uint64(pow(_ODD_MULTIPLIER, current_length, 2**64))
            + hashes[step:]
        )
        current_length += step
    return hashes * np.uint64(_ODD_MULTIPLIER)


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = np.minimum(values[:-step], values[step:])
        current_width += step
    return values


def _find_repeated_ranges(
    fragments: DataFrame, distinct_count: int, settings: RepeatSearchSettings
) -> DataFrame:
    """Return the byte ranges covered by repeated windows in each distinct fragment."""
    num_buckets = distinct_count // settings.bucket_fragments + 1
    fragment_counts = fragments.groupBy("anchor", "content").count()
    fragment_counts = fragment_counts.select(
        F.pmod(F.xxhash64("anchor"), F.lit(num_buckets)).alias("bucket"),
        F.pmod(F.xxhash64("content"), F.lit(settings.shards)).alias("shard"),
        "content",
        "count",
    )
    bwt_shards = tasks.map_rows(
        fragment_counts.repartition("bucket", "shard").sortWithinPartitions(
            "bucket", "shard"
        ),
        _build_bwt_shards,
        "bucket long, symbols binary, heads binary, digests binary, counts binary",
    )
    return tasks.map_rows(
        bwt_shards.repartition("bucket").sortWithinPartitions("bucket"),
        lambda shard_rows: _merge_buckets(shard_rows, settings.min_bytes),
        "digest binary, count long, first_byte int, end_byte int",
    )


def _build_bwt_shards(kinds: Iterator[tuple]) -> Iterator[tuple]:
    for (bucket, _), rows in groupby(kinds, itemgetter(0, 1)):
        _, _, contents, counts = zip(*rows)
        for shard_slice in tasks.slice_by_size(
            np.array([len(text) + 1 for text in contents]), bwt.MAX_SHARD_ROWS
        ):
            symbols, heads = bwt.transform(contents[shard_slice])
            digests = b"".join(map(xxhash.xxh3_128_digest, contents[shard_slice]))
            shard_counts = np.array(counts[shard_slice], np.int64)
            yield bucket, symbols.tobytes(), heads.tobytes(), digests, shard_counts.tobytes()


def _merge_buckets(shard_rows: Iterator[tuple], window_size: int) -> Iterator[tuple]:
    for _, rows in groupby(shard_rows, itemgetter(0)):
        _, symbols, heads, digests, counts = zip(*rows)
        digests = b"".join(digests)
        counts = np.frombuffer(b"".join(counts), np.int64)
        shards = [
            bwt.Shard(
                np.frombuffer(shard_symbols, np.uint8),
                np.frombuffer(shard_heads, np.int32),
            )
            for shard_symbols, shard_heads in zip(symbols, heads)
        ]
        for string_idx, start, end in _find_repeated_windows(
            bwt.merge(shards, window_size), counts, window_size
        ):
            digest = digests[
                string_idx * _DIGEST_BYTES : (string_idx + 1) * _DIGEST_BYTES
            ]
            yield digest, counts[string_idx], start, end


def _find_repeated_windows(
    suffixes: bwt.Suffixes, counts: np.ndarray, window_size: int
) -> Iterator[tuple]:
    """Return (string index, start, end) for each run of repeated windows.

    A window is repeated if its LCP interval contains at least two occurrences.
    """
    interval_ids = np.cumsum(suffixes.common < window_size)
    occurrences = np.bincount(interval_ids, counts[suffixes.string])
    is_repeated = (occurrences[interval_ids] > 1) & (suffixes.length >= window_size)

    offsets = arrays.offsets(np.bincount(suffixes.string))
    repeat_mask = np.zeros(offsets[-1], np.int8)
    repeat_mask[
        offsets[suffixes.string[is_repeated] + 1] - 1 - suffixes.length[is_repeated]
    ] = 1
    starts, stops = np.flatnonzero(np.diff(repeat_mask, prepend=0)).reshape(-1, 2).T
    string_indices = np.searchsorted(offsets, starts, "right") - 1
    starts = starts - offsets[string_indices]
    ends = stops - offsets[string_indices] + window_size - 1
    return zip(string_indices.tolist(), starts.tolist(), ends.tolist())


def _merge_ranges(ranges: pa.Array) -> list:
    return [merge_spans(row_spans) for row_spans in _iter_span_lists(ranges)]


def _remove_spans_as_bytes(contents: pa.Array, spans: pa.Array) -> pa.Array:
    cleaned = (
        b"".join(split_around_spans(text.as_py(), row_spans))
        for text, row_spans in zip(contents, _iter_span_lists(spans))
    )
    return pa.array(cleaned, pa.binary())


def _remove_spans_as_text(contents: pa.Array, spans: pa.Array) -> pa.Array:
    parts_by_row = (
        split_around_spans(text.as_py(), row_spans)
        for text, row_spans in zip(contents, _iter_span_lists(spans))
    )
    cleaned = (
        "".join(part.decode(errors="ignore") for part in parts)
        for parts in parts_by_row
    )
    return pa.array(cleaned, pa.string())


def _iter_span_lists(spans: pa.ListArray) -> Iterator[list[tuple[int, int]]]:
    flat_spans = list(
        zip(*(field.to_numpy().tolist() for field in spans.flatten().flatten()))
    )
    offsets = arrays.offsets(spans.value_lengths().to_numpy()).tolist()
    return (flat_spans[start:end] for start, end in zip(offsets, offsets[1:]))
