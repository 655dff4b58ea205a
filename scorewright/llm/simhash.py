"""Cluster near-duplicates by the Hamming distance of SimHash fingerprints (Charikar, 2002).

Each fingerprint is embedded as the popcounts of its 32 segments. Flipping a bit changes one count by
one, so the Manhattan distance between embeddings is a lower bound on the Hamming distance.

The coordinates are split across enough grids that any pair within the distance threshold is at most
one step apart in at least one grid. In each grid, a point is indexed in its home cell (the build
side, ``resident`` in column names) and probes that cell and those one step higher along an axis (the
probe side, ``visitor``). Candidate pairs in a cell are filtered by the Manhattan bound and then by
exact Hamming distance.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scorewright import runtime
from scorewright.errors import InputError
from scorewright.llm import arrays, frames, tasks
from scorewright.llm.components import connected_components, spanning_stars
from scorewright.operators.lookup import salted_join

SEED = 42
SEGMENTS = 32

_LOW_BITS = np.uint64(0x5555555555555555)
_TILE = ["cell", "resident_part", "visitor_part"]
_SHINGLES_AT_ONCE = 2**16
_PAIRS_AT_ONCE = 2**19


def find_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 3,
    tile_points: int = 1024,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint`` and ``component_id`` for each row of ``docs``.

    Fingerprints are connected if they differ in at most ``max_distance`` bits, and ``component_id``
    is the smallest id in the connected component. Null and empty texts have fingerprint 0 and are
    matched normally. Identical rows count as duplicates. A row with a null id adds no edges and gets
    a component only if it shares a fingerprint with a row that has an id. Other columns are ignored.

    Identical fingerprints are deduplicated to one point. Skewed cells are split into tiles of about
    ``tile_points`` points per join side, and each task emits a spanning forest instead of all pairs.
    """
    if not 0 <= max_distance < 64:
        raise InputError("max_distance must lie between 0 and 63")
    ids = frames.as_column(id_col).cast("long")
    fingerprints = fingerprint(text_col, shingle_words)
    doc_fingerprints = runtime.materialize_as_parquet(
        docs.select(ids, fingerprints).toDF("doc_id", "fingerprint")
    )

    with frames.scratch_workspace(docs.sparkSession, "simhash") as scratch:
        points = doc_fingerprints.groupBy("fingerprint").agg(
            F.min("doc_id").alias("node"), F.count("*").alias("count")
        )
        points = scratch.table(points)
        edges = _range_join(
            points.filter("node IS NOT NULL"), max_distance, tile_points, scratch
        )
        components = points.join(connected_components(edges, scratch), "node", "left")
        component_id = F.coalesce("parent", "node").alias("component_id")
        components = runtime.materialize_as_parquet(
            components.select("fingerprint", "count", component_id)
        )
    joined = salted_join(
        doc_fingerprints, components.drop("count"), ["fingerprint"], components
    )
    return joined.select("doc_id", "fingerprint", "component_id")


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 3,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Keep the row with the smallest id in each near-duplicate cluster, with all its columns.

    Rows that share an id are treated as one document and deduplicated to one row. Rows with a null
    id are dropped if a row with an id has the same fingerprint, and are otherwise deduplicated by
    fingerprint.
    """
    components = find_near_duplicates(
        docs, shingle_words, max_distance, id_col=id_col, text_col=text_col
    )
    keyed_docs = docs.select(frames.as_column(id_col).cast("long"), F.struct("*")).toDF(
        "doc_id", "doc"
    )
    text = F.col("doc")[text_col]

    def deduplicate_by_key(
        candidates: DataFrame, key: str, condition: str
    ) -> DataFrame:
        """Keep one row per key matching ``condition``. Map-side aggregation avoids hot-key skew."""
        deduplicated = candidates.groupBy(key).agg(
            F.min_by("doc", F.xxhash64(text)).alias("doc")
        )
        keys = components.filter(condition).select(key).distinct()
        return deduplicated.join(keys.hint("merge"), key, "left_semi").select("doc.*")

    canonical_docs = deduplicate_by_key(keyed_docs, "doc_id", "doc_id = component_id")
    null_id_docs = keyed_docs.filter("doc_id IS NULL")
    if null_id_docs.isEmpty():
        return canonical_docs
    null_id_docs = null_id_docs.withColumn(
        "fingerprint", fingerprint(text, shingle_words)
    )
    return canonical_docs.union(
        deduplicate_by_key(null_id_docs, "fingerprint", "component_id IS NULL")
    )


def fingerprint(text: str | Column, shingle_words: int = 3) -> Column:
    """Compute a 64-bit SimHash, setting each bit that is set in over half the XXH64 shingle hashes.

    Words are split on ASCII whitespace and only A-Z are lowercased. Every occurrence of a shingle is
    counted, and a text with fewer than ``shingle_words`` words is treated as a single shingle.
    """
    if shingle_words < 1:
        raise InputError("shingle_words must be positive")

    def compute_fingerprints(texts: pa.Array) -> np.ndarray:
        return np.array(
            [_fingerprint(item.as_py(), shingle_words) for item in texts], np.int64
        )

    return tasks.column_function(
        frames.to_utf8_bytes(text), compute_fingerprints, "long"
    )


def _fingerprint(text: bytes, shingle_words: int) -> np.int64:
    words = text.lower().split()
    shifted = [
        islice(words, shift, None) for shift in range(min(shingle_words, len(words)))
    ]
    shingles = map(b" ".join, zip(*shifted))
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(SEED)), np.uint64)
    bit_counts = np.zeros(64, np.int64)
    for start in range(0, len(hashes), _SHINGLES_AT_ONCE):
        bits = np.unpackbits(hashes[start : start + _SHINGLES_AT_ONCE].view(np.uint8))
        bit_counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.int32)
    return np.packbits(2 * bit_counts > len(hashes)).view(np.int64)[0]


def _range_join(
    points: DataFrame,
    max_distance: int,
    tile_points: int,
    scratch: runtime.ScratchDirectory,
) -> DataFrame:
    """Return (node, parent) edges with the same connectivity as all pairs within ``max_distance``."""
    is_build_side = F.col("resident")
    assignments = _assign_grid_cells(points, grids=max(2, max_distance // 2 + 1))
    cell_counts = assignments.groupBy("cell").agg(
        F.count_if(is_build_side).alias("residents"), F.count("*").alias("count")
    )
    cell_counts = scratch.table(cell_counts.filter("residents > 0 AND count > 2"))

    def explode_salts(is_own_side: Column, side_count: Column) -> Column:
        """Assign a point one salt on its own side, or replicate it to every salt on the other."""
        num_salts = F.ceil(side_count / tile_points)
        own_salt = F.array(F.pmod(F.xxhash64("fingerprint"), num_salts))
        return F.explode(
            F.when(is_own_side, own_salt).otherwise(F.sequence(F.lit(0), num_salts - 1))
        )

    tiles = (
        salted_join(assignments, cell_counts, ["cell"], cell_counts)
        .withColumn("resident_part", explode_salts(is_build_side, F.col("residents")))
        .withColumn(
            "visitor_part",
            explode_salts(~is_build_side, F.col("count") - F.col("residents")),
        )
        .select(*_TILE, "resident", "node", "fingerprint")
        .repartition(*_TILE)
        .sortWithinPartitions(*_TILE, is_build_side.desc())
    )
    find_edges = partial(_link_tiles, max_distance=max_distance)
    return tasks.map_batches(tiles, find_edges, "node long, parent long")


def _assign_grid_cells(points: DataFrame, grids: int) -> DataFrame:
    """Explode each point into its home and probe cells. Cell ids encode the popcounts in base 3."""
    popcount_exprs = [
        f"bit_count(shiftright(fingerprint, {2 * segment}) & 3) c{segment}"
        for segment in range(SEGMENTS)
    ]
    home_exprs, assignments = [], []
    for grid in range(grids):
        strides = {
            f"c{segment}": grids * 3**axis
            for axis, segment in enumerate(range(grid, SEGMENTS, grids))
        }
        home_expr = " + ".join(
            f"{count_col} * {stride}L" for count_col, stride in strides.items()
        )
        home_exprs.append(f"{grid} + {home_expr} AS home{grid}")
        adjacent_exprs = [
            f"IF({count_col} < 2, home{grid} + {stride}, NULL)"
            for count_col, stride in strides.items()
        ]
        assignments += [
            (f"home{grid}", True),
            *((cell, False) for cell in [f"home{grid}", *adjacent_exprs]),
        ]
    structs = ", ".join(
        f"named_struct('cell', {cell}, 'resident', {is_build_side})"
        for cell, is_build_side in assignments
    )
    return (
        points.selectExpr("node", "fingerprint", *popcount_exprs)
        .selectExpr("*", *home_exprs)
        .selectExpr("node", "fingerprint", f"inline(array({structs}))")
        .filter("cell IS NOT NULL")
    )


def _link_tiles(batches: tasks.Batches, max_distance: int) -> Iterator[tuple]:
    for batch, is_tile_start in _rebatch_by_tile(batches):
        is_build_side = batch["resident"].to_numpy(zero_copy_only=False)
        nodes = batch["node"].to_numpy()
        fingerprints = batch["fingerprint"].to_numpy().view(np.uint64)
        embeddings = _unary_counts(fingerprints)
        tile_ids = np.cumsum(is_tile_start) - 1
        probe_rows = np.flatnonzero(~is_build_side)
        build_starts = np.flatnonzero(is_tile_start)[tile_ids[probe_rows]]
        build_counts = np.bincount(tile_ids[is_build_side], minlength=tile_ids[-1] + 1)[
            tile_ids[probe_rows]
        ]
        for probe_slice in tasks.slice_by_size(build_counts, _PAIRS_AT_ONCE):
            probe_indices, build_offsets = arrays.expand_counts(
                build_counts[probe_slice]
            )
            pairs = np.stack(
                [
                    probe_rows[probe_slice][probe_indices],
                    build_starts[probe_slice][probe_indices] + build_offsets,
                ]
            )
            for bit_vectors in (embeddings, fingerprints):
                pairs = pairs[
                    :,
                    np.bitwise_count(bit_vectors[pairs[0]] ^ bit_vectors[pairs[1]])
                    <= max_distance,
                ]
            yield spanning_stars(*nodes[pairs])


def _unary_counts(fingerprints: np.ndarray) -> np.ndarray:
    """Encode popcounts 0, 1, 2 as 00, 01, 11, so Hamming distance equals Manhattan distance."""
    low = fingerprints & _LOW_BITS
    high = fingerprints >> 1 & _LOW_BITS
    return low | high | (low & high) << 1


def _rebatch_by_tile(
    batches: tasks.Batches,
) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Yield batches aligned to tile boundaries, each with a mask of the rows that start a tile."""
    pending = []
    for batch in batches:
        rows = pa.concat_batches([*pending, batch])
        is_tile_start = np.logical_or.reduce(
            [arrays.run_start_mask(rows[key].to_numpy()) for key in _TILE]
        )
        last_tile_start = np.flatnonzero(is_tile_start)[-1]
        if last_tile_start:
            yield rows[:last_tile_start], is_tile_start[:last_tile_start]
        pending = [rows[last_tile_start:]]
    for rows in pending:
        yield rows, np.arange(len(rows)) == 0
