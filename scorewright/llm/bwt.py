"""Build multi-string Burrows-Wheeler transforms (BWTs) and merge them by interleave refinement.

A BWT has one row per suffix of each string, in sorted order with the empty suffixes first. Each
string ends in a unique sentinel, so a longest common prefix (LCP) never extends past its end.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np

from scorewright.llm.arrays import run_start_mask, offsets

# Two ranks and a position must fit into one 64-bit sort key.
MAX_SHARD_ROWS = 2**20

_SEED_BYTES = 7


class Shard(NamedTuple):
    """A BWT: the byte preceding each suffix, and the row indices of full strings (no such byte)."""

    symbols: np.ndarray
    heads: np.ndarray


class Suffixes(NamedTuple):
    """The string id, length and LCP with the previous suffix, for all suffixes in merged order."""

    string: np.ndarray
    length: np.ndarray
    common: np.ndarray


def transform(strings: Sequence[bytes]) -> Shard:
    """Compute the BWT of strings with at most ``MAX_SHARD_ROWS`` suffixes in total."""
    bounds = offsets([len(string) + 1 for string in strings])
    data = np.frombuffer(b"\0".join([*strings, b""]), np.uint8)
    ranks = data.astype(np.int64) + len(strings)
    ranks[bounds[1:] - 1] = np.arange(len(strings))
    order = _suffix_array(ranks)
    is_head = np.zeros(len(data), bool)
    is_head[bounds[:-1]] = True
    return Shard(data[order - 1], np.flatnonzero(is_head[order]).astype(np.int32))


def _suffix_array(ranks: np.ndarray) -> np.ndarray:
    """Sort suffixes by prefix doubling, packing as many ranks per key as fit. Re-sort only ties."""
    order = np.arange(len(ranks))
    tied = np.arange(len(ranks))
    step = 1
    index_bits = len(ranks).bit_length()
    rank_bits = int(ranks.max() + 1).bit_length()
    while len(tied):
        starts = order.take(tied)
        ranks_per_key = (63 - index_bits) // rank_bits
        keys = ranks.take(starts)
        for i in range(1, ranks_per_key):
            keys = keys << rank_bits | ranks.take(starts + i * step, mode="clip")
        keys = np.sort(keys << index_bits | starts)
        starts = keys & (2**index_bits - 1)
        is_run_start = run_start_mask(keys >> index_bits)
        order[tied] = starts
        ranks[starts] = np.maximum.accumulate(tied * is_run_start)
        tied = tied.compress(~(is_run_start & np.append(is_run_start[1:], True)))
        step, rank_bits = step * ranks_per_key, index_bits
    return order


def merge(shards: Sequence[Shard], depth: int) -> Suffixes:
    """Interleave the rows of ``shards`` by their first ``depth`` bytes, without comparing suffixes.

    Strings are numbered consecutively across shards, and LCP values are capped at ``depth``.
    """
    bounds = offsets([len(shard.symbols) for shard in shards])
    symbols = np.concatenate([shard.symbols for shard in shards])
    lf_map = np.concatenate([_last_to_first(*pair) for pair in zip(shards, bounds)])
    ends = np.concatenate(
        [pos + np.arange(len(shard.heads)) for shard, pos in zip(shards, bounds)]
    )
    string_ids, lengths = _locate_suffixes(lf_map, ends)
    interleave, lcp = _refine_interleave(
        symbols, lf_map, *_initial_interleave(symbols, lf_map, lengths, depth), depth
    )
    return Suffixes(string_ids[interleave], lengths[interleave], lcp)


def _last_to_first(shard: Shard, row_offset: int) -> np.ndarray:
    """Compute the LF mapping from each row to that of the suffix one byte longer, or -1 if none."""
    lf_map = np.full(len(shard.symbols), -1)
    rows = np.delete(np.arange(len(lf_map)), shard.heads)
    rows = rows[np.argsort(shard.symbols[rows], kind="stable")]
    lf_map[rows] = row_offset + len(shard.heads) + np.arange(len(rows))
    return lf_map


def _initial_interleave(
    symbols: np.ndarray, lf_map: np.ndarray, lengths: np.ndarray, depth: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the interleave sorted by the first few bytes, and the LCP values those bytes resolve.

    The bytes are recovered from the BWTs. Each shard is already sorted by them, so the stable
    sort only merges one run per shard.
    """
    keys = np.zeros(len(lf_map), np.uint64)
    rows = np.flatnonzero(lf_map >= 0)
    inverse_lf = np.arange(len(lf_map))
    keys[lf_map[rows]], inverse_lf[lf_map[rows]] = symbols[rows], rows
    for bits in (8, 16, 32):
        keys = keys << bits | keys.take(inverse_lf)
        inverse_lf = inverse_lf.take(inverse_lf)
    keys = keys >> 8 << 8 | np.minimum(lengths, _SEED_BYTES).astype(np.uint64)

    rows = keys.argsort(kind="stable")
    keys = keys.take(rows)
    diff_bits = keys[1:] ^ keys[:-1]
    seed_lengths = keys.astype(np.uint8)
    matching_bytes = sum(
        (diff_bits < 1 << bits).view(np.uint8) for bits in range(8, 64, 8)
    )
    lcp = np.append(
        0, np.minimum(matching_bytes, np.minimum(seed_lengths[1:], seed_lengths[:-1]))
    )
    return rows, np.where(lcp < min(_SEED_BYTES, depth), lcp, depth)


def _refine_interleave(
    symbols: np.ndarray,
    lf_map: np.ndarray,
    rows: np.ndarray,
    lcp: np.ndarray,
    depth: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Refine the interleave ``rows`` by one byte per pass (Holt and McMillan, 2014).

    Before pass h, rows are grouped into blocks that share an h-byte prefix. A stable sort by the
    preceding byte orders the extended suffixes by h + 1 bytes, and any new block boundary lies
    between suffixes with an LCP of exactly h (Egidi and Manzini, 2017).

    A block can split only if the block it extends split in the previous pass. One part of each
    split can be skipped, since its rows are whatever remains after moving the others (Hopcroft,
    1971). ``side`` indicates whether a part lies before (-1) or after (1) the skipped part (0).
    """
    low, high, block_ids = np.empty((3, len(rows)), np.int32)
    start = np.flatnonzero(lcp < depth)
    sizes = np.diff(start, append=len(rows))
    n_blocks = len(start)
    is_first = lcp[start] < _SEED_BYTES - 1
    low[:n_blocks], high[:n_blocks], block_ids[rows] = (
        start,
        start + sizes,
        np.arange(n_blocks).repeat(sizes),
    )
    side = _side_of_largest(sizes, is_first.nonzero()[0], is_first.cumsum() - 1)
    active = side.nonzero()[0]
    rows = rows.compress(side.astype(bool).repeat(sizes))
    sources = active.repeat(sizes[active])

    for prefix_len in range(_SEED_BYTES, depth):
        order = symbols.take(rows).argsort(kind="stable")
        rows = lf_map.take(rows).take(order)
        rows, sources = rows[rows >= 0], sources.take(order)[rows >= 0]
        if not len(rows):
            break
        parents = block_ids.take(rows)
        is_boundary = run_start_mask(parents)
        parts = (is_boundary | run_start_mask(sources)).nonzero()[0]
        sizes = np.concatenate([parts[1:], [len(rows)]]) - parts
        is_first = is_boundary.take(parts)
        run_starts = is_first.nonzero()[0]
        run_ids = is_first.cumsum() - 1
        parents = parents[is_boundary].astype(np.intp)

        remaining = (
            high.take(parents) - low.take(parents) - np.add.reduceat(sizes, run_starts)
        ).take(run_ids)
        side = side.take(sources.take(parts))
        start = (
            (low.take(parents) - parts.take(run_starts)).take(run_ids)
            + parts
            + remaining * (side > 0)
        )
        side = np.where(remaining, side, _side_of_largest(sizes, run_starts, run_ids))
        left_sizes = sizes * (side < 0)
        active = side.nonzero()[0]
        lcp[(start + left_sizes).take(active)] = prefix_len
        low[parents] += np.add.reduceat(left_sizes, run_starts)
        high[parents] -= np.add.reduceat(sizes * (side > 0), run_starts)

        rows = rows.compress(side.astype(bool).repeat(sizes))
        sizes = sizes.take(active)
        new_ids = np.arange(n_blocks, n_blocks + len(active))
        n_blocks = n_blocks + len(active)
        low[new_ids], high[new_ids] = start.take(active), start.take(active) + sizes
        block_ids[rows], sources = new_ids.repeat(sizes), active.repeat(sizes)
    return _rows_by_block(low.take(block_ids)), lcp


def _side_of_largest(
    sizes: np.ndarray, run_starts: np.ndarray, run_ids: np.ndarray
) -> np.ndarray:
    """Return -1, 0 or 1 for each part that is before, at or after the largest part in its run."""
    indices = np.arange(len(sizes))
    largest = np.maximum.reduceat(sizes << 32 | indices, run_starts) & (2**32 - 1)
    return np.sign(indices - largest.take(run_ids))


def _rows_by_block(block_starts: np.ndarray) -> np.ndarray:
    """Order rows by the start offset of their block. Order within a block does not matter."""
    sizes = np.bincount(block_starts, minlength=len(block_starts))
    interleave = np.empty(len(block_starts), np.intp)
    interleave[block_starts] = np.arange(len(block_starts))
    tied = np.flatnonzero(sizes[block_starts] > 1)
    interleave[sizes != 1] = tied[np.argsort(block_starts[tied], kind="stable")]
    return interleave


def _locate_suffixes(
    lf_map: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Find each row's string id and suffix length by traversing all strings backwards."""
    locations = np.empty(len(lf_map), np.int64)
    rows, packed = ends, np.arange(len(ends)) << 32
    while len(rows):
        locations[rows] = packed
        rows = lf_map.take(rows)
        rows, packed = rows[rows >= 0], packed[rows >= 0] + 1
    return (locations >> 32).astype(np.int32), locations.astype(np.int32)
