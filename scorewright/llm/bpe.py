"""Byte-level BPE by dynamic programming over prefixes, matching the tokenizers library's ids.

A token sequence is the BPE encoding of its bytes if and only if every adjacent pair is
*compatible*: encoding their concatenated bytes yields the same pair (Berglund and van der Merwe,
2023). Each prefix of a word therefore has a unique last token. An Aho-Corasick automaton (Aho and
Corasick, 1975) finds the tokens ending at each position, and only one is compatible with the token
before it. Backtracking from the end of the word recovers the encoding without replaying any merges.
"""

from __future__ import annotations

import json
import math
import re
import sys
from collections.abc import Iterable
from dataclasses import dataclass
from functools import cache, cached_property, lru_cache
from itertools import groupby
from pathlib import Path

import ahocorasick
import pyarrow as pa
import pyarrow.compute as pc
import tokenizers
from pyspark.sql import Column, SparkSession

from scorewright.errors import InputError
from scorewright.llm import arrays, frames, tasks

# Byte-level pre-tokenization regex, with placeholders for letters, numbers and whitespace.
_WORD = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?[{L}]+| ?[{N}]+| ?[^{S}{L}{N}]+|[{S}]+(?![^{S}])|[{S}]+"
)
_CLASSES = {"L": r"\p{L}", "N": r"\p{N}", "S": r"\s"}

# Bytes that map to themselves in a vocabulary file. The rest map to U+0100 and up, in order.
_PRINTABLE = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]

_PLANE = 0x10000
_NON_BMP_CHAR = re.compile("[\U00010000-\U0010ffff]")
_SURROGATES = range(0xD800, 0xE000)


class BytePairCodec:
    """Column functions that encode and decode text using a byte-level BPE ``tokenizer.json``.

    Null strings and arrays are treated as empty, and input is never truncated. Added tokens such as
    ``<|endoftext|>`` are recognised in the input and kept when decoding, but never inserted. Null
    or unknown ids are skipped, and invalid UTF-8 becomes U+FFFD. Each value is processed
    independently, so duplicate rows and other columns do not affect the result.
    """

    def __init__(self, spark: SparkSession, tokenizer_file: str):
        self._vocabulary = spark.sparkContext.broadcast(Vocabulary.read(tokenizer_file))

    def encode(self, text: str | Column) -> Column:
        """Encode a text column as arrays of token ids."""
        vocab_bc = self._vocabulary
        return tasks.column_function(
            frames.to_valid_text(text),
            lambda texts: vocab_bc.value.encode(texts),
            "array<int>",
        )

    def decode(self, ids: str | Column) -> Column:
        """Decode a column of token id arrays to text."""
        vocab_bc = self._vocabulary
        return tasks.column_function(
            frames.as_column(ids),
            lambda id_lists: vocab_bc.value.decode(id_lists),
            "string",
        )

    def round_trip(self, text: str | Column) -> Column:
        """Encode and decode text in one pass, returning a struct of ``ids`` and ``decoded``."""
        vocab_bc = self._vocabulary

        def encode_decode(texts: pa.Array) -> pa.Array:
            ids = vocab_bc.value.encode(texts)
            return pa.StructArray.from_arrays(
                [ids, vocab_bc.value.decode(ids)], ["ids", "decoded"]
            )

        return tasks.column_function(
            frames.to_valid_text(text), encode_decode, "ids array<int>, decoded string"
        )


@dataclass
class Vocabulary:
    """A parsed tokenizer file. The automaton and caches are built once per worker."""

    spellings: list[bytes]
    merge_rank: dict[tuple[int, int], int]
    origin: dict[int, tuple[int, int, int]]
    added: dict[str, int]
    word_patterns: tuple[str, str]

    @classmethod
    def read(cls, path: str) -> Vocabulary:
        """Load a tokenizer file, rejecting options that would change the encoding."""
        spec = json.loads(Path(path).read_text(encoding="utf-8"))
        _require_plain_byte_bpe(spec)
        ids = spec["model"]["vocab"]
        added = {t["content"]: t["id"] for t in spec["added_tokens"]}
        non_printable = sorted(set(range(256)) - set(_PRINTABLE))
        char_to_byte = {chr(byte): byte for byte in _PRINTABLE}
        char_to_byte |= {chr(256 + i): byte for i, byte in enumerate(non_printable)}
        if not char_to_byte.keys() <= ids.keys():
            raise InputError("the vocabulary lacks a token for some bytes")

        token_bytes = [b""] * (max((ids | added).values()) + 1)
        for token, idx in (ids | added).items():
            is_bytes = char_to_byte.keys() >= set(token)
            token_bytes[idx] = (
                bytes(map(char_to_byte.get, token)) if is_bytes else token.encode()
            )
        origin = {ids[char]: (-1, -1, -1) for char in char_to_byte}
        vocabulary = cls(token_bytes, {}, origin, added, _word_patterns())
        pairs = (
            m.split(" ") if isinstance(m, str) else m for m in spec["model"]["merges"]
        )
        vocabulary._learn(
            (ids[left], ids[right], ids[left + right]) for left, right in pairs
        )
        return vocabulary

    def _learn(self, merges: Iterable[tuple[int, int, int]]) -> None:
        """Record the merge rank and source pair of each token that encoding can produce."""
        defined_tokens = set(self.origin)
        for rank, (left, right, token) in enumerate(merges):
            if left not in defined_tokens or right not in defined_tokens:
                raise InputError(
                    f"merge {rank} uses a token that no earlier merge makes"
                )
            if (
                left in self.origin
                and right in self.origin
                and self.compatible(left, right)
            ):
                self.origin[token] = (rank, left, right)
            self.merge_rank[left, right] = rank
            defined_tokens.add(token)

    def compatible(self, left: int, right: int) -> bool:
        """Return True if no merge crosses the boundary between two tokens.

        Their merges are undone in reverse order. The pair at the boundary must not have a merge
        that precedes the one just undone; on equal ranks, the leftmost merge applies first.
        """
        rank_limit = math.inf
        while self.merge_rank.get((left, right), math.inf) >= rank_limit:
            left_rank, _, left_tail = self.origin[left]
            right_rank, right_head, _ = self.origin[right]
            if left_rank > right_rank:
                rank_limit, left = left_rank, left_tail
            elif right_rank >= 0:
                rank_limit, right = right_rank + 1, right_head
            else:
                return True
        return False

    def encode_word(self, word: str) -> list[int]:
        """Encode one word as token ids, in time linear in its length."""
        if word in self.added:
            return [self.added[word]]
        byte_chars = word.encode().decode("latin-1")
        compatible = self._remembered_compatible
        last_ids = [None] * len(byte_chars)
        for end, (token, length) in self._automaton.iter(byte_chars):
            if last_ids[end] is None and (
                length > end or compatible(last_ids[end - length], token)
            ):
                last_ids[end] = token
        ids, end = [], len(byte_chars) - 1
        while end >= 0:
            ids.append(last_ids[end])
            end -= len(self.spellings[last_ids[end]])
        return ids[::-1]

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Encode each text as a list of token ids."""
        words = [pa.array(self._words(text.as_py()), pa.string()) for text in texts]
        ids = self._known_words.lookup(pa.concat_arrays(words))
        return arrays.concat_lists(ids, list(map(len, words)))

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """Decode each list of token ids to text."""
        flat = ids.flatten().fill_null(-1).to_numpy().astype(int)
        unknown_id = len(self.spellings)
        flat[(flat < 0) | (flat > unknown_id)] = unknown_id
        offsets = pa.array(
            arrays.offsets(ids.value_lengths().fill_null(0).to_numpy()), pa.int32()
        )
        joined = pc.binary_join(
            pa.ListArray.from_arrays(offsets, self._pieces.take(flat)), b""
        )
        return pa.array(
            [text.as_py().decode(errors="replace") for text in joined], pa.string()
        )

    def _words(self, text: str) -> list[str]:
        # Character classes compile to bitmaps only up to U+FFFF, so prefer the BMP-only pattern.
        pattern = self._word_finders[bool(_NON_BMP_CHAR.search(text))]
        words = []
        for i, part in enumerate(
            self._added_finder.split(text) if self.added else [text]
        ):
            words += [part] if i % 2 else pattern.findall(part)
        return words

    @cached_property
    def _automaton(self) -> ahocorasick.Automaton:
        automaton = ahocorasick.Automaton()
        for token in self.origin:
            token_bytes = self.spellings[token]
            automaton.add_word(token_bytes.decode("latin-1"), (token, len(token_bytes)))
        automaton.make_automaton()
        return automaton

    @cached_property
    def _remembered_compatible(self):
        return lru_cache(2**17)(self.compatible)

    @cached_property
    def _known_words(self) -> tasks.WordCache:
        return tasks.WordCache(
            lambda words: [*map(self.encode_word, words)], pa.list_(pa.int32())
        )

    @cached_property
    def _pieces(self) -> pa.Array:
        return pa.array([*self.spellings, b""], pa.binary())

    @cached_property
    def _word_finders(self) -> list[re.Pattern]:
        return list(map(re.compile, self.word_patterns))

    @cached_property
    def _added_finder(self) -> re.Pattern:
        longest_first = sorted(self.added, key=len, reverse=True)
        return re.compile(f"({'|'.join(map(re.escape, longest_first))})")


def _require_plain_byte_bpe(spec: dict) -> None:
    model = spec["model"]
    pre_tokenizer = spec.get("pre_tokenizer") or {}
    if model.get("type") != "BPE" or pre_tokenizer.get("type") != "ByteLevel":
        raise InputError("the tokenizer is not byte-level BPE")
    options = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    unsupported = [option for option in options if model.get(option)]
    unsupported += ["normalizer"] * bool(spec.get("normalizer"))
    unsupported += ["add_prefix_space"] * bool(pre_tokenizer.get("add_prefix_space"))
    unsupported += ["use_regex=false"] * (not pre_tokenizer.get("use_regex", True))
    for option in ("single_word", "lstrip", "rstrip"):
        unsupported += [option] * any(
            token.get(option) for token in spec["added_tokens"]
        )
    if unsupported:
        raise InputError(f"unsupported tokenizer options: {', '.join(unsupported)}")


@cache
def _word_patterns() -> tuple[str, str]:
    """Build pre-tokenization patterns for the Basic Multilingual Plane and for all of Unicode.

    Regex engines support different Unicode versions. The character classes are derived from the
    tokenizers library's engine so that recently added characters are split the same way.
    """
    bmp_ranges = {}
    all_ranges = dict.fromkeys(_CLASSES, "")
    for start in range(0, sys.maxunicode, _PLANE):
        plane = "".join(
            chr(code)
            for code in range(start, start + _PLANE)
            if code not in _SURROGATES
        )
        for name, char_class in _CLASSES.items():
            class_filter = tokenizers.normalizers.Replace(
                tokenizers.Regex(f"[^{char_class}]+"), ""
            )
            all_ranges[name] += _as_ranges(class_filter.normalize_str(plane))
        bmp_ranges = bmp_ranges or dict(all_ranges)
    return _WORD.format(**bmp_ranges), _WORD.format(**all_ranges)


def _as_ranges(characters: str) -> str:
    runs = groupby(enumerate(map(ord, characters)), lambda item: item[1] - item[0])
    codes = ([code for _, code in run] for _, run in runs)
    return "".join(rf"\U{run[0]:08x}-\U{run[-1]:08x}" for run in codes)
