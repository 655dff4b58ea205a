"""Tokenize documents with the tokenizers library and cut the long ones to a context length."""

from __future__ import annotations

import json
import os
import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from scorewright.errors import InputError
from scorewright.llm import arrays, frames, tasks

# The steps of a tokenizer with word ends, which drops white space and never looks across it.
_SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
_WORDWISE_NORMALIZERS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
]
_WORDWISE_SPLITTERS = [
    {
        "type": "Split",
        "pattern": {"Regex": _SPLIT},
        "behavior": "Removed",
        "invert": True,
    },
    {
        "type": "ByteLevel",
        "add_prefix_space": False,
        "trim_offsets": True,
        "use_regex": False,
    },
]

# Within Latin-1, normalising only lower-cases, and all versions of Unicode agree on the classes.
_BEYOND_LATIN = "[^!-~À-ÿ]"
_LATIN_SPLIT = re.compile(
    _SPLIT.replace(r"\p{L}", "a-zß-öø-ÿ").replace(r"\p{N}", "0-9")
)

_TOKEN_IDS_TYPE = pa.list_(pa.uint32())


def tokenize_pieces(
    docs: DataFrame,
    tokenizer_file: str,
    capacity: int,
    end_id: int,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Each document's ids and then ``end_id``, cut only if they exceed ``capacity``.

    One row per piece: ``doc_id``, ``piece`` from 0, ``start`` in the document, ``length``, and
    ``ids`` as little-endian unsigned 32-bit numbers. All pieces of a document but the last are
    full. A null or empty text is one piece of the end id. Every row is a document, also if it is
    repeated or has a null id. Other columns are ignored.
    """
    if capacity < 1:
        raise InputError("capacity must be positive")
    encoder = _Encoder(Path(tokenizer_file).read_text(encoding="utf-8"))
    shared = docs.sparkSession.sparkContext.broadcast(encoder)

    def cut(batches: tasks.Batches) -> Iterator[list]:
        for batch in batches:
            sizes = pc.binary_length(batch["text"]).to_numpy()
            for part in tasks.slice_by_size(sizes, tasks.CHUNK_BYTES):
                rows, *columns = _split_into_pieces(
                    shared.value.encode(batch["text"][part]), capacity, end_id
                )
                yield [batch["doc_id"][part].take(rows), *columns]

    rows = docs.select(
        frames.as_column(id_col).cast("long"), frames.to_valid_text(text_col)
    )
    schema = "doc_id long, piece int, start long, length long, ids binary"
    return tasks.map_batches(rows.toDF("doc_id", "text"), cut, schema)


def _split_into_pieces(encoded: pa.ListArray, capacity: int, end_id: int) -> tuple:
    sizes = encoded.value_lengths().to_numpy().astype(np.int64)
    ids = np.insert(encoded.flatten().to_numpy(), np.cumsum(sizes), end_id).astype(
        "<u4"
    )
    rows, piece = arrays.expand_counts(sizes // capacity + 1)
    lengths = np.minimum(sizes[rows] + 1 - piece * capacity, capacity)
    bounds = (arrays.offsets(lengths) * ids.itemsize).astype(np.int32)
    buffers = [None, pa.py_buffer(bounds), pa.py_buffer(ids)]
    contents = pa.Array.from_buffers(pa.binary(), len(rows), buffers)
    return rows, piece, piece * capacity, lengths, contents


@dataclass
class _Encoder:
    """Where a tokenizer treats every word on its own, each worker encodes a word only once."""

    definition: str

    def encode(self, texts: pa.Array) -> pa.ListArray:
        if not self._is_wordwise:
            return pa.array(self._encode_each(texts.to_pylist()), _TOKEN_IDS_TYPE)
        words = pc.ascii_split_whitespace(texts)
        ids = self._known_words.lookup(words.flatten())
        return arrays.concat_lists(ids, words.value_lengths().to_numpy())

    def _encode_each(self, texts: list[str]) -> list[list[int]]:
        encodings = self._tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return [encoding.ids for encoding in encodings]

    def _encode_words(self, words: list[str]) -> pa.Array:
        """Latin words go straight to the model, since the general steps before it cost far more."""
        ids, bounds = [], [0]
        tokenize = self._tokenizer.model.tokenize
        is_unusual = self._unusual_finder.search
        for word in words:
            if is_unusual(word):
                ids += self._encode_each([word])[0]
            else:
                for part in _LATIN_SPLIT.findall(word.lower()):
                    spelled = (
                        part if part.isascii() else part.translate(self._byte_spellings)
                    )
                    ids += [token.id for token in tokenize(spelled)]
            bounds.append(len(ids))
        return pa.ListArray.from_arrays(
            np.array(bounds, np.int32), np.array(ids, np.uint32)
        )

    @cached_property
    def _unusual_finder(self) -> re.Pattern:
        added = self._tokenizer.get_added_tokens_decoder().values()
        options = [
            _BEYOND_LATIN,
            *(f"(?i:{re.escape(token.content)})" for token in added),
        ]
        return re.compile("|".join(options))

    @cached_property
    def _byte_spellings(self) -> list[str]:
        spell = self._tokenizer.pre_tokenizer[1].pre_tokenize_str
        return [spell(chr(code))[0][0] for code in range(256)]

    @cached_property
    def _is_wordwise(self) -> bool:
        spec = json.loads(self.definition)
        return (
            (spec["normalizer"] or {}).get("normalizers") == _WORDWISE_NORMALIZERS
            and (spec["pre_tokenizer"] or {}).get("pretokenizers")
            == _WORDWISE_SPLITTERS
            and not any(
                re.search(r"\s", token["content"]) for token in spec["added_tokens"]
            )
            and not spec["model"].get("dropout")
        )

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # A task has one core.
        tokenizer = Tokenizer.from_str(self.definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    @cached_property
    def _known_words(self) -> tasks.WordCache:
        return tasks.WordCache(self._encode_words, _TOKEN_IDS_TYPE)
