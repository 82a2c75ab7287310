"""Tokenize texts with the ``tokenizers`` library, caching the token ids of each distinct word.

A byte-level BPE tokenizer pre-tokenizes text with a fixed regex and encodes each piece independently. Texts can
therefore be split wherever that regex is guaranteed to split, and the token ids cached per piece. Other tokenizer
types receive whole texts. In both cases the ids are identical to the library's output.
"""

from __future__ import annotations

import json
from itertools import chain

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from scrubline.llm.arrays import to_bytes_array, unflatten_strings, flatten_strings

# Overhead per cache entry (two objects and a dict slot), on top of the bytes of the piece and its token ids.
_ENTRY_BYTES = 120
MAX_MEMORY_BYTES = 200 << 20

_PIECES_PER_CALL = 128


class Encoder:
    """A tokenizer loaded from a JSON string. It adds no special tokens and never truncates or pads.

    The cache is limited to ``memory_bytes`` (default ``MAX_MEMORY_BYTES``). A smaller cache is slower but produces the
    same ids.
    """

    def __init__(self, tokenizer_json: str, memory_bytes: int | None = None) -> None:
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._by_piece = _supports_safe_splitting(json.loads(tokenizer_json))
        # In a byte-level vocabulary, each character of a token represents one byte.
        vocabulary = self._tokenizer.get_vocab()
        self._token_bytes = np.zeros(max(vocabulary.values()) + 1, np.int64)
        self._token_bytes[list(vocabulary.values())] = list(map(len, vocabulary))
        self._memory: dict[bytes, bytes] = {}
        self._memory_bytes = 0
        self._most_bytes = MAX_MEMORY_BYTES if memory_bytes is None else memory_bytes

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the token count per text."""
        if not self._by_piece:
            return self._ask_library(texts)
        data, offsets = flatten_strings(texts)
        is_split_point = _find_safe_split_points(data)
        is_split_point[offsets] = True
        split_points = np.flatnonzero(is_split_point)
        pieces = unflatten_strings(data, split_points).dictionary_encode()
        packed, packed_offsets = flatten_strings(
            self._packed_ids(pieces.dictionary).take(pieces.indices)
        )
        return (
            packed.view(np.uint32),
            np.diff(packed_offsets[np.searchsorted(split_points, offsets)]) // 4,
        )

    def _packed_ids(self, pieces: pa.Array) -> pa.Array:
        """Return the packed token ids of each distinct piece, encoding and storing any cache misses."""
        if self._memory_bytes > self._most_bytes:
            self._forget_newer_half()
        keys = to_bytes_array(pieces)
        cached = pa.array(list(map(self._memory.get, keys)), pa.large_binary())
        misses = np.flatnonzero(cached.is_null().to_numpy(zero_copy_only=False))
        if not len(misses):
            return cached
        uncached = pieces.take(misses)
        encoded = self._encode_pieces(uncached)
        self._memory.update(zip(keys[misses], to_bytes_array(encoded)))
        self._memory_bytes += (
            uncached.total_values_length
            + encoded.total_values_length
            + _ENTRY_BYTES * len(misses)
        )
        indices = np.arange(len(cached))
        indices[misses] = len(cached) + np.arange(len(misses))
        return pa.concat_arrays([cached, encoded]).take(indices)

    def _forget_newer_half(self) -> None:
        """Shrink the cache to half its limit. Evicts newest first, since frequent pieces tend to be cached early."""
        while self._memory_bytes > self._most_bytes // 2:
            self._memory_bytes -= sum(map(len, self._memory.popitem())) + _ENTRY_BYTES

    def _encode_pieces(self, pieces: pa.Array) -> pa.Array:
        """Encode pieces in batches joined at safe split points, then map ids back to pieces by token byte length."""
        data, offsets = flatten_strings(pieces)
        is_batch_boundary = ~_find_safe_split_points(data)[offsets]
        is_batch_boundary[::_PIECES_PER_CALL] = True
        ids, _ = self._ask_library(
            unflatten_strings(data, offsets[is_batch_boundary]).view(pa.large_string())
        )
        return unflatten_strings(
            ids,
            4
            * np.searchsorted(np.cumsum(self._token_bytes[ids]), offsets, side="right"),
        )

    def _ask_library(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        # Encode one text per call so the library only uses the single core allocated to the task.
        encode = self._tokenizer.encode_batch_fast
        ids = [
            encode([text], add_special_tokens=False)[0].ids
            for text in texts.to_pylist()
        ]
        return np.fromiter(chain.from_iterable(ids), np.uint32), np.fromiter(
            map(len, ids), np.int64
        )


def _find_safe_split_points(data: np.ndarray) -> np.ndarray:
    """Return a mask over UTF-8 byte offsets (end included) marking where the byte-level regex is guaranteed to split.

    It splits where whitespace begins, and where a period or comma follows an ASCII letter.
    """
    before, after = data[:-1], data[1:]
    is_split_point = np.zeros(len(data) + 1, bool)
    starts_whitespace = ((after == ord(" ")) | (after == ord("\n"))) & (
        before > ord(" ")
    )
    starts_punctuation = ((after == ord(".")) | (after == ord(","))) & (
        (before | 0x20) - np.uint8(ord("a")) < 26
    )
    is_split_point[1:-1] = starts_whitespace | starts_punctuation
    # Non-ASCII whitespace has the lead byte C2, E1, E2 or E3, so never split after a character with one of these.
    is_split_point[2:] &= data[:-1] != 0xC2
    is_split_point[3:] &= data[:-2] - np.uint8(0xE1) > 2
    return is_split_point


def _supports_safe_splitting(config: dict) -> bool:
    """Return whether a tokenizer is plain byte-level BPE with no added token that a safe split could affect."""
    pre_tokenizer = config["pre_tokenizer"] or {}
    model = config["model"]
    added_tokens_are_safe = all(
        token["content"].isascii()
        and token["content"].split() == [token["content"]]
        and not (
            token["lstrip"]
            or token["rstrip"]
            or token["single_word"]
            or {".", ","} & set(token["content"])
        )
        for token in config["added_tokens"]
    )
    return (
        (pre_tokenizer.get("type"), model.get("type")) == ("ByteLevel", "BPE")
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
        and not config["normalizer"]
        and not any(
            model.get(option)
            for option in ("dropout", "continuing_subword_prefix", "end_of_word_suffix")
        )
        and sum(len(token) == 1 for token in model["vocab"]) == 256
        and added_tokens_are_safe
    )
