"""Encode texts as token ids using a byte-level BPE tokenizer in the ``tokenizers`` library's JSON format.

With such a tokenizer, no token spans a word and the space or punctuation mark that follows it. A batch of texts can
therefore be split at those boundaries, so that each distinct word is tokenized only once.
"""

import json
import os
from collections.abc import Iterator
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from quayside.llm.arrays import sizes_to_bounds, iter_row_ranges
from quayside.llm.units import Bytes

_PUNCTUATION = "\n!,.:;?"
_IS_PUNCTUATION = np.isin(np.arange(256), list(_PUNCTUATION.encode()))
_WORDS_PER_STRING = 256
_BYTES_PER_CALL = 1 << 16


def read_tokenizer(filename: str, directory: str | None = None) -> str:
    """Read and validate a local tokenizer definition. ``directory`` defaults to ``$TOKENIZER_DIR``."""
    tokenizer_json = Path(directory or os.environ["TOKENIZER_DIR"], filename).read_text(
        encoding="utf-8"
    )
    config = json.loads(tokenizer_json)
    pre_tokenizer = config["pre_tokenizer"] or {}
    splits_words = pre_tokenizer.get("type") == "ByteLevel" and pre_tokenizer.get(
        "use_regex", True
    )
    has_cross_word_tokens = any(
        set(token["content"]) & {" ", *_PUNCTUATION}
        or token["lstrip"]
        or token["rstrip"]
        for token in config["added_tokens"]
    )
    if (
        not splits_words
        or pre_tokenizer["add_prefix_space"]
        or config["normalizer"]
        or has_cross_word_tokens
    ):
        raise ValueError(f"{filename} is not a plain byte-level tokenizer")
    return tokenizer_json


class Encoder:
    """Produces the same token ids as tokenizing each full text, without special tokens, padding or truncation."""

    def __init__(self, tokenizer_json: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_padding()
        self._tokenizer.no_truncation()
        # Words are already deduplicated, so the library's word cache would never be hit.
        self._tokenizer.model._resize_cache(0)

        vocabulary = self._tokenizer.get_vocab()
        self._token_bytes = np.zeros(max(vocabulary.values()) + 1, np.int64)
        self._token_bytes[list(vocabulary.values())] = list(map(len, vocabulary))
        for token_id, token in self._tokenizer.get_added_tokens_decoder().items():
            self._token_bytes[token_id] = len(token.content.encode())

    def encode(self, texts: pa.Array) -> Iterator[tuple[slice, np.ndarray, np.ndarray]]:
        """Yield the row slice, flattened token ids and per-text token bounds for each chunk of texts."""
        row_ranges = list(iter_row_ranges(texts))
        words = []
        word_bounds = []
        for rows in row_ranges:
            chunk = Bytes(texts[rows])
            is_boundary = _token_boundaries(chunk.data)
            is_boundary[chunk.bounds] = True
            split_points = np.flatnonzero(is_boundary)
            words.append(_to_string_array(chunk.data, split_points))
            word_bounds.append(np.searchsorted(split_points, chunk.bounds))

        encoded = (
            pa.chunked_array(words, pa.large_string())
            .combine_chunks()
            .dictionary_encode()
        )
        word_tokens = [
            self._tokenize(encoded.dictionary[rows])
            for rows in iter_row_ranges(encoded.dictionary, _BYTES_PER_CALL)
        ]
        word_tokens = pa.chunked_array(
            word_tokens, pa.large_list(pa.uint32())
        ).combine_chunks()
        for rows, bounds, word_offset in zip(
            row_ranges, word_bounds, sizes_to_bounds(list(map(len, words)))
        ):
            token_ids = word_tokens.take(encoded.indices.slice(word_offset, bounds[-1]))
            yield rows, token_ids.flatten().to_numpy(), sizes_to_bounds(
                pc.list_value_length(token_ids).to_numpy()
            )[bounds]

    def _tokenize(self, words: pa.Array) -> pa.Array:
        """Return each word's token ids. Words separated by a token boundary are concatenated to reduce calls."""
        word_bytes = Bytes(words)
        needs_split = ~_token_boundaries(word_bytes.data)[word_bytes.bounds]
        needs_split[::_WORDS_PER_STRING] = True
        strings = _to_string_array(
            word_bytes.data, word_bytes.bounds[needs_split]
        ).to_pylist()
        encodings = self._tokenizer.encode_batch_fast(strings, add_special_tokens=False)
        token_ids = np.fromiter(
            chain.from_iterable(encoding.ids for encoding in encodings), np.uint32
        )
        byte_offsets = sizes_to_bounds(self._token_bytes[token_ids])
        if byte_offsets[-1] != len(word_bytes.data):
            raise ValueError("the tokenizer lacks a token for some byte")
        return pa.LargeListArray.from_arrays(
            np.searchsorted(byte_offsets, word_bytes.bounds), token_ids
        )


def _token_boundaries(data: np.ndarray) -> np.ndarray:
    """Return a mask of spaces that follow printable ASCII or U+00C0 to U+07FF, and punctuation that follows a-z."""
    is_boundary = np.zeros(len(data) + 1, bool)
    after_printable = (data[1:-1] > 0x20) & (data[1:-1] < 0x7F)
    after_two_byte = (data[:-2] >= 0xC3) & (data[:-2] <= 0xDF)
    is_boundary[2:-1] = (data[2:] == 0x20) & (after_printable | after_two_byte)
    is_boundary[1:-1] |= (
        _IS_PUNCTUATION[data[1:]] & (data[:-1] >= ord("a")) & (data[:-1] <= ord("z"))
    )
    return is_boundary


def _to_string_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    return pa.LargeStringArray.from_buffers(
        len(offsets) - 1, pa.py_buffer(offsets), pa.py_buffer(data)
    )
