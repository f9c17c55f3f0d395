"""Flat byte and word representations of a batch of texts, with span and n-gram hashing."""

import numpy as np
import pyarrow as pa

from quayside.llm.arrays import GOLDEN_RATIO_64, sizes_to_bounds, mix64, expand_groups

# Whitespace is the space and the five control characters from tab to carriage return.
# A word is a run of non-whitespace characters.
SPACE = r"[\x20\x09-\x0D]"
WORD = r"[^\x20\x09-\x0D]+"

_LOW_BYTE_MASKS = np.array(
    [(1 << 8 * num_bytes) - 1 for num_bytes in range(9)], np.uint64
)


class Bytes:
    """The concatenated UTF-8 bytes of a batch of texts. Text ``i`` spans bytes ``bounds[i]:bounds[i + 1]``."""

    def __init__(self, texts: pa.Array):
        texts = texts.cast(pa.large_binary()).fill_null(b"")
        _, offsets, data = texts.buffers()
        offsets = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
        self.data = np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]]
        self.bounds = offsets - offsets[0]

    def symbols(self) -> np.ndarray:
        return self.data

    def slices(self, starts: np.ndarray, ends: np.ndarray) -> pa.Array:
        """Return the bytes of each ``[start, end)`` range."""
        raw = self.data.tobytes()
        return pa.array(
            [raw[start:end] for start, end in zip(starts.tolist(), ends.tolist())],
            pa.binary(),
        )


class Words:
    """The words of a batch of texts. Text ``i`` spans words ``bounds[i]:bounds[i + 1]``."""

    def __init__(self, texts: pa.Array):
        self.bytes = Bytes(texts)
        is_word_byte = self.word_bytes(self.bytes.data)
        continues_word = np.zeros(len(is_word_byte) + 1, bool)
        continues_word[1:-1] = is_word_byte[1:] & is_word_byte[:-1]
        continues_word[self.bytes.bounds] = False
        self.starts = np.flatnonzero(is_word_byte & ~continues_word[:-1])
        self.ends = np.flatnonzero(is_word_byte & ~continues_word[1:]) + 1
        self.bounds = np.searchsorted(self.starts, self.bytes.bounds)

    @staticmethod
    def word_bytes(data: np.ndarray) -> np.ndarray:
        """Return a boolean mask of the bytes that belong to a word."""
        return (data != 0x20) & ((data < 0x09) | (data > 0x0D))

    def symbols(self) -> np.ndarray:
        """Return a 64-bit hash of each word."""
        return span_hashes(self.bytes.data, self.starts, self.ends - self.starts)

    def slices(self, starts: np.ndarray, ends: np.ndarray) -> pa.Array:
        """Return the bytes of each ``[start, end)`` word range, including the whitespace between words."""
        return self.bytes.slices(self.starts[starts], self.ends[ends - 1])


def span_hashes(
    data: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Return a 64-bit hash of each span's full contents, read in 8-byte chunks."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    uint64_view = np.ndarray(len(data) + 1, "<u8", padded, strides=(1,))
    hashes = (
        mix64(uint64_view[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)])
        + lengths.astype(np.uint64) * GOLDEN_RATIO_64
    )
    long_spans = np.flatnonzero(lengths > 8)
    if len(long_spans):
        extra_chunk_counts = (lengths[long_spans] - 1) // 8
        span_idx, chunk_idx = expand_groups(extra_chunk_counts)
        span_idx = long_spans[span_idx]
        offsets = 8 * (chunk_idx + 1)
        chunks = (
            uint64_view[starts[span_idx] + offsets]
            & _LOW_BYTE_MASKS[np.minimum(lengths[span_idx] - offsets, 8)]
        )
        hashes[long_spans] += np.add.reduceat(
            mix64(chunks ^ mix64(offsets.astype(np.uint64))),
            sizes_to_bounds(extra_chunk_counts)[:-1],
        )
    return hashes


def ngram_hashes(symbols: np.ndarray, ngram_size: int) -> np.ndarray:
    """Return a 64-bit hash of every n-gram of ``ngram_size`` symbols. Each pass doubles the width a hash covers."""
    hashes, width = symbols.astype(np.uint64), 1
    while width < ngram_size:
        step = min(width, ngram_size - width)
        combined = hashes[:-step] * np.uint64(pow(int(GOLDEN_RATIO_64), width, 1 << 64))
        combined ^= combined >> 29
        combined += hashes[step:]
        hashes, width = combined, width + step
    return mix64(hashes)
