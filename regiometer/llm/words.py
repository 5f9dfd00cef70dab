"""Vectorized word splitting and hashing for batches of text."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from regiometer.llm.arrays import explode_indices, mix64, lengths_to_offsets

# Lookup tables marking which byte values are part of a word.
NON_WHITESPACE_TABLE = bytes(not bytes([value]).isspace() for value in range(256))
NON_PUNCTUATION_TABLE = bytes(
    value > 127 or bytes([value]).isalnum() for value in range(256)
)

_LOW_BYTE_MASKS = np.array([256**n - 1 for n in range(9)], np.uint64)
_RADIX = np.uint64(0xD1342543DE82EF95)


@dataclass(frozen=True)
class WordSpans:
    """Byte offsets of the words in a batch of texts.

    Word `w` is `data[starts[w]:ends[w]]`. Text `t` starts at byte `bounds[t]`, is followed by one
    space, and contains `counts[t]` words beginning at word index `first[t]`.
    """

    data: bytes
    bounds: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray
    counts: np.ndarray

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word, computed over 8-byte blocks."""
        lengths = self.ends - self.starts
        word_idx, block_idx = explode_indices((lengths + 7) // 8)
        remaining = lengths[word_idx] - 8 * block_idx
        windows = np.ndarray(len(self.data), "<u8", self.data + bytes(8), strides=(1,))
        values = (
            windows[self.ends[word_idx] - remaining]
            & _LOW_BYTE_MASKS[np.minimum(remaining, 8)]
        )
        block_hashes = mix64(mix64(values) + remaining.astype(np.uint64))
        return mix64(np.add.reduceat(block_hashes, np.flatnonzero(block_idx == 0)))

    def spaced_hashes(self, padding: int) -> tuple[np.ndarray, np.ndarray]:
        """Return word hashes with `padding` zeros around each text, and each text's offset."""
        text_idx, position = explode_indices(self.counts)
        offsets = lengths_to_offsets(self.counts + padding) + padding
        padded = np.zeros(offsets[-1], np.uint64)
        padded[offsets[text_idx] + position] = self.hashes()
        return padded, offsets[:-1]


def split_words(texts: pa.Array, byte_table: bytes = NON_WHITESPACE_TABLE) -> WordSpans:
    """Split texts into maximal runs of bytes marked in `byte_table`. Null texts have no words."""
    encoded = texts.fill_null("").cast(pa.large_binary())
    data = b" ".join([*encoded.to_pylist(), b""])
    bounds = lengths_to_offsets(pc.binary_length(encoded).to_numpy() + 1)
    edges = np.flatnonzero(
        np.diff(np.frombuffer(data.translate(byte_table), bool), prepend=False)
    )
    starts = edges[::2].copy()
    ends = edges[1::2].copy()
    word_offsets = np.searchsorted(starts, bounds)
    return WordSpans(
        data, bounds, starts, ends, word_offsets[:-1], np.diff(word_offsets)
    )


def hash_ngrams(hashes: np.ndarray, n: int) -> np.ndarray:
    """Hash each sliding window of `n` consecutive hashes along the last axis."""
    ngram_count = max(hashes.shape[-1] - n + 1, 0)
    ngram_hashes = np.zeros((*hashes.shape[:-1], ngram_count), np.uint64)
    for offset in range(n):
        ngram_hashes *= _RADIX
        ngram_hashes += hashes[..., offset : offset + ngram_count]
    return mix64(ngram_hashes)
