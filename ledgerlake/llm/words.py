"""Splitting whole text columns into words, a batch of texts at a time.

Tasks that need every word of every text work on byte arrays: a table of 256
entries says which bytes belong to words, so a batch is split without a loop
over its texts.  Letters A-Z are lower-cased, other characters stay as they are.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_BYTES = np.arange(256)
LOWER = np.where((_BYTES >= 65) & (_BYTES <= 90), _BYTES + 32, _BYTES).astype(np.uint8)
#: Words are what stands between spaces, tabs, line feeds and the like.
SPACED = ~((_BYTES == 0x20) | ((_BYTES >= 0x09) & (_BYTES <= 0x0D)))
#: Words are runs of digits, letters and characters beyond ASCII.
LETTERED = (((_BYTES >= 0x30) & (_BYTES <= 0x39)) | ((_BYTES >= 0x41) & (_BYTES <= 0x5A))
            | ((_BYTES >= 0x61) & (_BYTES <= 0x7A)) | (_BYTES >= 0x80))

#: Text is worked on in pieces of about so many bytes; a longer text is one piece.
PIECE_BYTES = 4_000_000

_BASE = np.uint64(0x9E3779B97F4A7C15)
_BASE_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))
_SCATTER = np.random.default_rng(7).integers(1, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


@dataclass
class Words:
    """Words of several texts: ``data[start[i]:end[i]]`` is word i, and the
    words of text t are ``first[t]`` up to ``first[t + 1]``.  ``data`` is
    lower-cased, and each text is followed by a line feed; ``at`` holds where
    each text begins in it."""

    data: np.ndarray
    start: np.ndarray
    end: np.ndarray
    first: np.ndarray
    at: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    def text_of(self) -> np.ndarray:
        """The text that each word belongs to."""
        return np.repeat(np.arange(len(self.first) - 1), self.counts)

    def hashes(self) -> np.ndarray:
        """A 64-bit number for each word, equal for equal words."""
        if not len(self.start):
            return np.zeros(0, np.uint64)
        powers = np.full(len(self.data) + 1, _BASE, np.uint64)
        powers[0] = 1
        np.multiply.accumulate(powers, out=powers)
        sums = np.zeros(len(self.data) + 1, np.uint64)
        np.cumsum(_SCATTER[self.data] * powers[:-1], out=sums[1:])
        inverse = np.full(len(self.data) + 1, _BASE_INVERSE, np.uint64)
        inverse[0] = 1
        np.multiply.accumulate(inverse, out=inverse)
        return mixed((sums[self.end] - sums[self.start]) * inverse[self.start])

    def word(self, i: int) -> bytes:
        return self.data[self.start[i]:self.end[i]].tobytes()


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit numbers so that low bits depend on high ones."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def split_words(texts: pa.Array | pa.ChunkedArray, is_word: np.ndarray = SPACED) -> Words:
    """Words of each text; a null text has none."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    ended = pc.binary_join_element_wise(pc.fill_null(texts.cast(pa.large_string()), ""),
                                        pa.scalar("\n", pa.large_string()), pa.scalar("", pa.large_string()))
    _, offsets, data = ended.buffers()
    at = np.frombuffer(offsets, np.int64)[ended.offset:ended.offset + len(ended) + 1]
    raw = np.frombuffer(data, np.uint8)[at[0]:at[-1]] if len(ended) else np.zeros(0, np.uint8)
    at = at - at[0]
    inside = np.zeros(len(raw) + 1, bool)
    inside[1:] = is_word[raw]
    edges = np.flatnonzero(inside[1:] != inside[:-1])
    start, end = edges[0::2], edges[1::2]
    return Words(LOWER[raw], start, end, np.searchsorted(start, at), at)


def pieces(batches: Iterator[pa.RecordBatch], column: str = "text",
           piece_bytes: int = PIECE_BYTES) -> Iterator[pa.RecordBatch]:
    """The rows of the batches in pieces of about ``piece_bytes`` of text."""
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
        part = np.cumsum(sizes.astype(np.int64)) // piece_bytes
        cuts = [0, *(np.flatnonzero(np.diff(part)) + 1).tolist(), batch.num_rows]
        for a, b in zip(cuts, cuts[1:]):
            if b > a:
                yield batch.slice(a, b - a)
