"""Arrow text columns as flat byte arrays, so that word work runs in NumPy instead of Python strings.

White space is the ASCII set ``[\\x20\\x09-\\x0D]`` everywhere here; a word is a run of other bytes.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Texts are taken in slices of about this many bytes, which bounds the memory of the arrays below.
SLICE_BYTES = 2_000_000


def mix(x: np.ndarray) -> np.ndarray:
    """The splitmix64 finaliser: spreads every input bit over all output bits."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


BYTE_CODES = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15))
WORD_BYTES = np.ones(256, bool)
WORD_BYTES[[9, 10, 11, 12, 13, 32]] = False
#: Letters, and the bytes of all characters beyond ASCII.
LETTER_BYTES = np.zeros(256, bool)
LETTER_BYTES[[*range(65, 91), *range(97, 123), *range(128, 256)]] = True
LOWER_BYTES = np.arange(256, dtype=np.uint8)
LOWER_BYTES[65:91] += 32
_STEP = np.uint64(0xD6E8FEB86659FD93)
_WHITE_SPACE = re.compile(rb"[ \t-\r]")


def slices(batch: pa.RecordBatch, column: str = "text", size: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Consecutive rows of ``batch`` with about ``size`` text bytes each; a longer text comes alone."""
    lengths = np.asarray(pc.fill_null(pc.binary_length(batch[column]), 0), dtype=np.int64)
    start, held = 0, 0
    for row, length in enumerate(lengths):
        if held and held + length > size:
            yield batch.slice(start, row - start)
            start, held = row, 0
        held += int(length)
    if start < batch.num_rows:
        yield batch.slice(start)


def pieces(column: pa.Array, size: int = SLICE_BYTES) -> Iterator[pa.Array]:
    """The words of one long text in parts of about ``size`` bytes, cut at white space."""
    data = text_bytes(column)[0]
    start = 0
    while start < len(data):
        gap = _WHITE_SPACE.search(data, start + size)
        end = gap.start() if gap else len(data)
        if WORD_BYTES[data[start:end]].any():
            yield pa.array([data[start:end].tobytes()], pa.string())
        start = end


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts and the n + 1 offsets of their ends; a null text has no bytes."""
    column = pc.fill_null(column, "").cast(pa.large_string())
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset : column.offset + len(column) + 1]
    data = column.buffers()[2]
    whole = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return whole[offsets[0] : offsets[-1]], offsets - offsets[0]


@dataclass
class Words:
    """Words of several texts: byte starts and ends, and ``rows``, the n + 1 word offsets of the texts."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    rows: np.ndarray

    @classmethod
    def of(cls, column: pa.Array, inside_bytes: np.ndarray = WORD_BYTES) -> Words:
        """The runs of ``inside_bytes`` in each text."""
        data, offsets = text_bytes(column)
        if not len(data):
            none = np.zeros(0, np.int64)
            return cls(data, none, none, np.zeros(len(offsets), np.int64))
        inside = inside_bytes[data]
        first, last = inside.copy(), inside.copy()
        first[1:] &= ~inside[:-1]
        last[:-1] &= ~inside[1:]
        edges = offsets[:-1][np.diff(offsets) > 0]
        first[edges] = inside[edges]
        edges = offsets[1:][np.diff(offsets) > 0] - 1
        last[edges] = inside[edges]
        starts = np.flatnonzero(first)
        return cls(data, starts, np.flatnonzero(last) + 1, np.searchsorted(starts, offsets))

    def hashes(self, lower: bool = True) -> np.ndarray:
        """A 64-bit hash of each word, by default with A-Z lower-cased."""
        return self.span_hashes(self.starts, self.ends, lower)

    def span_hashes(self, starts: np.ndarray, ends: np.ndarray, lower: bool = True) -> np.ndarray:
        """A 64-bit hash of each non-empty byte span."""
        if not len(starts):
            return np.zeros(0, np.uint64)
        lengths = ends - starts
        firsts = np.cumsum(lengths) - lengths
        within = np.arange(int(lengths.sum())) - np.repeat(firsts, lengths)
        powers = np.cumprod(np.full(int(lengths.max()), _STEP, np.uint64))
        values = self.data[within + np.repeat(starts, lengths)]
        codes = BYTE_CODES[LOWER_BYTES] if lower else BYTE_CODES
        return mix(np.add.reduceat(codes[values] * powers[within], firsts))
