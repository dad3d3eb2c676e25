"""Vectorised fingerprints of words and word n-grams over Arrow string columns.

A word is a maximal run of bytes other than the six ASCII white-space
characters, so the rules here equal the regular expression
``[^\\x20\\x09-\\x0D]+`` on code points.  Words are hashed from one running
polynomial sum over the text's bytes, which costs a few NumPy passes instead
of one Python step per word.  Fingerprints are 64 bits wide and depend only
on the bytes, so every executor computes the same value.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

# Bytes handled at once. The temporary arrays take about 40 bytes for each.
PIECE_BYTES = 1 << 19

_ODD = 0x9E3779B97F4A7C15
_SPACE = np.zeros(256, bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits (a bijection)."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def byte_values(fold_case: bool) -> np.ndarray:
    """A well-spread 64-bit value for each byte; upper-case A-Z takes its lower-case value if asked."""
    codes = np.arange(256, dtype=np.uint64)
    if fold_case:
        codes[65:91] += np.uint64(32)
    return mix((codes + np.uint64(1)) * np.uint64(_ODD))


class Powers:
    """Powers of an odd base modulo 2**64 and of its inverse, grown when a longer piece comes."""

    def __init__(self, base: int = 0xD1342543DE82EF95) -> None:
        self.base, self.inverse = base, pow(base, -1, 1 << 64)
        self.up = self.down = np.ones(1, np.uint64)

    def upto(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(self.up) < n:
            steps = np.full(max(n, PIECE_BYTES + 1), self.base, np.uint64)
            steps[0] = 1
            self.up = np.multiply.accumulate(steps)
            steps[1:] = self.inverse
            self.down = np.multiply.accumulate(steps)
        return self.up[:n], self.down[:n]


_POWERS = Powers()
_VALUES = {fold: byte_values(fold) for fold in (False, True)}


def text_bytes(column: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """The column's UTF-8 bytes end to end, and the offset of each row (one more than rows); null is empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.cast(pa.large_binary()).fill_null(b"")
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    _, offsets, values = column.buffers()
    at = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(values, np.uint8)[at[0] : at[-1]] if values is not None else np.zeros(0, np.uint8)
    return data, at - at[0]


def _pieces(data: np.ndarray, offsets: np.ndarray) -> Iterator[tuple[int, int]]:
    """Ranges of about PIECE_BYTES that end at a row's end or at white space, so no word is cut."""
    start, end = 0, len(data)
    while start < end:
        cut = start + PIECE_BYTES
        if cut >= end:
            cut = end
        else:
            row_end = int(offsets[np.searchsorted(offsets, cut)])
            if row_end > cut + PIECE_BYTES:
                while cut < row_end:
                    found = np.flatnonzero(_SPACE[data[cut : min(cut + PIECE_BYTES, row_end)]])
                    if len(found):
                        cut += int(found[0])
                        break
                    cut = min(cut + PIECE_BYTES, row_end)
            else:
                cut = row_end
        yield start, cut
        start = cut


def word_hashes(data: np.ndarray, offsets: np.ndarray, fold_case: bool = True) -> tuple[np.ndarray, np.ndarray]:
    """The fingerprint of every word in order, and for each row the index of its first word (one more than rows)."""
    hashes, begins = [], []
    row_starts = offsets[:-1][offsets[:-1] < offsets[1:]]
    for lo, hi in _pieces(data, offsets):
        part = data[lo:hi]
        inside = ~_SPACE[part]
        first = inside.copy()
        first[1:] &= ~inside[:-1]
        rows = row_starts[np.searchsorted(row_starts, lo) : np.searchsorted(row_starts, hi)] - lo
        first[rows] = inside[rows]
        last = inside.copy()
        last[:-1] &= ~inside[1:] | first[1:]
        starts, ends = np.flatnonzero(first), np.flatnonzero(last)
        up, down = _POWERS.upto(len(part))
        total = np.cumsum(_VALUES[fold_case][part] * up, dtype=np.uint64)
        value = (total[ends] - np.where(starts > 0, total[starts - 1], np.uint64(0))) * down[starts]
        hashes.append(mix(value + (ends - starts).astype(np.uint64)))
        begins.append(starts + lo)
    if not hashes:
        return np.zeros(0, np.uint64), np.zeros(len(offsets), np.int64)
    return np.concatenate(hashes), np.searchsorted(np.concatenate(begins), offsets)


def ngram_hashes(words: np.ndarray, n: int) -> np.ndarray:
    """The fingerprint of the n words from each index on; only the first len(words) - n + 1 exist."""
    count = max(0, len(words) - n + 1)
    total = np.zeros(count, np.uint64)
    for i in range(n):
        total = total * np.uint64(_ODD) + words[i : i + count]
    return mix(total)


def shingle_sets(words: np.ndarray, first_word: np.ndarray, n: int) -> Iterator[np.ndarray]:
    """For each row its distinct n-word shingles, sorted; with fewer words the whole sequence is the only one."""
    grams = ngram_hashes(words, n)
    for lo, hi in zip(first_word[:-1].tolist(), first_word[1:].tolist()):
        if hi - lo >= n:
            yield np.unique(grams[lo : hi - n + 1])
        elif hi > lo:
            yield ngram_hashes(words[lo:hi], hi - lo) ^ np.uint64(hi - lo)
        else:
            yield grams[:0]
