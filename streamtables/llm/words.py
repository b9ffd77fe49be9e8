"""Word tables over Arrow text columns: every word's place and 64-bit code, without Python strings.

A text column arrives in a Python worker as one block of UTF-8 bytes.  Both kinds of word
used here end at ASCII bytes only, so a 256-entry table finds the words of all texts of
a block at once, and a polynomial over the bytes gives each word a code.  Equal words have
equal codes everywhere; different words share one with a chance of about 2**-64.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa

#: Texts are taken together until they hold this many bytes; one longer text is a block of its own.
BLOCK_BYTES = 1 << 20

_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)
_WINDOW = 0xD6E8FEB86659FD93


@dataclass(frozen=True)
class WordKind:
    """Which bytes belong to words, and the byte each one counts as."""

    inside: np.ndarray
    byte: np.ndarray


def _kind(inside, fold_case: bool) -> WordKind:
    byte = np.arange(256, dtype=np.uint8)
    if fold_case:
        byte[65:91] += 32
    return WordKind(np.array([inside(int(b)) for b in byte]), byte)


#: Whatever stands between ASCII white space, unchanged or with A-Z in lower case.
SPACED = _kind(lambda b: b != 0x20 and not 0x09 <= b <= 0x0D, fold_case=False)
SPACED_FOLDED = _kind(lambda b: b != 0x20 and not 0x09 <= b <= 0x0D, fold_case=True)
#: Runs of ASCII letters, digits and all other characters beyond ASCII, A-Z in lower case.
ALPHANUMERIC = _kind(lambda b: 0x30 <= b <= 0x39 or 0x61 <= b <= 0x7A or b >= 0x80, fold_case=True)


@cache
def _byte_codes() -> np.ndarray:
    return np.random.Generator(np.random.PCG64(7)).integers(1, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


_powers: dict[int, np.ndarray] = {}


def powers(base: int, n: int) -> np.ndarray:
    """``base**0 .. base**(n-1)`` modulo 2**64."""
    if base not in _powers or len(_powers[base]) < n:
        out = np.full(max(n, BLOCK_BYTES + 1), base, dtype=np.uint64)
        out[0] = 1
        np.cumprod(out, out=out)
        if n > 4 * BLOCK_BYTES:
            return out
        _powers[base] = out
    return _powers[base][:n]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit codes over all others (one-to-one)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def byte_sums(part: np.ndarray, kind: WordKind) -> np.ndarray:
    """Running sums over the bytes of a block, from which ``run_codes`` takes the code of any run."""
    sums, codes, power = np.zeros(len(part) + 1, np.uint64), _byte_codes()[kind.byte], powers(_BASE, len(part))
    # A piece at a time stays in the processor's cache.
    for lo in range(0, len(part), 1 << 15):
        hi = min(lo + (1 << 15), len(part))
        np.multiply(codes[part[lo:hi]], power[lo:hi], out=sums[lo + 1 : hi + 1])
    return np.cumsum(sums, out=sums)


def placed_codes(parts: np.ndarray, starts: np.ndarray, n: int) -> np.ndarray:
    """Codes of runs from their parts of the running sums (``n`` in all) and their starts."""
    return mix(parts * powers(_INVERSE, n)[starts])


def run_codes(sums: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Codes of the bytes ``starts .. ends - 1``; equal bytes have equal codes wherever they stand."""
    return placed_codes(sums[ends] - sums[starts], starts, len(sums))


@dataclass
class Block:
    """The words of rows ``first_row .. first_row + n_rows - 1`` of a batch.

    Word ``w`` is ``data[starts[w]:ends[w]]`` with code ``codes[w]``; row ``r`` of the
    block has the words ``bounds[r] .. bounds[r + 1] - 1``.
    """

    first_row: int
    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    codes: np.ndarray
    bounds: np.ndarray

    @property
    def n_rows(self) -> int:
        return len(self.bounds) - 1

    @property
    def n_words(self) -> np.ndarray:
        return np.diff(self.bounds)

    def rows_of_words(self) -> np.ndarray:
        return np.repeat(np.arange(self.n_rows), self.n_words)

    def words(self, first: int, last: int) -> list[bytes]:
        """Words ``first .. last - 1`` as they stand in the text."""
        return [self.data[s:e].tobytes() for s, e in zip(self.starts[first:last], self.ends[first:last], strict=True)]

    def windows(self, length: int) -> tuple[np.ndarray, np.ndarray]:
        """Codes of all runs of ``length`` words, by first word, and whether the run lies in one row."""
        n = len(self.codes) - length + 1
        if n <= 0:
            return np.empty(0, np.uint64), np.empty(0, bool)
        rows = self.rows_of_words()
        return window_codes(self.codes, length), rows[:n] == rows[length - 1 :]


def window_codes(codes: np.ndarray, length: int) -> np.ndarray:
    """Codes of all runs of ``length`` consecutive word codes."""
    n = len(codes) - length + 1
    if n <= 0:
        return np.empty(0, np.uint64)
    out, done, run, size = None, 0, codes, 1
    # Runs of 1, 2, 4, ... words, of which those in the binary form of ``length`` are joined.
    while True:
        if length & size:
            part = run[done : done + n]
            out = part.copy() if out is None else out * np.uint64(pow(_WINDOW, size, 1 << 64)) + part
            done += size
        if done == length:
            return mix(out)
        run = run[:-size] * np.uint64(pow(_WINDOW, size, 1 << 64)) + run[size:]
        size *= 2


def text_bytes(column: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of a text column and the offsets of its rows; null counts as empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.cast(pa.large_binary()).fill_null(b"")
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset : column.offset + len(column) + 1] if len(column) else np.zeros(1, np.int64)
    data = column.buffers()[2]
    return (np.frombuffer(data, np.uint8) if data is not None and data.size else np.empty(0, np.uint8)), offsets


def row_blocks(offsets: np.ndarray, n_bytes: int = BLOCK_BYTES) -> Iterator[tuple[int, int]]:
    """Ranges of rows that hold about ``n_bytes`` together; a longer row is a range of its own."""
    first = 0
    while first < len(offsets) - 1:
        last = int(np.searchsorted(offsets, offsets[first] + n_bytes, "right")) - 1
        last = min(max(last, first + 1), len(offsets) - 1)
        yield first, last
        first = last


def blocks(column: pa.Array | pa.ChunkedArray, kind: WordKind) -> Iterator[Block]:
    """The words of every row of a text column, block by block, each row in one block."""
    data, offsets = text_bytes(column)
    for first, last in row_blocks(offsets):
        at = offsets[first : last + 1] - offsets[first]
        part = data[offsets[first] : offsets[last]]
        inside = kind.inside[part]
        edges = at[:-1][at[:-1] < len(part)]
        before = np.empty(len(part) + 1, bool)
        before[0] = False
        before[1:] = inside
        after = before[1:].copy()
        before[edges] = False
        starts = np.flatnonzero(inside & ~before[:-1])
        after[:-1] = inside[1:]
        after[-1:] = False
        after[edges[edges > 0] - 1] = False
        ends = np.flatnonzero(inside & ~after) + 1
        codes = run_codes(byte_sums(part, kind), starts, ends)
        yield Block(first, part, starts, ends, codes, np.searchsorted(starts, at))
