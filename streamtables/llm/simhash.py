"""Near copies by SimHash: fingerprints, links within a few bits, and their components."""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from streamtables.llm import tables, words
from streamtables.llm.arrow import Batches, add_columns, map_batches
from streamtables.llm.components import connected_components

_SEED = 42
#: Each byte value as eight bytes of 0 or 1, its lowest bit first.
_SPREAD = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little").view(np.uint64).ravel()


def _majority(codes: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """For each range of codes, the bits set in more than half of them."""
    sizes = np.diff(bounds)
    out = np.zeros(len(sizes), np.uint64)
    full = np.flatnonzero(sizes)
    if not len(full):
        return out
    # Bytes hold sums of up to 255 codes, so longer ranges are cut into pieces first.
    pieces = -(-sizes[full] // 255)
    first = np.cumsum(pieces) - pieces
    starts = np.repeat(bounds[full], pieces) + 255 * (np.arange(pieces.sum()) - np.repeat(first, pieces))
    sums = np.add.reduceat(_SPREAD[codes.view(np.uint8).reshape(-1, 8)], starts, axis=0).view(np.uint8)
    counts = np.add.reduceat(sums.astype(np.int64), first, axis=0)
    out[full] = np.packbits(2 * counts > sizes[full][:, None], axis=1, bitorder="little").view(np.uint64).ravel()
    return out


def fingerprints_of(text: pa.Array, shingle: int) -> np.ndarray:
    """64-bit SimHash of each text, over runs of ``shingle`` words joined by single spaces."""
    data, offsets = words.text_bytes(text)
    out = np.zeros(len(text), np.uint64)
    digest = xxhash.xxh64_intdigest
    for first, last in words.row_blocks(offsets):
        codes: list[int] = []
        bounds = [0]
        for row in range(first, last):
            found = data[offsets[row] : offsets[row + 1]].tobytes().lower().split()
            if len(found) > shingle:
                codes += [digest(b" ".join(run), _SEED) for run in zip(*(found[k:] for k in range(shingle)), strict=False)]
            elif found:
                codes.append(digest(b" ".join(found), _SEED))
            bounds.append(len(codes))
        out[first:last] = _majority(np.array(codes, np.uint64), np.array(bounds))
    return out


def add_fingerprint(docs: DataFrame, text: str = "text", shingle: int = 3) -> DataFrame:
    """Add ``simhash``, the fingerprint as a signed long; 0 for a text without words or null."""
    at = docs.columns.index(text)
    return add_columns(docs, "simhash long", lambda batch: [pa.array(fingerprints_of(batch.column(at), shingle).view(np.int64))])


def _masks(max_bits: int, blocks: int) -> list[int]:
    """Bit masks of all choices of ``blocks - max_bits`` out of ``blocks`` blocks of 64 bits.

    Two fingerprints that differ in at most ``max_bits`` bits agree under one of them.
    """
    edges = [round(64 * k / blocks) for k in range(blocks + 1)]
    parts = [(1 << hi) - (1 << lo) for lo, hi in zip(edges, edges[1:], strict=False)]
    return [sum(chosen) for chosen in combinations(parts, blocks - max_bits)]


class _Forest:
    """Union-find over numbered rows, joined many pairs at a time."""

    def __init__(self, n: int) -> None:
        self.root = np.arange(n)

    def join(self, a: np.ndarray, b: np.ndarray) -> None:
        while len(a):
            ra, rb = self.root[a], self.root[b]
            apart = ra != rb
            a, b, ra, rb = a[apart], b[apart], ra[apart], rb[apart]
            np.minimum.at(self.root, np.maximum(ra, rb), np.minimum(ra, rb))
            while not np.array_equal(up := self.root[self.root], self.root):
                self.root = up


def _link_large(codes: np.ndarray, free: int, max_bits: int, forest: _Forest, base: int) -> None:
    """Join the rows of one large group, whose sorted codes differ in the bits of ``free`` only."""
    n = len(codes)
    bits = [1 << k for k in range(64) if free >> k & 1]
    flips = sum(1 for k in range(1, max_bits + 1) for _ in combinations(bits, k))
    if n <= 16 * flips:
        step = max(1, (1 << 21) // n)
        for lo in range(0, n, step):
            i, j = np.nonzero(np.bitwise_count(codes[lo : lo + step, None] ^ codes[None, lo:]) <= max_bits)
            forest.join(i + lo + base, j + lo + base)
        return
    # Looking up every code within reach takes time in proportion to the group.
    for k in range(1, max_bits + 1):
        for chosen in combinations(bits, k):
            near = codes ^ np.uint64(sum(chosen))
            at = np.minimum(np.searchsorted(codes, near), n - 1)
            hit = np.flatnonzero(codes[at] == near)
            forest.join(hit + base, at[hit] + base)


def _link_groups(mask: np.ndarray, key: np.ndarray, codes: np.ndarray, masks: list[int], max_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Links that join all near codes of each group; groups and codes are sorted."""
    n = len(codes)
    forest = _Forest(n)
    starts = np.flatnonzero(np.concatenate([[True], (mask[1:] != mask[:-1]) | (key[1:] != key[:-1])]))
    sizes = np.diff(np.append(starts, n))
    group = np.repeat(np.arange(len(starts)), sizes)
    small = np.repeat(sizes <= 64, sizes)
    for lag in range(1, int(min(64, sizes.max()))):
        i = np.flatnonzero((group[lag:] == group[:-lag]) & small[lag:])
        near = np.bitwise_count(codes[i] ^ codes[i + lag]) <= max_bits
        forest.join(i[near], i[near] + lag)
    for g in np.flatnonzero(sizes > 64):
        lo = starts[g]
        _link_large(codes[lo : lo + sizes[g]], ~masks[mask[lo]] & (2**64 - 1), max_bits, forest, lo)
    linked = np.flatnonzero(forest.root != np.arange(n))
    return codes[linked], codes[forest.root[linked]]


def near_links(fingerprints: DataFrame, max_bits: int = 3, blocks: int = 6) -> DataFrame:
    """Links (``a``, ``b``) that connect all fingerprints within ``max_bits`` bits of each other.

    ``fingerprints`` has one column of distinct longs.  They are cut into ``blocks`` blocks;
    a close pair agrees in at least ``blocks - max_bits`` of them, so fingerprints meet under
    every such choice and are compared there bit by bit.  A group of n near copies gives n - 1
    links, not all its pairs.  More blocks mean smaller groups and more rows to shuffle.
    """
    masks = _masks(max_bits, blocks)
    signed = [m - (1 << 64) if m >> 63 else m for m in masks]
    name = fingerprints.columns[0]
    keyed = fingerprints.select(
        F.posexplode(F.array(*(F.col(name).bitwiseAND(F.lit(m)) for m in signed))).alias("mask", "key"), F.col(name).alias("code"),
    )
    # Flipping the sign bit sorts longs as unsigned numbers.
    dealt = keyed.withColumn("place", F.col("code").bitwiseXOR(F.lit(-(1 << 63)))).repartition("mask", "key").sortWithinPartitions("mask", "key", "place").drop("place")

    def link(batches: Batches) -> Batches:
        held: list[tuple[np.ndarray, ...]] = []

        def flush(parts: list[tuple[np.ndarray, ...]]) -> pa.RecordBatch:
            a, b = _link_groups(*(np.concatenate(x) for x in zip(*parts, strict=True)), masks, max_bits)
            return pa.RecordBatch.from_arrays([pa.array(a.view(np.int64)), pa.array(b.view(np.int64))], names=["a", "b"])

        for batch in batches:
            if not batch.num_rows:
                continue
            part = tuple(batch.column(k).to_numpy(zero_copy_only=False) for k in range(3))
            part = (part[0], part[1], part[2].view(np.uint64))
            # The last group may go on in the next batch.
            last = np.flatnonzero((part[0] != part[0][-1]) | (part[1] != part[1][-1]))
            cut = last[-1] + 1 if len(last) else 0
            if cut or (held and (held[-1][0][-1], held[-1][1][-1]) != (part[0][0], part[1][0])):
                yield flush([*held, tuple(x[:cut] for x in part)])
                held = []
            held.append(tuple(x[cut:] for x in part))
        if held:
            yield flush(held)

    return map_batches(dealt, link, "a long, b long")


def near_copies(marked: DataFrame, key: str = "doc_id", max_bits: int = 3) -> DataFrame:
    """Add ``component_id``, the smallest key among all near copies of a document.

    ``marked`` is a stored result of ``add_fingerprint``.  Documents are linked if their
    fingerprints differ in at most ``max_bits`` bits, and links of links count.  Texts
    without words (and null) have fingerprint 0 and are linked like any others.  Rows with a
    null key take part, but name a component only if it has no other key.  A column
    ``component_id`` in the input is replaced; repeated rows stay.
    """
    prints = tables.store(marked.groupBy("simhash").agg(F.min(F.col(key)).alias("smallest")), "fingerprints")
    roots = connected_components(near_links(prints.select("simhash"), max_bits))
    placed = prints.join(roots, prints["simhash"] == roots["node"], "left").select("simhash", "smallest", F.coalesce("root", "simhash").alias("root"))
    placed = tables.store(placed, "fingerprint-roots")
    least = placed.groupBy("root").agg(F.min("smallest").alias("component"))
    of = placed.join(least, "root").select("simhash", "component")
    joined = tables.packed(marked, code=marked["simhash"]).join(of, F.col("code") == F.col("simhash"))
    return tables.with_results(joined, "row", component_id=F.col("component"))
