"""Keep one of each set of nearly equal lines, found by MinHash over character shingles."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from streamtables.llm import tables, words
from streamtables.llm.arrow import Batches, add_columns, map_batches
from streamtables.llm.components import connected_components
from streamtables.llm.set_links import links_between, with_hubs

#: So many lines with one key are all compared with each other.
_FEW = 4
#: About so many characters are hashed at a time.
_CACHED = 1 << 17


def _lines(text: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """Lines with a word, block by block: first row, bytes, row, line number, start and end.

    White space at both ends of a line doesn't count.
    """
    data, offsets = words.text_bytes(text)
    for first, last in words.row_blocks(offsets):
        part, at = data[offsets[first] : offsets[last]], offsets[first : last + 1] - offsets[first]
        breaks = np.flatnonzero(part == 0x0A)
        starts = np.unique(np.concatenate([at[:-1], breaks + 1]))
        starts = starts[starts < len(part)]
        row = np.searchsorted(at, starts, "right") - 1
        number = np.arange(len(starts)) - np.searchsorted(starts, at[row])
        inside = np.flatnonzero(words.SPACED.inside[part])
        ends = np.append(starts[1:], len(part))
        lo, hi = np.searchsorted(inside, starts), np.searchsorted(inside, ends)
        full = hi > lo
        yield first, part, row[full], number[full], inside[lo[full]], inside[hi[full] - 1] + 1


def _shingle_codes(part: np.ndarray, starts: np.ndarray, ends: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Codes of all runs of ``size`` characters of each line, and where each line's codes begin.

    A shorter line is one run.
    """
    sums = words.byte_sums(part, words.SPACED)
    chars = np.append(np.flatnonzero((part & 0xC0) != 0x80), len(part))
    lo, hi = np.searchsorted(chars, starts), np.searchsorted(chars, ends)
    count = np.maximum(hi - lo - size + 1, 1)
    begin = np.cumsum(count) - count
    at = np.repeat(lo - begin, count) + np.arange(count.sum())
    end = chars[np.minimum(at + size, np.repeat(hi, count))]
    return words.run_codes(sums, chars[at], end), begin


def _band_keys(part: np.ndarray, sums: np.ndarray, starts: np.ndarray, ends: np.ndarray, shingle: int, bands: int, rows: int) -> np.ndarray:
    """One key for each line and band, from the least of the line's shingles under ``rows`` orders.

    Lines stand in the order of the text.  They are taken a few at a time, so that their codes
    stay in the processor's cache under all orders.
    """
    random = np.random.Generator(np.random.PCG64(11))
    orders = [random.integers(1, 1 << 31, 2, dtype=np.uint32) for _ in range(bands * rows)]
    least = np.empty((len(orders), len(starts)), np.uint32)
    chars = np.append(np.flatnonzero((part & 0xC0) != 0x80), len(part))
    lo, hi = np.searchsorted(chars, starts), np.searchsorted(chars, ends)
    first = 0
    while first < len(starts):
        last = max(first + 1, int(np.searchsorted(hi, lo[first] + _CACHED, "right")))
        at = chars[lo[first] : hi[last - 1] + 1]
        begin, end = lo[first:last] - lo[first], hi[first:last] - lo[first]
        upto, run = sums[at], np.zeros(len(at), np.uint64)
        # A run from every character on; those that leave their line are not used.
        run[: max(len(at) - shingle, 0)] = upto[shingle:] - upto[:-shingle]
        short = end - begin < shingle
        run[begin[short]] = upto[end[short]] - upto[begin[short]]
        codes = (words.placed_codes(run, at, len(sums)) >> np.uint64(32)).astype(np.uint32)
        used = np.stack([begin, np.maximum(end - shingle, begin) + 1], axis=1).ravel()
        mixed = np.empty_like(codes)
        for order, (factor, shift) in enumerate(orders):
            np.multiply(codes, factor * np.uint32(2) + np.uint32(1), out=mixed)
            np.bitwise_xor(mixed, shift, out=mixed)
            least[order, first:last] = np.minimum.reduceat(mixed, used)[::2]
        first = last
    out = np.empty((bands, len(starts)), np.uint64)
    for band in range(bands):
        key = np.full(len(starts), band + 1, np.uint64)
        for found in least[band * rows : (band + 1) * rows]:
            key = words.mix(key + found)
        out[band] = key
    return out


def _different_lines(part: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Codes, starts and ends of the lines of a block, equal ones once, and the block's running sums."""
    sums = words.byte_sums(part, words.SPACED)
    codes = words.run_codes(sums, starts, ends)
    at = np.sort(np.unique(codes, return_index=True)[1])
    return codes[at], starts[at], ends[at], sums


def _links(batches: Batches) -> Batches:
    """From rows sorted by key, pairs of lines to compare.

    Up to ``_FEW`` lines with one key are all paired.  Of more, each further line is paired with
    the one before and the first; every line of such a key is also paired with itself, and only
    these pairs name their key.
    """
    key, code, place, head = np.empty(0, np.int64), np.empty(0, np.int64), 0, 0
    for batch in batches:
        if not batch.num_rows:
            continue
        known = len(key)
        key = np.append(key, batch.column(0).to_numpy(zero_copy_only=False))
        code = np.append(code, batch.column(1).to_numpy(zero_copy_only=False))
        other = np.concatenate([[True], (key[1:] != key[:-1]) | (code[1:] != code[:-1])])
        key, code = key[other], code[other]
        first = np.maximum.accumulate(np.where(np.concatenate([[True], key[1:] != key[:-1]]), np.arange(len(key)), 0))
        heads, places = code[first], np.arange(len(key)) - first
        if known:
            heads[first == 0] = head
            places[first == 0] += place
        at = np.arange(known, len(key))
        few, more, fifth = at[places[at] < _FEW], at[places[at] >= _FEW], at[places[at] == _FEW]
        pairs = [(few[places[few] >= k], k) for k in range(1, _FEW)] + [(more, 1)]
        crowded = np.concatenate([more, *(fifth - k for k in range(1, _FEW + 1))])
        left = np.concatenate([*(code[i] for i, _ in pairs), code[more], code[crowded]])
        right = np.concatenate([*(code[i - k] for i, k in pairs), heads[more], code[crowded]])
        named = np.arange(len(left)) >= len(left) - len(crowded)
        keys = np.concatenate([np.zeros(len(left) - len(crowded), np.int64), key[crowded]])
        # The last rows go on top of the next batch, where their key may continue.
        kept = max(0, len(key) - _FEW)
        key, code, place, head = key[kept:], code[kept:], places[kept], heads[kept]
        yield pa.RecordBatch.from_arrays([pa.array(np.maximum(left, right)), pa.array(np.minimum(left, right)), pa.array(keys, mask=~named)], names=["a", "b", "key"])


def _shingle_sets(text: pa.Array, shingle: int) -> np.ndarray:
    """Distinct shingles of all texts, sorted: 14 bits for the row, then 50 of the code."""
    data, offsets = words.text_bytes(text)
    part, at = data[offsets[0] : offsets[-1]], offsets - offsets[0]
    codes, begin = _shingle_codes(part, at[:-1], at[1:], shingle)
    row = np.repeat(np.arange(len(text), dtype=np.uint64), np.diff(np.append(begin, len(codes))))
    found = np.sort((codes >> np.uint64(14)) | (row << np.uint64(50)))
    return found[np.concatenate([[True], found[1:] != found[:-1]])] if len(found) else found


def similarities(a: pa.Array, b: pa.Array, shingle: int) -> np.ndarray:
    """Jaccard similarity of the shingle sets of each pair of lines."""
    out = [np.empty(0)]
    for lo in range(0, len(a), 256):
        n = min(256, len(a) - lo)
        x, y = (_shingle_sets(side.slice(lo, n), shingle) for side in (a, b))
        both = np.sort(np.concatenate([x, y]))
        shared = both[1:][both[1:] == both[:-1]]
        count = lambda found, n=n: np.bincount((found >> np.uint64(50)).astype(np.int64), minlength=n)
        out.append(count(shared) / (count(x) + count(y) - count(shared)))
    return np.concatenate(out)


def _links_in_crowds(crowded: DataFrame, lines: DataFrame, links: DataFrame, shingle: int, min_similarity: float) -> DataFrame:
    """Links between lines of crowded keys that ``links`` do not tie yet.

    Lines that are not tied to the hub of a key are compared with all others of that key.
    """
    def sets(batch: pa.RecordBatch) -> list[pa.Array]:
        out: list[bytes] = []
        for lo in range(0, batch.num_rows, 1024):
            n = min(1024, batch.num_rows - lo)
            found = _shingle_sets(batch.column(1).slice(lo, n), shingle)
            edges = np.searchsorted(found >> np.uint64(50), np.arange(n + 1, dtype=np.uint64))
            codes = found & np.uint64((1 << 50) - 1)
            out += [codes[x:y].tobytes() for x, y in zip(edges[:-1], edges[1:], strict=True)]
        return [pa.array(out, pa.binary())]

    members = crowded.select("key", F.col("a").alias("node"), F.lit(0).alias("n_shingles"))
    met = members.groupBy("key").agg(F.count(F.lit(1)).alias("n"))
    others = members.join(met, "key").groupBy("node").agg(F.sum("n").alias("others"))
    placed = tables.store(with_hubs(members, others), "crowded-lines")
    codes = add_columns(lines.join(others, F.col("code") == F.col("node"), "left_semi"), "shingles binary", sets)
    codes = tables.store(codes.select(F.col("code").alias("node"), "shingles"), "line-shingles")
    return links_between(placed, connected_components(links), codes, round(100 * min_similarity)).toDF("a", "b")


def near_lines(docs: DataFrame, text: str, shingle: int, min_similarity: float, bands: int, rows: int) -> DataFrame:
    """Links (``a``, ``b``) between codes of different lines that are similar enough.

    Lines that share the key of a band are candidates.  If only a few share it, all are
    compared.  If many do, each is compared with its neighbour and with the first line, which
    ties most copies with few comparisons; then those that are still apart from the rest are
    compared with all lines of the key.
    """
    def keys(batches: Batches) -> Batches:
        for batch in batches:
            for _, part, _, _, starts, ends in _lines(batch.column(0)):
                code, starts, ends, sums = _different_lines(part, starts, ends)
                found = _band_keys(part, sums, starts, ends, shingle, bands, rows)
                yield pa.RecordBatch.from_arrays([pa.array(found.ravel().view(np.int64)), pa.array(np.tile(code, bands).view(np.int64))], names=["key", "code"])

    def texts(batches: Batches) -> Batches:
        for batch in batches:
            for _, part, _, _, starts, ends in _lines(batch.column(0)):
                code, starts, ends, _ = _different_lines(part, starts, ends)
                body = [part[s:e].tobytes() for s, e in zip(starts.tolist(), ends.tolist(), strict=True)]
                yield pa.RecordBatch.from_arrays([pa.array(code.view(np.int64)), pa.array(body, pa.binary()).cast(pa.string())], names=["code", "line"])

    def verify(batches: Batches) -> Batches:
        for batch in batches:
            yield batch.select(["a", "b"]).filter(pa.array(similarities(batch.column(2), batch.column(3), shingle) >= min_similarity))

    body = docs.select(F.col(text).alias("text"))
    # Order within a key differs by band, so each band compares other pairs.
    order = F.xxhash64("key", "code")
    dealt = map_batches(body, keys, "key long, code long").repartition("key").sortWithinPartitions("key", order)
    pairs = map_batches(dealt, _links, "a long, b long, key long")
    pairs = tables.store(pairs.distinct(), "line-pairs")
    wanted = pairs.select("a").union(pairs.select("b")).toDF("wanted").distinct()
    lines = map_batches(body, texts, "code long, line string").join(wanted, F.col("code") == F.col("wanted"), "left_semi")
    lines = tables.store(lines.groupBy("code").agg(F.first("line").alias("line")), "line-texts")

    def similar(pairs: DataFrame) -> DataFrame:
        sides = pairs.join(lines.toDF("a", "line_a"), "a").join(lines.toDF("b", "line_b"), "b").select("a", "b", "line_a", "line_b")
        return tables.store(map_batches(sides, verify, "a long, b long"), "line-links")

    links = similar(pairs.filter("key IS NULL AND a <> b"))
    crowded = pairs.filter("key IS NOT NULL")
    if crowded.isEmpty():
        return links
    return links.union(tables.store(_links_in_crowds(crowded, lines, links, shingle, min_similarity), "crowded-links"))


def drop_near_lines(
    docs: DataFrame, key: str = "doc_id", text: str = "text", shingle: int = 7, min_similarity: float = 0.8, bands: int = 8, rows: int = 4,
) -> DataFrame:
    """For each document, which lines repeat an earlier line exactly or nearly.

    Lines are equal or linked if their sets of ``shingle`` characters have a Jaccard similarity
    of ``min_similarity`` or more; links of links count.  Of each such set the first line (by
    smallest key, then line number) stays.  White space around a line doesn't count, and lines
    without a word are never dropped.

    Returns one row per key: ``key`` (under its own name), ``n_lines`` (lines with a word),
    ``n_dropped`` and ``dropped`` (their line numbers from 0, sorted), to be used with
    ``without_lines``.  Null and empty texts have no lines.  Rows that share a key count as
    copies of one document.
    """
    def places(batches: Batches) -> Batches:
        for batch in batches:
            for first, part, row, number, starts, ends in _lines(batch.column(1)):
                code = words.run_codes(words.byte_sums(part, words.SPACED), starts, ends)
                yield pa.RecordBatch.from_arrays([batch.column(0).take(pa.array(row + first)), pa.array(number.astype(np.int32)), pa.array(code.view(np.int64))], names=["key", "line", "code"])

    narrow = docs.select(F.col(key).alias("key"), F.col(text).alias("text"))
    found = tables.store(map_batches(narrow, places, f"key {narrow.schema['key'].dataType.simpleString()}, line int, code long"), "line-places")
    roots = connected_components(near_lines(docs, text, shingle, min_similarity, bands, rows))
    earliest = found.groupBy("code").agg(F.min(F.struct("key", "line")).alias("place"))
    placed = tables.store(earliest.join(roots, F.col("code") == F.col("node"), "left").select("code", "place", F.coalesce("root", "code").alias("set")), "line-sets")
    kept = placed.groupBy("set").agg(F.min("place").alias("kept"))
    first = placed.join(kept, "set").select(F.col("code").alias("of"), "kept")
    judged = found.join(first, F.col("code") == F.col("of")).withColumn("later", ~F.struct("key", "line").eqNullSafe(F.col("kept")))
    counts = judged.groupBy("key").agg(
        F.countDistinct("line").alias("n_lines"), F.sort_array(F.collect_set(F.when(F.col("later"), F.col("line")))).alias("dropped"),
    ).withColumnRenamed("key", "of")
    empty = F.array().cast("array<int>")
    return narrow.select("key").distinct().join(counts, F.col("key").eqNullSafe(F.col("of")), "left").select(
        F.col("key").alias(key), F.coalesce("n_lines", F.lit(0)).cast("long").alias("n_lines"),
        F.coalesce(F.size(F.coalesce("dropped", empty)), F.lit(0)).cast("long").alias("n_dropped"), F.coalesce("dropped", empty).alias("dropped"),
    )


def without_lines(text: Column, dropped: Column) -> Column:
    """``text`` without the lines whose numbers are in ``dropped``."""
    return F.array_join(F.filter(F.split(text, "\n"), lambda _, i: ~F.array_contains(dropped, i)), "\n")
