"""Find benchmark passages in training documents with a broadcast set of their n-grams."""

from __future__ import annotations

from collections import defaultdict
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from streamtables.llm import words
from streamtables.llm.arrow import add_columns

#: A benchmark is sent to the executors in blocks of about this many bytes of text.
BLOCK_BYTES = 32 << 20
_FILTER_BITS = 20


@dataclass
class Grams:
    """The windows of one length from benchmark items."""

    length: int
    codes: np.ndarray
    text: list[bytes]
    items: list[list[str]]
    seen: np.ndarray = field(init=False)

    def __post_init__(self) -> None:
        self.seen = np.zeros(1 << _FILTER_BITS, bool)
        self.seen[self.codes & np.uint64(len(self.seen) - 1)] = True

    def find(self, block: words.Block) -> tuple[np.ndarray, np.ndarray]:
        """First words and gram numbers of all verified occurrences in a block."""
        codes, whole = block.windows(self.length)
        at = np.flatnonzero(self.seen[codes & np.uint64(len(self.seen) - 1)] & whole)
        gram = np.minimum(np.searchsorted(self.codes, codes[at]), len(self.codes) - 1)
        hit = self.codes[gram] == codes[at]
        at, gram = at[hit], gram[hit]
        true = [b" ".join(block.words(a, a + self.length)).lower() == self.text[g] for a, g in zip(at, gram, strict=True)]
        keep = np.array(true, bool)
        return at[keep], gram[keep]


def benchmark_grams(item_ids: list[str], texts: list[str | None], length: int) -> list[Grams]:
    """All windows of ``length`` words of every item; a shorter item is one window of its own length."""
    found: dict[int, dict[int, tuple[bytes, set[str]]]] = defaultdict(dict)
    for block in words.blocks(pa.array(texts, pa.string()), words.ALPHANUMERIC):
        for row in range(block.n_rows):
            first, last = block.bounds[row], block.bounds[row + 1]
            if first == last:
                continue
            size = int(min(length, last - first))
            codes = words.window_codes(block.codes[first:last], size)
            item = block.words(first, last)
            for k, code in enumerate(codes.tolist()):
                found[size].setdefault(code, (b" ".join(item[k : k + size]).lower(), set()))[1].add(item_ids[block.first_row + row])
    out = []
    for size, grams in sorted(found.items()):
        codes = sorted(grams)
        out.append(Grams(size, np.array(codes, np.uint64), [grams[c][0] for c in codes], [sorted(grams[c][1]) for c in codes]))
    return out


def _scan(text: pa.Array, spans: pa.Array | None, items: pa.Array | None, grams: list[Grams]) -> list[pa.Array]:
    """Words, covered words, spans and items of each text, with those found by earlier blocks."""
    n_words, n_hit = np.zeros(len(text), np.int64), np.zeros(len(text), np.int64)
    out_spans: list[list] = [[] for _ in range(len(text))]
    out_items: list[list] = [[] for _ in range(len(text))] if items is None else [x or [] for x in items.to_pylist()]
    earlier = None if spans is None else spans.to_pylist()
    for block in words.blocks(text, words.ALPHANUMERIC):
        rows = slice(block.first_row, block.first_row + block.n_rows)
        edge = np.zeros(len(block.codes) + 1, np.int64)
        named: dict[int, set[str]] = defaultdict(set)
        for g in grams:
            at, gram = g.find(block)
            edge[at] += 1
            edge[at + g.length] -= 1
            for row, k in zip((np.searchsorted(block.bounds, at, "right") - 1).tolist(), gram.tolist(), strict=True):
                named[row].update(g.items[k])
        for row in range(block.n_rows) if earlier else ():
            for s in earlier[block.first_row + row] or ():
                edge[block.bounds[row] + s["first"]] += 1
                edge[block.bounds[row] + s["last"] + 1] -= 1
        covered = np.cumsum(edge[:-1]) > 0
        total = np.concatenate([[0], np.cumsum(covered)])
        n_words[rows], n_hit[rows] = block.n_words, total[block.bounds[1:]] - total[block.bounds[:-1]]
        for row in np.flatnonzero(n_hit[rows]).tolist():
            first, last = block.bounds[row], block.bounds[row + 1]
            turns = np.flatnonzero(np.diff(np.concatenate([[0], covered[first:last], [0]]).astype(np.int8)))
            out_spans[block.first_row + row] = [{"first": a, "last": b - 1} for a, b in turns.reshape(-1, 2).tolist()]
        for row, found in named.items():
            out_items[block.first_row + row] = sorted(found.union(out_items[block.first_row + row]))
    span = pa.list_(pa.struct([("first", pa.int32()), ("last", pa.int32())]))
    return [pa.array(n_words), pa.array(n_hit), pa.array(out_spans, span), pa.array(out_items, pa.list_(pa.string()))]


def find_leaks(docs: DataFrame, benchmark: DataFrame, text: str = "text", item: str = "item_id", length: int = 10) -> DataFrame:
    """Mark the words of each document that stand in a benchmark window of ``length`` words.

    Words are runs of letters and digits without regard to the case of A-Z.  An item with
    fewer words is one window.  Hits found by code are verified word by word.  Adds
    ``n_words``, ``n_hit`` (words inside any hit), ``hit_spans`` (first and last word of
    each stretch of hits) and ``hit_items`` (ids as text, sorted); they replace columns of
    the same name.  Null and empty texts have no words, and items without words or with a
    null id match nothing.

    The benchmark is read to the driver in blocks of ``BLOCK_BYTES``, each broadcast by
    itself, so its size is not limited by memory; the documents are read once.
    """
    spark = docs.sparkSession
    items = benchmark.select(F.col(item).cast("string").alias("item"), F.col("text").alias("text")).dropna()
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    n_blocks = size // BLOCK_BYTES + 1
    at = docs.columns.index(text)
    found = docs
    for k in range(n_blocks):
        rows = items.filter(F.pmod(F.xxhash64("item"), F.lit(n_blocks)) == k).collect()
        sent = spark.sparkContext.broadcast(benchmark_grams([r["item"] for r in rows], [r["text"] for r in rows], length))

        def compute(batch: pa.RecordBatch, sent=sent, later=k > 0) -> list[pa.Array]:
            before = [batch.column("hit_spans"), batch.column("hit_items")] if later else [None, None]
            return _scan(batch.column(batch.schema.get_field_index(text) if later else at), *before, sent.value)

        found = add_columns(found, "n_words long, n_hit long, hit_spans array<struct<first:int,last:int>>, hit_items array<string>", compute)
    return found
