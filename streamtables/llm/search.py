"""Ranked lexical search over an inverted index in segments, part term-at-a-time and part document-at-a-time."""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from streamtables.llm import words
from streamtables.llm.arrow import Batches, map_batches

#: A segment of the index holds documents with about this many bytes of text; a longer text is a segment of its own.
SEGMENT_BYTES = 8 << 20
#: How to store an index: Parquet keeps a row group in memory while it writes or reads it, so each holds one segment.
STORE_OPTIONS = {"parquet.block.row.count.limit": "1"}
#: Queries are sent to the executors in blocks of about this many bytes of text.
QUERY_BYTES = 4 << 20
#: A query's shortest lists are summed up first, as long as they hold no more postings than this share of the segment's documents.
SHORT_SHARE = 0.25

_POSTINGS = "n_docs long, n_terms long, length array<int>, term array<long>, first array<int>, doc array<int>, tf array<int>"


class _Segment:
    """Collects documents until they are written as one row of the index."""

    def __init__(self) -> None:
        self.keys: list[pa.Array] = []
        self.lengths: list[np.ndarray] = []
        self.codes: list[np.ndarray] = []
        self.n_bytes = 0

    def add(self, keys: pa.Array, block: words.Block) -> None:
        self.keys.append(keys)
        self.lengths.append(block.n_words)
        self.codes.append(block.codes)
        self.n_bytes += len(block.data)

    def row(self) -> list[pa.Array]:
        """Postings of the documents, by term and then document."""
        length, codes = np.concatenate(self.lengths), np.concatenate(self.codes)
        order = np.argsort(codes, kind="stable")
        codes, docs = codes[order], np.repeat(np.arange(len(length), dtype=np.int32), length)[order]
        new_term = np.ones(len(codes), bool)
        new_term[1:] = codes[1:] != codes[:-1]
        new = new_term.copy()
        new[1:] |= docs[1:] != docs[:-1]
        at = np.flatnonzero(new)
        terms = np.flatnonzero(new_term)
        first = np.append(np.searchsorted(at, terms), len(at)).astype(np.int32)
        lists = (length.astype(np.int32), codes[terms].view(np.int64), first, docs[at], np.diff(np.append(at, len(codes))).astype(np.int32))
        keys = pa.concat_arrays(self.keys)
        return [
            pa.ListArray.from_arrays(pa.array([0, len(keys)], pa.int32()), keys), pa.array([np.count_nonzero(length)]), pa.array([len(codes)]),
            *(pa.ListArray.from_arrays(pa.array([0, len(x)], pa.int32()), pa.array(x)) for x in lists),
        ]


def index_documents(docs: DataFrame, text: str = "text", key: str = "doc_id") -> DataFrame:
    """An inverted index of all documents, one row for each segment of them.

    Terms are runs of letters and digits without regard to the case of A-Z.  Only the key
    and the text are read.  Null and empty texts have no terms, and rows that share a key
    are documents of their own.  Store the result with ``STORE_OPTIONS`` before searching it.
    """
    schema = f"key array<{docs.schema[key].dataType.simpleString()}>, {_POSTINGS}"
    names = ["key", *(c.split()[0] for c in _POSTINGS.split(", "))]

    def build(batches: Batches) -> Batches:
        segment = _Segment()
        for batch in batches:
            for block in words.blocks(batch.column(1), words.ALPHANUMERIC):
                segment.add(batch.column(0).slice(block.first_row, block.n_rows), block)
                if segment.n_bytes >= SEGMENT_BYTES:
                    yield pa.RecordBatch.from_arrays(segment.row(), names=names)
                    segment = _Segment()
        if segment.keys:
            yield pa.RecordBatch.from_arrays(segment.row(), names=names)

    return map_batches(docs.select(F.col(key).alias("key"), F.col(text).alias("text")), build, schema)


@dataclass
class Queries:
    """Distinct terms of a block of queries, sorted, and each query's terms by their number."""

    items: list
    terms: np.ndarray
    of_item: list[np.ndarray]


def _read_queries(rows: list) -> Queries:
    """Queries with the same id are one query with the terms of all."""
    found: dict = {}
    for block in words.blocks(pa.array([r["text"] for r in rows], pa.string()), words.ALPHANUMERIC):
        for row in range(block.n_rows):
            found.setdefault(rows[block.first_row + row]["item"], []).append(block.codes[block.bounds[row] : block.bounds[row + 1]])
    codes = [np.unique(np.concatenate(parts)) for parts in found.values()]
    terms = np.unique(np.concatenate([*codes, np.empty(0, np.uint64)]))
    return Queries(list(found), terms, [np.searchsorted(terms, c) for c in codes])


def _find(terms: np.ndarray, wanted: np.ndarray) -> np.ndarray:
    """Where each wanted term stands among sorted terms, or -1."""
    if not len(terms):
        return np.full(len(wanted), -1)
    at = np.minimum(np.searchsorted(terms, wanted), len(terms) - 1)
    return np.where(terms[at] == wanted, at, -1)


def _numbers(column: pa.ListArray) -> np.ndarray:
    return column.flatten().to_numpy()


def _document_counts(index: DataFrame, queries: Queries) -> np.ndarray:
    """In how many documents each term of the queries stands."""
    sent = index.sparkSession.sparkContext.broadcast(queries.terms)

    def count(batches: Batches) -> Batches:
        total = np.zeros(len(sent.value), np.int64)
        for batch in batches:
            for row in range(batch.num_rows):
                terms, first = (_numbers(batch.column(c).slice(row, 1)) for c in (0, 1))
                at = _find(terms.view(np.uint64), sent.value)
                total += np.where(at >= 0, np.diff(first, append=0)[at], 0)
        yield pa.RecordBatch.from_arrays([pa.array(np.flatnonzero(total)), pa.array(total[total > 0])], names=["term", "n"])

    # A segment's terms are sorted as unsigned numbers.
    counted = map_batches(index.select("term", "first"), count, "term long, n long").groupBy("term").agg(F.sum("n").alias("n")).collect()
    out = np.zeros(len(queries.terms), np.int64)
    for r in counted:
        out[r["term"]] = r["n"]
    return out


def _summed(docs: list[np.ndarray], scores: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Documents of several lists, sorted, with the sums of their scores."""
    doc, score = np.concatenate(docs), np.concatenate(scores)
    if len(docs) == 1 or not len(doc):
        return doc, score
    order = np.argsort(doc, kind="stable")
    doc = doc[order]
    starts = np.flatnonzero(np.concatenate([[True], doc[1:] != doc[:-1]]))
    return doc[starts], np.add.reduceat(score[order], starts)


def _candidates(lists: list[tuple[np.ndarray, np.ndarray]], n_docs: int, least: int) -> tuple[np.ndarray, np.ndarray]:
    """Documents of a segment that score ``least`` or more for one query, with their scores.

    ``lists`` has the documents and scores of each term.  The shortest lists are summed up
    term at a time into one list of accumulators.  It then takes part as a single list, with
    its largest sum as bound, in scoring document at a time: lists whose bounds together stay
    under ``least`` name no candidates, and are only looked up where a document can still pass.
    """
    lists = sorted(lists, key=lambda x: len(x[0]))
    n_short = int(np.searchsorted(np.cumsum([len(d) for d, _ in lists]), SHORT_SHARE * n_docs, "right"))
    if n_short > 1:
        lists = [_summed([d for d, _ in lists[:n_short]], [s for _, s in lists[:n_short]]), *lists[n_short:]]
    bounded = sorted(((int(s.max()), d, s) for d, s in lists), key=lambda x: x[0])
    reach = np.cumsum([b for b, _, _ in bounded])
    n_skipped = int(np.searchsorted(reach, least))
    if n_skipped == len(bounded):
        return np.empty(0, np.int32), np.empty(0, np.int64)
    doc, score = _summed([d for _, d, _ in bounded[n_skipped:]], [s for _, _, s in bounded[n_skipped:]])
    for k in range(n_skipped - 1, -1, -1):
        can_pass = score + reach[k] >= least
        doc, score = doc[can_pass], score[can_pass]
        if not len(doc):
            break
        _, docs, scores = bounded[k]
        at = np.minimum(np.searchsorted(docs, doc), len(docs) - 1)
        score = score + np.where(docs[at] == doc, scores[at], 0)
    enough = score >= least
    return doc[enough], score[enough]


def _length_factors(length: np.ndarray, n_docs: int, n_terms: int) -> np.ndarray:
    """50 plus 50 times the document's length over the mean length, rounded down."""
    if 50 * n_docs * int(length.max(initial=0)) >= 1 << 63:
        return np.array([50 + 50 * n_docs * n // max(1, n_terms) for n in length.tolist()], np.int64)
    return 50 + 50 * n_docs * length.astype(np.int64) // max(1, n_terms)


@dataclass
class _Best:
    """The best documents of one query so far."""

    keys: pa.Array
    scores: np.ndarray
    least: int = 1

    def add(self, keys: pa.Array, scores: np.ndarray, k: int) -> None:
        table = pa.table({"score": np.concatenate([self.scores, scores]), "key": pa.concat_arrays([self.keys, keys])})
        order = pc.sort_indices(table, sort_keys=[("score", "descending"), ("key", "ascending")])[:k]
        self.keys, self.scores = table["key"].take(order).combine_chunks(), table["score"].take(order).to_numpy()
        if len(self.scores) == k:
            self.least = int(self.scores[-1])


def _search_segment(batch: pa.RecordBatch, row: int, queries: Queries, weights: np.ndarray, n_docs: int, n_terms: int, best: list[_Best], k: int) -> None:
    keys = batch.column(0).slice(row, 1).flatten()
    length, terms, first, doc, tf = (_numbers(batch.column(c).slice(row, 1)) for c in range(1, 6))
    tf = tf.astype(np.int64)
    share = 1_000_000_000 * tf // (1000 * tf + 20 * _length_factors(length, n_docs, n_terms)[doc])
    at = np.where(weights > 0, _find(terms.view(np.uint64), queries.terms), -1)
    lists: dict[int, tuple[np.ndarray, np.ndarray]] = {}
    for t in np.flatnonzero(at >= 0).tolist():
        lo, hi = first[at[t]], first[at[t] + 1]
        lists[t] = doc[lo:hi], weights[t] * share[lo:hi]
    for item, own in zip(best, queries.of_item, strict=True):
        here = [lists[t] for t in own.tolist() if t in lists]
        if here:
            found, scores = _candidates(here, len(length), item.least)
            if len(found):
                item.add(keys.take(pa.array(found)), scores, k)


def _blocks_of_queries(queries: DataFrame) -> Iterator[Queries]:
    size = queries.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    n_blocks = size // QUERY_BYTES + 1
    for k in range(n_blocks):
        yield _read_queries(queries.filter(F.pmod(F.xxhash64("item"), F.lit(n_blocks)) == k).collect())


def search(index: DataFrame, queries: DataFrame, text: str = "text", item: str = "item_id", k: int = 50) -> DataFrame:
    """The ``k`` best documents of the index for each query: ``item_id``, ``rank``, ``doc_id`` and ``score``.

    A document scores, for each distinct term of the query that it holds, the term's weight
    ``floor(1000 ln((2N + 2) / (2df + 1)))`` times a share of 10**6 that grows with the term's
    count and falls with the document's length.  Only scores above 0 count; equal scores
    are ranked by the smaller key, null last.  Queries without terms find nothing.

    ``index`` is a stored result of ``index_documents``.  Each task keeps the best ``k``
    documents of every query over all its segments, so later segments are mostly skipped.
    The queries are read in blocks of ``QUERY_BYTES``; each block reads the index once.
    """
    spark = index.sparkSession
    n_docs, n_terms = (x or 0 for x in index.agg(F.sum("n_docs"), F.sum("n_terms")).first())
    item_type, key_type = queries.schema[item].dataType, index.schema["key"].dataType.elementType
    columns = index.select("key", "length", "term", "first", "doc", "tf")
    found = None
    for block in _blocks_of_queries(queries.select(F.col(item).alias("item"), F.col(text).alias("text"))):
        in_docs = _document_counts(index, block)
        weights = np.array([math.floor(1000 * math.log((2 * n_docs + 2) / (2 * n + 1))) for n in in_docs.tolist()], np.int64)
        sent = spark.sparkContext.broadcast((block, weights))

        def run(batches: Batches, sent=sent) -> Batches:
            asked, weights = sent.value
            best: list[_Best] = []
            for batch in batches:
                best = best or [_Best(batch.column(0).flatten()[:0], np.empty(0, np.int64)) for _ in asked.items]
                for row in range(batch.num_rows):
                    _search_segment(batch, row, asked, weights, n_docs, n_terms, best, k)
            for name, item in zip(asked.items, best, strict=False):
                if len(item.scores):
                    yield pa.RecordBatch.from_arrays([pa.array([name] * len(item.scores), to_arrow_type(item_type)), item.keys, pa.array(item.scores)], names=["item_id", "doc_id", "score"])

        part = map_batches(columns, run, f"item_id {item_type.simpleString()}, doc_id {key_type.simpleString()}, score long")
        found = part if found is None else found.union(part)
    best_first = Window.partitionBy("item_id").orderBy(F.desc("score"), F.asc_nulls_last("doc_id"))
    return found.select("item_id", F.row_number().over(best_first).alias("rank"), "doc_id", "score").filter(F.col("rank") <= k)
