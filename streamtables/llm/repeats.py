"""Remove passages that already stand earlier in the corpus.

Equal windows of words have equal codes, so the first window of each code stays and the
words of all others go.  Windows meet in buckets chosen by the smallest code among the
short word runs inside them: equal windows always share it, and neighbouring windows mostly
do, so that whole stretches travel together as packed arrays.
"""

from __future__ import annotations

from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from streamtables.llm import tables, words
from streamtables.llm.arrow import Batches, add_columns, map_batches

#: A bucket gets the windows of about this many bytes of text.
_BUCKET_BYTES = 8 << 20
#: Windows are packed for this many bytes of text at a time, which takes some 15 times the memory.
_PACK_BYTES = 12 << 20
#: Bytes kept of a window's code; its bucket adds further bits.
_CODE_BYTES = 7
_RUN = np.dtype([("key", "<i8"), ("start", "<i4"), ("count", "<i4")])


def _anchors(codes: np.ndarray, length: int) -> np.ndarray:
    """For each window of ``length`` words, the smallest code among its runs of 2/5 that length."""
    short = max(1, 2 * length // 5)
    low, size, want = words.window_codes(codes, short), 1, length - short + 1
    while 2 * size <= want:
        low = np.minimum(low[:-size], low[size:])
        size *= 2
    return np.minimum(low[: len(low) - (want - size)], low[want - size :]) if want > size else low


def _spans(key: np.ndarray, start: np.ndarray) -> pa.RecordBatch:
    """Stretches of consecutive windows of one document, from unordered windows."""
    order = np.lexsort((start, key))
    key, start = key[order], start[order]
    new = np.flatnonzero(np.concatenate([[True], (key[1:] != key[:-1]) | (start[1:] > start[:-1] + 1)])) if len(key) else np.empty(0, int)
    last = np.append(new[1:], len(key))[: len(new)] - 1
    return pa.RecordBatch.from_arrays([pa.array(key[new]), pa.array(start[new].astype(np.int32)), pa.array(start[last].astype(np.int32))], names=["key", "first", "last"])


def _pack(batch: pa.RecordBatch, length: int, buckets: int) -> pa.RecordBatch:
    """The windows of a batch by bucket, without those that repeat an earlier one of the batch."""
    keys = batch.column(0).fill_null(-(1 << 63)).to_numpy(zero_copy_only=False)
    keys, order = np.unique(keys, return_index=True)
    codes, anchors, rows, starts = [], [], [], []
    for block in words.blocks(batch.column(1).take(pa.array(order)), words.SPACED):
        found, whole = block.windows(length)
        at = np.flatnonzero(whole)
        if len(at):
            row = block.rows_of_words()[at]
            codes.append(found[at])
            anchors.append(_anchors(block.codes, length)[at])
            rows.append((row + block.first_row).astype(np.int32))
            starts.append((at - block.bounds[row]).astype(np.int32))
    schema = pa.schema([("bucket", pa.int32()), ("runs", pa.binary()), ("codes", pa.binary())])
    if not codes:
        return pa.RecordBatch.from_pylist([], schema)
    code, anchor, row, start = (np.concatenate(x) for x in (codes, anchors, rows, starts))
    codes.clear(), anchors.clear()
    first = np.zeros(len(code), bool)
    first[np.unique(code, return_index=True)[1]] = True
    # A window that repeats one of the batch is no first one anywhere: count -1 marks it.
    bucket = np.where(first, (anchor % np.uint64(buckets)).astype(np.int32), row % buckets)
    new = np.flatnonzero(np.concatenate([[True], (bucket[1:] != bucket[:-1]) | (first[1:] != first[:-1]) | (row[1:] != row[:-1]) | (start[1:] != start[:-1] + 1)]))
    count = np.diff(np.append(new, len(code)))
    runs = np.empty(len(new), _RUN)
    runs["key"], runs["start"], runs["count"] = keys[row[new]], start[new], np.where(first[new], count, -count)
    by_run = np.argsort(bucket[new], kind="stable")
    of_run = bucket[new][by_run]
    sent = np.where(first[new], count, 0)[by_run]
    lows = np.repeat(new[by_run], sent) + np.arange(sent.sum()) - np.repeat(np.cumsum(sent) - sent, sent)
    short = np.ascontiguousarray(code[lows].view(np.uint8).reshape(-1, 8)[:, :_CODE_BYTES])
    edges = np.flatnonzero(np.concatenate([[True], of_run[1:] != of_run[:-1]]))
    upto = np.append(edges[1:], len(of_run))
    at = np.concatenate([[0], np.cumsum(sent)])
    runs = runs[by_run]
    return pa.RecordBatch.from_arrays([
        pa.array(of_run[edges]),
        # Field by field, so that the shuffle's compression finds the equal bytes.
        pa.array([b"".join(np.ascontiguousarray(runs[f][a:b]).tobytes() for f in _RUN.names) for a, b in zip(edges, upto, strict=True)], pa.binary()),
        pa.array([short[at[a] : at[b]].tobytes() for a, b in zip(edges, upto, strict=True)], pa.binary()),
    ], schema=schema)


def _later(group: pa.Table) -> pa.Table:
    """Of one bucket, the windows that are not the first with their code."""
    parts = []
    for body in group.column("runs").to_pylist():
        n = len(body) // _RUN.itemsize
        part = np.empty(n, _RUN)
        at = 0
        for name in _RUN.names:
            kind = _RUN[name]
            part[name] = np.frombuffer(body, kind, n, at)
            at += n * kind.itemsize
        parts.append(part)
    runs = np.concatenate(parts)
    short = np.frombuffer(b"".join(group.column("codes").to_pylist()), np.uint8).reshape(-1, _CODE_BYTES)
    code = np.zeros((len(short), 8), np.uint8)
    code[:, :_CODE_BYTES] = short
    code = code.view(np.uint64).ravel()

    def expand(chosen: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        count = np.abs(chosen["count"])
        return np.repeat(chosen["key"], count), np.repeat(chosen["start"] - (np.cumsum(count) - count), count) + np.arange(count.sum())

    known = expand(runs[runs["count"] < 0])
    key, start = expand(runs[runs["count"] > 0])
    order = np.argsort(code, kind="stable")
    code = code[order]
    same = np.concatenate([[False], code[1:] == code[:-1]])
    twice = same.copy()
    twice[:-1] |= same[1:]
    order, code = order[twice], code[twice]
    by = np.lexsort((start[order], key[order], code))
    order, code = order[by], code[by]
    again = np.concatenate([[False], code[1:] == code[:-1]])[: len(code)]
    first = order[np.maximum.accumulate(np.where(again, 0, np.arange(len(order))))] if len(order) else order
    # Rows that share a key are one document, whose first place is not later than itself.
    found = order[again & ((key[order] != key[first]) | (start[order] != start[first]))]
    return pa.Table.from_batches([_spans(np.concatenate([known[0], key[found]]), np.concatenate([known[1], start[found]]))])


def _drop_words(text: str | None, spans: list[dict] | None, length: int) -> tuple[int, int, str]:
    found = (text or "").encode().split()
    if not spans:
        return len(found), 0, b" ".join(found).decode()
    keep = np.ones(len(found), bool)
    for s in spans:
        keep[s["first"] : s["last"] + length] = False
    kept = list(compress(found, keep.tolist()))
    return len(found), len(found) - len(kept), b" ".join(kept).decode()


def remove_repeats(docs: DataFrame, key: str = "doc_id", text: str = "text", length: int = 20) -> DataFrame:
    """Remove every word inside a window of ``length`` words that also starts earlier.

    Earlier means in a document with a smaller key, or before in the same one.  Words stand
    between ASCII white space and are compared as they are.  Windows are judged on the texts
    as given, so the first copy of a passage stays whole.

    Adds ``n_words``, ``n_removed`` and ``kept_text`` (the words left, joined by one space),
    which replace columns of the same name.  Null texts have no words and give an empty
    ``kept_text``.  Keys should be unique: rows that share one (or have none) are taken for
    copies of one document, and each loses the same words.
    """
    spark = docs.sparkSession
    narrow = docs.select(F.col(key).cast("long").alias("key"), F.col(text).alias("text"))
    total = narrow.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    buckets = max(4 * tables.buckets_for(spark), total // _BUCKET_BYTES)

    def pack(batches: Batches) -> Batches:
        for batch in batches:
            for first, last in words.row_blocks(words.text_bytes(batch.column(1))[1], _PACK_BYTES):
                yield _pack(batch.slice(first, last - first), length, buckets)

    later = map_batches(narrow, pack, "bucket int, runs binary, codes binary").groupBy("bucket").applyInArrow(_later, "key long, first int, last int")
    spans = later.groupBy("key").agg(F.collect_list(F.struct("first", "last")).alias("spans"))
    names = docs.columns
    place = names.index(text)
    work = tables.packed(docs, text=docs[f"`{text}`"], of=F.coalesce(docs[f"`{key}`"].cast("long"), F.lit(-(1 << 63))))
    joined = work.join(spans, F.col("of") == F.col("key"), "left").select("row.*", F.col("spans").alias("_spans"))

    def compute(batch: pa.RecordBatch) -> list[pa.Array]:
        spans = batch.column(batch.num_columns - 1).to_pylist()
        rows = [_drop_words(t.as_py(), s, length) for t, s in zip(batch.column(place), spans, strict=True)]
        return [pa.array([r[k] for r in rows], kind) for k, kind in enumerate((pa.int64(), pa.int64(), pa.string()))]

    return add_columns(joined, "n_words long, n_removed long, kept_text string", compute).drop("_spans")
