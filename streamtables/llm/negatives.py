"""Hard negatives for vectors with labels, found with a multiway hyperplane tree."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import _parse_datatype_string

from streamtables.llm import tables
from streamtables.llm.arrow import Batches, map_batches

#: The tree is laid out on so many vectors; every vector then gets its place in it.
SAMPLE = 8192
#: Each split point of a node has a subtree; nodes with fewer sample vectors are leaves.
FANOUT, LEAF_SAMPLE = 8, 512
#: Vectors are compared in blocks of at most so many.
BLOCK_ROWS = 2048
#: Anchors go to the leaves in packs of at most so many.
PACK_ROWS = 512
#: Inner products stay below this, so that 100 times as much fits a long.
_LARGEST = 1 << 53


_BLOCKS = (
    "leaf int, ids array<long>, labels array<long>, asks array<boolean>, vectors binary, "
    "spans array<struct<depth:int,point:int,low:double,high:double>>"
)
_ASKED = "leaf int, numbers array<long>, own_ids array<long>, own_labels array<long>, own_vectors binary, low array<long>, high array<long>"
_NEVER = (1 << 63) - 1


@dataclass
class Node:
    """Split points of a node and, for each, what stands below it: a node's number, or minus a leaf's."""

    points: np.ndarray
    child: list[int]


@dataclass
class Tree:
    """Nodes of a tree and its leaves' ranges of distances.

    ``low[leaf, depth, i]`` and ``high[leaf, depth, i]`` bound the distances of all vectors in a
    leaf to split point ``i`` of the node at ``depth`` on the way to it.  ``norms`` bounds the
    lengths of all vectors.
    """

    nodes: list[Node]
    low: np.ndarray
    high: np.ndarray
    norms: tuple[float, float]


@dataclass
class Sample:
    ids: np.ndarray
    labels: np.ndarray
    vectors: np.ndarray


def _distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    square = (a * a).sum(1)[:, None] + (b * b).sum(1)[None] - 2 * (a @ b.T)
    return np.sqrt(np.maximum(square, 0))


def plant_tree(sample: np.ndarray, fanout: int = FANOUT, leaf_size: int = LEAF_SAMPLE) -> list[Node]:
    """Nodes of a tree over a sample of vectors; without enough of them there is a single leaf.

    A node's split points lie far apart: each is the sample vector farthest from those before.
    """
    nodes: list[Node] = []
    leaves = 0

    def grow(rows: np.ndarray) -> int:
        nonlocal leaves
        if len(rows) >= leaf_size:
            chosen, nearest = [0], _distances(sample[rows[:1]], sample[rows])[0]
            while len(chosen) < fanout and nearest.max() > 0:
                chosen.append(int(nearest.argmax()))
                nearest = np.minimum(nearest, _distances(sample[rows[chosen[-1:]]], sample[rows])[0])
            if len(chosen) > 1:
                points = sample[rows[chosen]]
                number = len(nodes)
                nodes.append(Node(points, []))
                side = _distances(points, sample[rows]).argmin(0)
                nodes[number].child = [grow(rows[side == k]) for k in range(len(points))]
                return number
        leaves += 1
        return -leaves

    grow(np.arange(len(sample)))
    return nodes


def _place(nodes: list[Node], vectors: np.ndarray) -> np.ndarray:
    """The leaf of each vector, by the nearest split point of every node."""
    leaf = np.ones(len(vectors), np.int32)
    waiting = [(0, np.arange(len(vectors)))] if nodes else []
    while waiting:
        number, rows = waiting.pop()
        side = _distances(nodes[number].points, vectors[rows]).argmin(0)
        for k, child in enumerate(nodes[number].child):
            if len(inside := rows[side == k]):
                if child < 0:
                    leaf[inside] = -child
                else:
                    waiting.append((child, inside))
    return leaf


def _leaf_paths(nodes: list[Node]) -> dict[int, list[int]]:
    """The nodes above each leaf, from the root."""
    paths, waiting = {}, [(0, [0])] if nodes else []
    while waiting:
        number, path = waiting.pop()
        for child in nodes[number].child:
            if child < 0:
                paths[-child] = path
            else:
                waiting.append((child, [*path, child]))
    return paths or {1: []}


def _visits(tree: Tree, anchors: np.ndarray, least: np.ndarray, most: np.ndarray) -> list[tuple[int, np.ndarray]]:
    """Leaves that may hold vectors whose inner product with an anchor is ``least`` to ``most``.

    As the lengths of all vectors are known to lie within ``tree.norms``, such vectors lie in an
    annulus around the anchor.  A leaf or a whole subtree goes if, for any split point beside
    it, the range of its distances does not meet those that the annulus allows.
    """
    if not tree.nodes:
        return [(1, np.arange(len(anchors)))]
    square = (anchors * anchors).sum(1)
    # A margin of 1 covers rounding.
    inner = np.sqrt(np.maximum(square + tree.norms[0] ** 2 - 2 * most, 0)) - 1
    outer = np.sqrt(np.maximum(square + tree.norms[1] ** 2 - 2 * least, 0)) + 1
    below: dict[int, list[int]] = {}
    for leaf, path in _leaf_paths(tree.nodes).items():
        for child in [*path[1:], -leaf]:
            below.setdefault(child, []).append(leaf)
    out, waiting = [], [(0, 0, np.arange(len(anchors)))]
    while waiting:
        number, depth, rows = waiting.pop()
        node = tree.nodes[number]
        apart = _distances(anchors[rows], node.points)
        for child in node.child:
            low, high = (f(x[below[child], depth, : len(node.points)], axis=0) for f, x in ((np.min, tree.low), (np.max, tree.high)))
            near, far = np.maximum(np.maximum(apart - high, low - apart), 0), apart + high
            left = rows[((near <= outer[rows, None]) & (far >= inner[rows, None])).all(1)]
            if len(left) and child < 0:
                out.append((-child, left))
            elif len(left):
                waiting.append((child, depth + 1, left))
    return out


def _matrix(data: pa.Scalar | bytes, n: int) -> np.ndarray:
    return np.frombuffer(data.as_buffer() if isinstance(data, pa.Scalar) else data, np.int32).reshape(n, -1).astype(np.float64)


def _whole_vectors(vectors: pa.ListArray, dims: int) -> tuple[np.ndarray, np.ndarray]:
    """Rows whose vector has finite components only, and these as whole numbers, padded with zeros."""
    sizes = pc.fill_null(pc.list_value_length(vectors), 0).to_numpy(zero_copy_only=False).astype(np.int64)
    rows = np.repeat(np.arange(len(vectors)), sizes)
    value = vectors.flatten().cast(pa.float64()).to_numpy(zero_copy_only=False)
    good = ~vectors.is_null().to_numpy(zero_copy_only=False)
    good[rows[~np.isfinite(value)]] = False
    out = np.zeros((len(vectors), dims))
    out[rows, np.arange(len(rows)) - np.repeat(np.cumsum(sizes) - sizes, sizes)] = value
    limit = int((_LARGEST / max(1, dims)) ** 0.5)
    limit = min(limit, 2**31 - 1)
    kept = np.flatnonzero(good)
    return kept, np.clip(np.floor(256 * out[kept]), -limit, limit).astype(np.int32)


def _prepare(df: DataFrame, dims: int) -> DataFrame:
    """Ids, labels and whole-number vectors of the rows that take part."""
    def run(batches: Batches) -> Batches:
        for batch in batches:
            kept, whole = _whole_vectors(batch.column(3), dims)
            data = [whole[k].tobytes() for k in range(len(whole))]
            yield pa.RecordBatch.from_arrays([*(batch.column(c).take(pa.array(kept)) for c in range(3)), pa.array(data, pa.binary())], names=["id", "label", "asks", "vector"])

    return map_batches(df, run, "id long, label long, asks boolean, vector binary")


def _read_sample(rows: DataFrame, n_rows: int, dims: int) -> Sample:
    """About ``SAMPLE`` different rows, chosen by their hash."""
    if n_rows > SAMPLE:
        rows = rows.filter(F.pmod(F.xxhash64("id", "vector"), F.lit(1 << 40)) < (SAMPLE << 40) // n_rows)
    found = rows.select("id", "label", "vector").distinct().limit(2 * SAMPLE).collect()
    vectors = np.frombuffer(b"".join(r["vector"] for r in found), np.int32).reshape(len(found), dims).astype(np.float64)
    return Sample(np.array([r["id"] for r in found], np.int64), np.array([r["label"] for r in found], np.int64), vectors)


def _pack(rows: DataFrame, nodes: list[Node]) -> DataFrame:
    """Vectors in blocks, each within one leaf and sorted by id, with their ranges of distances.

    Rows are dealt by leaf and id, so a leaf of any size is spread over many tasks; rows that
    repeat whole meet there and count once.
    """
    def place(batches: Batches) -> Batches:
        for batch in batches:
            if batch.num_rows:
                leaf = _place(nodes, np.stack([np.frombuffer(v, np.int32) for v in batch.column(3).to_pylist()]).astype(np.float64))
                yield pa.RecordBatch.from_arrays([pa.array(leaf), *batch.columns], names=["leaf", *batch.schema.names])

    paths, schema = _leaf_paths(nodes), to_arrow_schema(_parse_datatype_string(_BLOCKS))

    def pack(batches: Batches) -> Batches:
        last = None
        for batch in batches:
            if not batch.num_rows:
                continue
            leaf, ids, labels = (batch.column(c).to_numpy() for c in range(3))
            asks, data = batch.column(3).to_numpy(zero_copy_only=False), batch.column(4).to_pylist()
            rows = list(zip(leaf.tolist(), ids.tolist(), labels.tolist(), data, strict=True))
            new = np.array([row != before for row, before in zip(rows, [last, *rows[:-1]], strict=True)])
            last = rows[-1]
            for lo, hi in _runs(leaf):
                for at in range(lo, hi, BLOCK_ROWS):
                    kept = np.flatnonzero(new[at : min(hi, at + BLOCK_ROWS)]) + at
                    if len(kept):
                        block = b"".join(data[k] for k in kept.tolist())
                        whole = _matrix(block, len(kept))
                        apart = [_distances(nodes[n].points, whole) for n in paths[int(leaf[lo])]]
                        spans = [{"depth": d, "point": i, "low": float(x.min()), "high": float(x.max())} for d, a in enumerate(apart) for i, x in enumerate(a)]
                        norms = np.sqrt((whole * whole).sum(1))
                        yield pa.RecordBatch.from_pylist([{
                            "leaf": int(leaf[lo]), "ids": ids[kept].tolist(), "labels": labels[kept].tolist(), "asks": asks[kept].tolist(), "vectors": block,
                            "spans": [*spans, {"depth": -1, "point": 0, "low": float(norms.min()), "high": float(norms.max())}],
                        }], schema=schema)

    placed = map_batches(rows, place, "leaf int, id long, label long, asks boolean, vector binary")
    order = ["leaf", "id", "label", "vector"]
    return map_batches(placed.repartitionByRange(*order).sortWithinPartitions(*order), pack, _BLOCKS)


def _runs(values: np.ndarray) -> list[tuple[int, int]]:
    edges = np.flatnonzero(np.concatenate([[True], values[1:] != values[:-1], [True]])).tolist()
    return list(zip(edges[:-1], edges[1:], strict=True))


def _measured(nodes: list[Node], blocks: DataFrame) -> Tree:
    """The tree with its leaves' ranges, taken over all vectors; they are few, whatever the number of vectors."""
    spans = blocks.select("leaf", F.explode("spans").alias("s")).groupBy("leaf", "s.depth", "s.point").agg(F.min("s.low").alias("low"), F.max("s.high").alias("high")).collect()
    paths = _leaf_paths(nodes)
    shape = (max(paths) + 1, max(len(p) for p in paths.values()), max((len(n.points) for n in nodes), default=0))
    low, high = np.full(shape, np.inf), np.full(shape, -np.inf)
    for r in spans:
        if r["depth"] >= 0:
            low[r["leaf"], r["depth"], r["point"]], high[r["leaf"], r["depth"], r["point"]] = r["low"], r["high"]
    norms = [(r["low"], r["high"]) for r in spans if r["depth"] < 0]
    return Tree(nodes, low, high, (min((n[0] for n in norms), default=0.0), max((n[1] for n in norms), default=0.0)))


def _best(scores: np.ndarray, allowed: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Row and column of each row's ``k`` highest allowed scores; the earlier column wins a tie."""
    held = np.where(allowed, scores, -np.inf)
    if held.shape[1] > k:
        allowed = allowed & (held >= np.partition(held, held.shape[1] - k, axis=1)[:, [held.shape[1] - k]])
    row, column = np.nonzero(allowed)
    order = np.lexsort((column, -held[row, column], row))
    row, column = row[order], column[order]
    place = np.arange(len(row)) - np.searchsorted(row, row)
    return row[place < k], column[place < k]


def _least(scores: np.ndarray, allowed: np.ndarray, k: int) -> np.ndarray:
    """A score that ``k`` rows of the sample reach for each anchor, so the best ``k`` of all rows do too."""
    if scores.shape[1] < k:
        return np.full(len(scores), -np.inf)
    return np.partition(np.where(allowed, scores, -np.inf), scores.shape[1] - k, axis=1)[:, scores.shape[1] - k]


def _inside(scores: np.ndarray, same: bool, window: int, asked: dict[str, np.ndarray], ids: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Which rows each anchor may take: another id, the same label or another one, and a score within the window."""
    hundredfold = 100 * scores.astype(np.int64)
    label = (asked["label"][:, None] == labels[None]) == same
    return label & (asked["id"][:, None] != ids[None]) & (hundredfold >= asked["low"][:, window, None]) & (hundredfold <= asked["high"][:, window, None])


def _ask(anchors: DataFrame, tree: Tree, sample: Sample, same: bool, k: int) -> DataFrame:
    """Packs of anchors for every leaf that they have to visit, their windows narrowed by the sample."""
    def run(batches: Batches) -> Batches:
        for batch in batches:
            for at in range(0, batch.num_rows, PACK_ROWS):
                part = batch.slice(at, PACK_ROWS)
                own = _matrix(b"".join(part.column(3).to_pylist()), part.num_rows)
                asked = {"id": part.column(1).to_numpy(), "label": part.column(2).to_numpy()}
                asked |= {n: part.column(c).flatten().to_numpy().reshape(part.num_rows, -1).copy() for n, c in (("low", 4), ("high", 5))}
                scores = own @ sample.vectors.T
                for w in range(asked["low"].shape[1]):
                    least = _least(scores, _inside(scores, same, w, asked, sample.ids, sample.labels), k)
                    asked["low"][:, w] = np.where(np.isfinite(least), 100 * np.where(np.isfinite(least), least, 0).astype(np.int64), asked["low"][:, w])
                # Windows without any score have their low end above their high end.
                empty = asked["low"] > asked["high"]
                least = np.where(empty, np.inf, asked["low"] / 100).min(1)
                most = np.where(empty, -np.inf, asked["high"] / 100).max(1)
                for leaf, rows in _visits(tree, own, least, most):
                    yield pa.RecordBatch.from_pylist([{
                        "leaf": leaf, "numbers": part.column(0).to_numpy()[rows].tolist(), "own_ids": asked["id"][rows].tolist(), "own_labels": asked["label"][rows].tolist(),
                        "own_vectors": own[rows].astype(np.int32).tobytes(), "low": asked["low"][rows].ravel().tolist(), "high": asked["high"][rows].ravel().tolist(),
                    }], schema=schema)

    schema = to_arrow_schema(_parse_datatype_string(_ASKED))
    return map_batches(anchors.select("number", "id", "label", "vector", "low", "high"), run, _ASKED)


def _highest(anchors: DataFrame, blocks: DataFrame, tree: Tree, sample: Sample, same: bool, k: int) -> DataFrame:
    """The ``k`` highest-scoring rows of each anchor in each of its windows: ``number``, ``window``, ``place``, ``id``, ``score``."""
    def compare(batches: Batches) -> Batches:
        for batch in batches:
            for r in range(batch.num_rows):
                number, own_ids, own_labels, low, high, ids, labels = (batch.column(c).slice(r, 1).flatten().to_numpy() for c in (0, 1, 2, 4, 5, 6, 7))
                scores = _matrix(batch.column(3)[r], len(number)) @ _matrix(batch.column(8)[r], len(ids)).T
                asked = {"id": own_ids, "label": own_labels, "low": low.reshape(len(number), -1), "high": high.reshape(len(number), -1)}
                for w in range(asked["low"].shape[1]):
                    row, column = _best(scores, _inside(scores, same, w, asked, ids, labels), k)
                    if len(row):
                        found = [number[row], np.full(len(row), w, np.int32), ids[column], scores[row, column].astype(np.int64)]
                        yield pa.RecordBatch.from_arrays([pa.array(x) for x in found], names=["number", "window", "id", "score"])

    met = _ask(anchors, tree, sample, same, k).join(blocks.select("leaf", "ids", "labels", "vectors"), "leaf").drop("leaf")
    found = map_batches(met, compare, "number long, window int, id long, score long")
    best_first = Window.partitionBy("number", "window").orderBy(F.desc("score"), "id")
    return found.withColumn("place", F.row_number().over(best_first)).filter(F.col("place") <= k)


def hard_negatives(vectors: DataFrame, anchor: Column, key: str = "vec_id", label: str = "label", vector: str = "embedding",
                   positives: int = 5, negatives: int = 10, percent: tuple[int, int] = (30, 90)) -> DataFrame:
    """For each anchor and positive, the rows of other labels that are nearly as close, by inner product.

    Components become ``floor(256 * x)``.  An anchor's positives are the ``positives`` other rows
    of its label with the highest inner products.  For each of them, the ``negatives``
    highest-scoring rows of other labels count whose score is ``percent`` of the positive's.
    Equal scores are ranked by the smaller key.  ``anchor`` is a condition on ``vectors``.

    Rows with a null key, label or vector and those with a null or non-finite component take
    no part.  Rows that repeat whole count once; rows with the anchor's key are never its
    partners.  Shorter vectors are padded with zeros, and components are cut where inner
    products would pass 2**53.  Other columns are not read.

    All vectors are placed in a multiway tree laid out on a sample of them.  Each anchor
    visits the leaves that can hold a score in its windows, and is compared there with all
    vectors, so the result is exact.
    """
    rows = vectors.select(F.col(key).cast("long").alias("id"), F.col(label).cast("long").alias("label"), F.coalesce(anchor, F.lit(False)).alias("asks"), F.col(vector).alias("vector"))
    rows = rows.dropna(subset=["id", "label", "vector"])
    dims = rows.agg(F.max(F.size("vector"))).first()[0] or 1
    whole = tables.store(_prepare(rows, dims), "whole-vectors")
    sample = _read_sample(whole, whole.count(), dims)
    nodes = plant_tree(sample.vectors)
    blocks = tables.store(_pack(whole, nodes), "vector-blocks")
    tree = _measured(nodes, blocks)

    asked = tables.store(whole.filter("asks").select("id", "label", "vector").distinct().withColumn("number", F.monotonically_increasing_id()), "anchors")
    open_window = asked.withColumn("low", F.array(F.lit(-_NEVER))).withColumn("high", F.array(F.lit(_NEVER)))
    near = tables.store(_highest(open_window, blocks, tree, sample, True, positives), "positives")
    # An anchor with fewer positives gets windows that nothing meets.
    scores = F.transform(F.sort_array(F.collect_list(F.struct("place", "score"))), lambda x: x["score"])
    windows = near.groupBy("number").agg(scores.alias("scores"))
    fill = F.array_repeat(F.lit(1).cast("long"), F.lit(positives) - F.size("scores"))
    low = F.concat(F.transform("scores", lambda x: x * percent[0]), fill)
    high = F.concat(F.transform("scores", lambda x: x * percent[1]), F.transform(fill, lambda x: -x))
    bounded = asked.join(windows, "number").select("number", "id", "label", "vector", low.alias("low"), high.alias("high"))
    far = _highest(bounded, blocks, tree, sample, False, negatives)
    named = near.join(asked.select("number", F.col("id").alias("anchor_id")), "number").select(
        "number", "anchor_id", F.col("id").alias("positive_id"), F.col("score").alias("positive_score"), (F.col("place") - 1).alias("window"),
    )
    return far.join(named, ["number", "window"]).select(
        "anchor_id", "positive_id", F.col("place").alias("rank"), F.col("id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score"),
    )
