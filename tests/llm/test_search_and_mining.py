"""Ranked search, sketch-based near duplicates and hard negatives against plain Python versions.

All texts and vectors are made up for the tests.
"""

import math
import random
import re
from collections import Counter

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from streamtables.llm import negatives, search, set_links, sketches, tables, words

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
SPACED = re.compile(r"[^\x20\x09-\x0D]+")
LOWER = {c: c + 32 for c in range(65, 91)}
# Extra columns have the names of working and result columns.
SCHEMA = "doc_id long, text string, key int, score double, component_id string, node int"


def _prose(seed: int, n: int, vocabulary: int = 400) -> list[str]:
    pick = random.Random(seed)
    return [f"w{int(vocabulary * pick.random() ** 3)}" for _ in range(n)]


@pytest.fixture(scope="module")
def rows():
    texts = [" ".join(_prose(k, 30 + 9 * k)) for k in range(40)]
    for k, change in enumerate((1, 2, 3, 5, 9, 14)):
        changed = texts[20].split()
        for at in range(change):
            changed[at * 13 + k] = f"new{k}-{at}"
        texts.append(" ".join(changed))
    texts += [texts[3], texts[3].upper(), texts[3], "", None, None, " \n\t", "one", "One", "one two three", "one two", "a b c d", "Ünï-cödé! w1", " ".join(_prose(7, 30_000))]
    out = [(k, t, 1, 0.5, "x", None) for k, t in enumerate(texts)]
    return [*out, (None, texts[5], None, None, None, None), (None, "w1 w2 alone " * 9, None, None, None, None)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(5)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def _ranking(rows, queries, k):
    docs = [(key, Counter(TERM.findall((text or "").translate(LOWER)))) for key, text, *_ in rows]
    n_docs, n_terms, holding = sum(1 for _, c in docs if c), sum(sum(c.values()) for _, c in docs), Counter()
    for _, count in docs:
        holding.update(count.keys())
    out = []
    for item, text in queries:
        found = []
        terms = set(TERM.findall((text or "").translate(LOWER)))
        for key, count in docs:
            factor = 50 + 50 * sum(count.values()) * n_docs // n_terms
            score = sum(
                math.floor(1000 * math.log((2 * n_docs + 2) / (2 * holding[t] + 1))) * (10**9 * count[t] // (1000 * count[t] + 20 * factor))
                for t in terms if count[t]
            )
            if score > 0:
                found.append((-score, key is None, key or 0, key))
        out += [(item, rank + 1, f[3], -f[0]) for rank, f in enumerate(sorted(found)[:k])]
    return sorted(out, key=str)


QUERIES = [(1, "w3 w40 W120"), (2, "w0 w1 w2 w3 w4 w5 w6 w7 w8 w350 w399"), (3, None), (4, "..."), (5, "nowhere"), (6, "ünï Ünï one"), (7, "w1 " * 50)]


@pytest.mark.parametrize("segment_bytes", [search.SEGMENT_BYTES, 2000])
@pytest.mark.parametrize("k", [3, 50])
def test_search_ranks_like_scoring_every_document(spark, docs, rows, monkeypatch, segment_bytes, k):
    monkeypatch.setattr(search, "SEGMENT_BYTES", segment_bytes)
    queries = spark.createDataFrame(QUERIES, "item_id int, text string")
    index = tables.store(search.index_documents(docs), "index")
    found = [tuple(r) for r in search.search(index, queries, k=k).collect()]
    assert sorted(found, key=str) == _ranking(rows, QUERIES, k)


def test_search_in_nothing_and_for_nothing(spark, docs, empty):
    queries = spark.createDataFrame(QUERIES, "item_id int, text string")
    assert search.search(tables.store(search.index_documents(empty), "index"), queries).count() == 0
    assert search.search(tables.store(search.index_documents(docs), "index"), queries.limit(0)).count() == 0


def test_stored_index_is_read_a_segment_at_a_time(spark, docs):
    stored = tables.store(search.index_documents(docs).coalesce(1), "index", search.STORE_OPTIONS)
    (name,) = stored.inputFiles()
    metadata = pq.ParquetFile(name.removeprefix("file://")).metadata
    assert metadata.num_rows > 1
    assert metadata.num_row_groups == metadata.num_rows


def test_lists_out_of_reach_are_skipped_without_loss():
    pick = np.random.default_rng(1)
    for _ in range(200):
        lists = [(np.sort(pick.choice(300, size, replace=False)), pick.integers(1, 1000, size)) for size in pick.integers(1, 300, 6)]
        total = np.zeros(300, np.int64)
        for doc, score in lists:
            total[doc] += score
        least = int(pick.integers(1, 4000))
        doc, score = search._candidates(lists, 300, least)
        assert dict(zip(doc.tolist(), score.tolist(), strict=True)) == {d: s for d, s in enumerate(total.tolist()) if s >= least}


def _components(rows, shingle=4, percent=80):
    sets = []
    for _, text, *_ in rows:
        found = SPACED.findall((text or "").translate(LOWER))
        windows = {tuple(found[k : k + shingle]) for k in range(len(found) - shingle + 1)}
        sets.append(windows or ({tuple(found)} if found else set()))
    root = list(range(len(rows)))
    for _ in rows:
        for i, a in enumerate(sets):
            for j, b in enumerate(sets[:i]):
                if a and 100 * len(a & b) >= percent * len(a | b):
                    root[i] = root[j] = min(root[i], root[j])
    named = {}
    for k, r in enumerate(root):
        named.setdefault(r, []).append(rows[k][0])
    smallest = {r: min((x for x in keys if x is not None), default=None) for r, keys in named.items()}
    return sorted(((rows[k][0], len(sets[k]), smallest[r], rows[k][0] == smallest[r]) for k, r in enumerate(root)), key=str)


@pytest.mark.parametrize("group_sets", [set_links.GROUP_SETS, 2])
def test_near_duplicates_are_the_components_of_all_links(docs, rows, monkeypatch, group_sets):
    monkeypatch.setattr(set_links, "GROUP_SETS", group_sets)
    assert sorted((tuple(r) for r in sketches.near_duplicates(docs).collect()), key=str) == _components(rows)


def test_edits_of_one_text_are_found_by_way_of_it(spark):
    """Each text differs from the first by 80 % or less of an edit, but two of them by more."""
    base = [f"b{k}" for k in range(60)]
    texts = [" ".join(base)] + [" ".join([*base[:at], f"e{at}", *base[at + 1 :]]) for at in range(5, 55)]
    rows = [(100 - k, t) for k, t in enumerate(texts)]
    found = sketches.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string"))
    assert sorted((tuple(r) for r in found.collect()), key=str) == _components(rows)


def test_no_near_duplicates_in_nothing(empty):
    assert sketches.near_duplicates(empty).count() == 0


def test_sketches_are_full_and_agree_as_often_as_sets_overlap():
    pick = np.random.default_rng(3)
    sizes = [1, 2, 5, 40, 1000]
    shared = [pick.integers(0, 2**63, n).astype(np.uint64) for n in sizes]
    sets = [np.unique(s) for s in shared] + [np.unique(np.concatenate([s, pick.integers(0, 2**63, n // 4).astype(np.uint64)])) for s, n in zip(shared, sizes, strict=True)]
    made = sketches.sketch(np.concatenate(sets), np.cumsum([0, *map(len, sets)]), 2000)
    assert (made != np.uint64(2**64 - 1)).all()
    for k, n in enumerate(sizes):
        assert abs((made[k] == made[k + len(sizes)]).mean() - n / (n + n // 4)) < 0.05
    none = sketches.sketch(np.empty(0, np.uint64), np.zeros(2, int), 20)
    assert (none == np.uint64(2**64 - 1)).all()


def test_short_sequences_are_single_shingles():
    import pyarrow as pa

    texts = ["a", "a b", "a b c", "b c", "a b c d", "a b c d e", "", "A B"]
    (block,) = words.blocks(pa.array(texts), words.SPACED_FOLDED)
    codes, bounds = sketches.shingle_sets(block, 4)
    assert np.diff(bounds).tolist() == [1, 1, 1, 1, 1, 2, 0, 1]
    assert codes[bounds[1]] == codes[bounds[7]] and len(set(codes.tolist())) == 6


def _vectors(seed, n, dims):
    pick = np.random.default_rng(seed)
    centres = pick.normal(size=(12, dims))
    found = centres[pick.integers(0, 12, n)] + 0.3 * pick.normal(size=(n, dims))
    return (found / np.linalg.norm(found, axis=1)[:, None]).astype(np.float32)


@pytest.fixture(scope="module")
def vector_rows():
    out = [(k, v.tolist(), k % 4, "x", 9) for k, v in enumerate(_vectors(5, 900, 8))]
    out += [(900 + k, out[20][1], k % 3, "same", 0) for k in range(30)]
    odd = [None, [None] + [0.1] * 7, [float("nan")] * 8, [float("inf")] + [0.0] * 7, [], [0.5], [-1.0] * 8]
    out += [(1000 + k, v, 1, None, None) for k, v in enumerate(odd)]
    return [*out, (2000, [0.1] * 8, None, None, None), (None, [0.1] * 8, 1, None, None), out[0], out[1], out[20]]


def _mined(rows, every):
    found = {}
    for key, vector, label, *_ in rows:
        if key is not None and label is not None and vector is not None and all(x is not None and math.isfinite(x) for x in vector):
            found[key] = (label, [math.floor(256 * x) for x in vector] + [0] * (8 - len(vector)))
    out = []
    for anchor in (k for k in found if k % every == 0):
        scores = {k: sum(a * b for a, b in zip(found[anchor][1], v, strict=True)) for k, (_, v) in found.items()}
        order = sorted((k for k in found if k != anchor), key=lambda k: (-scores[k], k))
        for positive in [k for k in order if found[k][0] == found[anchor][0]][:5]:
            s = scores[positive]
            near = [k for k in order if found[k][0] != found[anchor][0] and 30 * s <= 100 * scores[k] <= 90 * s][:10]
            out += [(anchor, positive, r + 1, k, s, scores[k]) for r, k in enumerate(near)]
    return sorted(out)


@pytest.mark.parametrize(("leaf", "sample", "block"), [(512, 8192, 2048), (10, 200, 7)])
def test_hard_negatives_match_comparing_all(spark, vector_rows, monkeypatch, leaf, sample, block):
    plant = negatives.plant_tree
    monkeypatch.setattr(negatives, "plant_tree", lambda vectors: plant(vectors, 4, leaf))
    monkeypatch.setattr(negatives, "SAMPLE", sample)
    monkeypatch.setattr(negatives, "BLOCK_ROWS", block)
    df = spark.createDataFrame(vector_rows, "vec_id long, embedding array<float>, label int, id string, score int").repartition(4)
    found = negatives.hard_negatives(df, F.col("vec_id") % 20 == 0).collect()
    assert sorted(tuple(r) for r in found) == _mined(vector_rows, 20)


def test_no_hard_negatives_in_nothing(spark):
    none = spark.createDataFrame([], "vec_id long, embedding array<float>, label int")
    assert negatives.hard_negatives(none, F.col("vec_id") % 20 == 0).count() == 0
    alone = spark.createDataFrame([(0, [1.0, 0.0], 1)], "vec_id long, embedding array<float>, label int")
    assert negatives.hard_negatives(alone, F.lit(True)).count() == 0


def test_leaves_outside_the_annulus_are_not_visited():
    """Far clusters are left out, and every vector within the window is in a visited leaf."""
    vectors = np.floor(256 * _vectors(9, 3000, 8).astype(float))
    nodes = negatives.plant_tree(vectors, 8, 100)
    leaf = negatives._place(nodes, vectors)
    paths = negatives._leaf_paths(nodes)
    assert sorted(paths) == sorted(set(leaf.tolist()))
    shape = (max(paths) + 1, max(map(len, paths.values())), 8)
    low, high = np.full(shape, np.inf), np.full(shape, -np.inf)
    for number, path in paths.items():
        for depth, node in enumerate(path):
            apart = negatives._distances(nodes[node].points, vectors[leaf == number])
            low[number, depth, : len(apart)], high[number, depth, : len(apart)] = apart.min(1), apart.max(1)
    norms = np.linalg.norm(vectors, axis=1)
    tree = negatives.Tree(nodes, low, high, (norms.min(), norms.max()))
    anchors, scores = vectors[:50], vectors[:50] @ vectors.T
    visited = np.zeros((50, max(paths) + 1), bool)
    for number, rows in negatives._visits(tree, anchors, np.full(50, 58_000.0), np.full(50, 66_000.0)):
        visited[rows, number] = True
    anchor, other = np.nonzero((scores >= 58_000) & (scores <= 66_000))
    assert visited[anchor, leaf[other]].all()
    assert visited.sum() < 0.5 * 50 * len(paths)
