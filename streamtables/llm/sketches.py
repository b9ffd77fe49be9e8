"""Near-duplicate documents by shingle overlap, found with fast similarity sketches and verified on full sets."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from streamtables.llm import tables, words
from streamtables.llm.arrow import add_columns
from streamtables.llm.components import connected_components
from streamtables.llm.set_links import decode_sets, links_between, with_hubs

#: A sketch has so many bands of so many coordinates.  Two sets that share 0.8 of their
#: shingles agree in no band with a chance of 3 in a million.
BANDS, ROWS = 32, 5
_SALT = np.uint64(0x2545F4914F6CDD1D)


def shingle_sets(block: words.Block, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingle codes of every row of a block, sorted within the row, and where each row's begin.

    A row with fewer than ``length`` words has its whole word sequence as its only shingle.
    """
    codes, whole = block.windows(length)
    at = np.flatnonzero(whole)
    rows = np.searchsorted(block.bounds, at, "right") - 1
    short = np.flatnonzero((block.n_words > 0) & (block.n_words < length))
    first, n = block.bounds[short], block.n_words[short]
    # Sequences of different lengths must not meet, so the length goes into the code.
    code = n.astype(np.uint64)
    for k in range(length - 1):
        code = np.where(k < n, words.mix(code * _SALT + block.codes[np.minimum(first + k, len(block.codes) - 1)]), code) if len(short) else code
    codes, rows = np.concatenate([codes[at], code]), np.concatenate([rows, short])
    order = np.lexsort((codes, rows))
    codes, rows = codes[order], rows[order]
    new = np.ones(len(codes), bool)
    new[1:] = (codes[1:] != codes[:-1]) | (rows[1:] != rows[:-1])
    return codes[new], np.searchsorted(rows[new], np.arange(block.n_rows + 1))


def sketch(codes: np.ndarray, bounds: np.ndarray, size: int) -> np.ndarray:
    """Fast similarity sketches of sets of codes: ``size`` coordinates each, all filled unless the set is empty.

    In every round each element falls into one hashed coordinate, which keeps its smallest
    value of the first round that reached it.  Large sets fill all coordinates in a round or
    two.  After ``size`` rounds, round ``size + k`` puts all elements into coordinate k, so
    none stays empty.  Two sets agree in a coordinate with their Jaccard similarity.
    """
    n_sets = len(bounds) - 1
    none = np.uint64(2**64 - 1)
    out = np.full(n_sets * size, none)
    owner = np.repeat(np.arange(n_sets), np.diff(bounds))
    for round_no in range(2 * size):
        if not len(codes):
            break
        value = words.mix(codes + np.uint64((round_no + 1) * int(_SALT) % 2**64))
        place = (value >> np.uint64(32)) * np.uint64(size) >> np.uint64(32) if round_no < size else np.uint64(round_no - size)
        # The round stands in the highest bits, so earlier rounds win.
        np.minimum.at(out, owner * size + place.astype(np.int64), np.uint64(round_no) << np.uint64(54) | words.mix(value) >> np.uint64(10))
        open_sets = (out.reshape(n_sets, size) == none).any(axis=1)
        going = open_sets[owner]
        codes, owner = codes[going], owner[going]
    return out.reshape(n_sets, size)


def _band_keys(sketches: np.ndarray, rows: int) -> np.ndarray:
    """One 64-bit key for each band of ``rows`` coordinates."""
    cut = sketches.reshape(len(sketches), -1, rows)
    keys = np.broadcast_to(np.arange(cut.shape[1], dtype=np.uint64), cut.shape[:2])
    for k in range(rows):
        keys = words.mix(keys * _SALT + cut[:, :, k])
    return keys


def _set_codes(codes: np.ndarray, bounds: np.ndarray) -> list[np.ndarray]:
    """Two 64-bit codes of each set, the same for equal sets."""
    sums = [np.concatenate([[np.uint64(0)], np.cumsum(words.mix(codes ^ np.uint64(salt)))]) for salt in (0x51ED27, 0xA3C59AC3)]
    return [pa.array((s[bounds[1:]] - s[bounds[:-1]]).view(np.int64)) for s in sums]


def add_sketch(docs: DataFrame, text: str = "text", shingle: int = 4, bands: int = BANDS, rows: int = ROWS) -> DataFrame:
    """Add ``n_shingles``, ``set_code`` (two longs, equal for equal sets) and ``band_keys``.

    Words stand between ASCII white space and count without regard to the case of A-Z.
    Texts without words, and null, have no shingles and no band keys.
    """
    at = docs.columns.index(text)

    def compute(batch: pa.RecordBatch) -> list[pa.Array]:
        parts: list[list[pa.Array]] = []
        for block in words.blocks(batch.column(at), words.SPACED_FOLDED):
            codes, bounds = shingle_sets(block, shingle)
            n = np.diff(bounds)
            keys = _band_keys(sketch(codes, bounds, bands * rows), rows)[n > 0].view(np.int64).ravel()
            offsets = np.concatenate([[0], np.cumsum(np.where(n > 0, bands, 0))]).astype(np.int32)
            parts.append([pa.array(n), pa.StructArray.from_arrays(_set_codes(codes, bounds), ["a", "b"]), pa.ListArray.from_arrays(pa.array(offsets), pa.array(keys))])
        if not parts:
            return [pa.array([], t) for t in (pa.int64(), pa.struct([("a", pa.int64()), ("b", pa.int64())]), pa.list_(pa.int64()))]
        return [pa.concat_arrays(column) for column in zip(*parts, strict=True)]

    return add_columns(docs, "n_shingles long, set_code struct<a:long,b:long>, band_keys array<long>", compute)


def _pairs_alike(batch: pa.RecordBatch, percent: int) -> pa.Array:
    """Whether the two sets of each row have ``percent`` of their union in common."""
    (a, a_bounds), (b, b_bounds) = decode_sets(batch.column(2)), decode_sets(batch.column(3))
    n = np.diff(a_bounds) + np.diff(b_bounds)
    rows = np.concatenate([np.repeat(np.arange(len(n)), np.diff(a_bounds)), np.repeat(np.arange(len(n)), np.diff(b_bounds))])
    codes = np.concatenate([a, b])
    order = np.lexsort((codes, rows))
    codes, rows = codes[order], rows[order]
    both = np.bincount(rows[1:][(codes[1:] == codes[:-1]) & (rows[1:] == rows[:-1])], minlength=len(n))
    return pa.array(100 * both >= percent * (n - both))


def _sets_of(docs: DataFrame, text: str, key: str, shingle: int, classes: DataFrame) -> DataFrame:
    """The full shingle set of each class, made from the text of its first document."""
    def compute(batch: pa.RecordBatch) -> list[pa.Array]:
        out: list[bytes] = []
        for block in words.blocks(batch.column(1), words.SPACED_FOLDED):
            codes, bounds = shingle_sets(block, shingle)
            out += [codes[lo:hi].tobytes() for lo, hi in zip(bounds[:-1], bounds[1:], strict=True)]
        return [pa.array(out, pa.binary())]

    wanted = classes.select("node", "first_key", "text_code")
    texts = docs.select(F.col(key).alias("key"), F.col(text).alias("text"), F.xxhash64(text).alias("code"))
    found = texts.join(wanted, (texts["code"] == wanted["text_code"]) & texts["key"].eqNullSafe(wanted["first_key"])).select("node", "text")
    return add_columns(found, "shingles binary", compute).select("node", "shingles").dropDuplicates(["node"])


def _links_to_hubs(members: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Verified links between each set and the hubs of its keys."""
    long_enough = 100 * F.least("n_shingles", "hub_shingles") >= percent * F.greatest("n_shingles", "hub_shingles")
    pairs = members.filter((F.col("node") != F.col("hub")) & long_enough).select("node", "hub").distinct()
    both = pairs.join(sets, "node").join(sets.toDF("hub", "hub_set"), "hub").select("node", "hub", "shingles", "hub_set")
    return add_columns(both, "alike boolean", lambda batch: [_pairs_alike(batch, percent)]).filter("alike").select("node", "hub")


def near_duplicates(docs: DataFrame, text: str = "text", key: str = "doc_id", shingle: int = 4, percent: int = 80) -> DataFrame:
    """One row for each document: its key, ``n_shingles``, ``component_id`` and ``kept``.

    Documents are linked if the distinct runs of ``shingle`` words that they share are
    ``percent`` of all they have together.  ``component_id`` is the smallest key that links
    lead to; the document that has it is kept.  Candidates come from sketches, so a link at
    exactly 0.8 is missed with a chance of 3 in a million; each link is verified on full sets.

    Null texts and texts without words have no shingles, stay alone and are kept.  A document
    without a key takes part and is kept only if it has no other one to stand for it.
    Repeated rows get the same result.  Other columns are not read.

    Documents with equal sets are one class from the start.  In each group of classes with a
    common band key, all are compared with the member that shares most keys with others; what
    is still apart from it after that is compared with all others in groups of bounded size.
    """
    rows = add_sketch(docs.select(F.col(key).alias("key"), F.col(text).alias("text"), F.xxhash64(text).alias("text_code")), "text", shingle).drop("text")
    marked = tables.store(rows, "document-sketches")
    first = F.min(F.struct(F.isnull("key").alias("unnamed"), "key", "text_code", "n_shingles", "band_keys")).alias("first")
    classes = marked.filter("n_shingles > 0").groupBy("set_code").agg(first).select(
        F.monotonically_increasing_id().alias("node"), "set_code", F.col("first.key").alias("first_key"), "first.text_code", "first.n_shingles", "first.band_keys",
    )
    classes = tables.store(classes, "shingle-classes")

    placed = classes.select("node", "n_shingles", F.explode("band_keys").alias("key"))
    met = placed.groupBy("key").agg(F.count(F.lit(1)).alias("n")).filter("n > 1")
    members = tables.store(placed.join(met, "key"), "band-members")
    others = members.groupBy("node").agg(F.sum("n").alias("others"))
    sets = tables.store(_sets_of(docs, text, key, shingle, classes.join(others, "node", "left_semi")), "shingle-sets")

    members = tables.store(with_hubs(members, others), "members-and-hubs")
    links = tables.store(_links_to_hubs(members, sets, percent), "hub-links")
    roots = connected_components(links)
    more = tables.store(links_between(members, roots, sets, percent), "further-links")
    roots = connected_components(roots.union(more))

    rooted = classes.select("node", "set_code", "first_key").join(roots, "node", "left").withColumn("root", F.coalesce("root", "node"))
    rooted = tables.store(rooted, "class-roots")
    named = rooted.join(rooted.groupBy("root").agg(F.min("first_key").alias("component")), "root").select("set_code", "component")
    component = F.when(F.col("n_shingles") > 0, F.col("component")).otherwise(F.col("key"))
    return marked.join(named, "set_code", "left").select(
        F.col("key").alias(key), "n_shingles", component.alias("component_id"), F.col("key").eqNullSafe(component).alias("kept"),
    )
