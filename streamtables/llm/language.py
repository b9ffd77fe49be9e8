"""Tell the language of a text by which language's sample helps most to compress it."""

from __future__ import annotations

from functools import cache

import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from streamtables.llm import tables
from streamtables.llm.arrow import add_columns

UNKNOWN = "und"
#: A text is compressed in pieces of this size.  A dictionary helps most at the beginning, so
#: each piece starts from it anew and the margin does not shrink with the length of the text.
_PIECE_BYTES = 8 << 10


def _plain(text: str) -> bytes:
    return text.lower().encode()


def learn_dictionaries(labelled: DataFrame, text: str = "text", lang: str = "lang", texts_per_language: int = 64, dictionary_bytes: int = 64 << 10) -> dict[str, bytes]:
    """A raw-content dictionary for each language, from a bounded sample of labelled texts.

    The sample is the ``texts_per_language`` different texts of each language with the smallest
    hashes, of which the first ``dictionary_bytes`` bytes are kept.  Rows without text or label
    teach nothing; a language with fewer texts gives all of them.  The languages stand in the
    order of their number of different texts, so that the most frequent one wins a tie.
    """
    known = labelled.select(F.col(lang).alias("lang"), F.col(text).alias("text")).dropna().withColumn("place", F.xxhash64("text"))
    places = tables.store(known.select("lang", "place").distinct(), "labelled-texts")
    counts = {r["lang"]: r["count"] for r in places.groupBy("lang").count().collect()}
    turn = F.row_number().over(Window.partitionBy("lang").orderBy("place"))
    chosen = places.withColumn("turn", turn).filter(F.col("turn") <= texts_per_language).select("lang", "place")
    # The beginning is enough, as no more than this is kept; copies count once.
    taught = known.join(F.broadcast(chosen), ["lang", "place"]).select("lang", "place", F.substring("text", 1, dictionary_bytes).alias("text"))
    sample = taught.groupBy("lang", "place").agg(F.min("text").alias("text")).orderBy("place", "lang").collect()
    out: dict[str, bytes] = {}
    for r in sample:
        held = out.get(r["lang"], b"")
        if len(held) < dictionary_bytes:
            out[r["lang"]] = held + _plain(r["text"])[: dictionary_bytes - len(held)] + b"\n"
    return {name: out[name] for name in sorted(out, key=lambda name: (-counts[name], name))}


@cache
def _compressors(dictionaries: tuple[tuple[str, bytes], ...], level: int) -> list[tuple[str, zstandard.ZstdCompressor]]:
    out = []
    for name, content in dictionaries:
        learned = zstandard.ZstdCompressionDict(content, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
        learned.precompute_compress(level=level)
        out.append((name, zstandard.ZstdCompressor(dict_data=learned, write_content_size=False)))
    return out


def classify(text: str | None, dictionaries: tuple[tuple[str, bytes], ...], level: int = 6) -> tuple[str, float]:
    """The language whose dictionary gives the smallest output, and by what part it beats the next."""
    if not dictionaries or not text or not any(map(str.isalpha, text)):
        return UNKNOWN, 0.0
    # A text that hardly shrinks is stored as it is, whatever the dictionary; the blanks prevent that.
    body = _plain(text)
    pieces = [b" " * 32 + body[at : at + _PIECE_BYTES] for at in range(0, len(body), _PIECE_BYTES)]
    sizes = sorted((sum(len(c.compress(piece)) for piece in pieces), place, name) for place, (name, c) in enumerate(_compressors(dictionaries, level)))
    margin = 1.0 if len(sizes) == 1 else (sizes[1][0] - sizes[0][0]) / sizes[1][0]
    return sizes[0][2], margin


def identify(docs: DataFrame, dictionaries: dict[str, bytes], text: str = "text") -> DataFrame:
    """Add ``lang_pred`` and ``score`` (0 to 1) to every document, from its whole text.

    The score is the part by which the best language's output is smaller than the second
    best's.  Null texts, texts without a letter, and all texts if no language was learned get
    ``und`` and 0.  Equal sizes go to the language learned first.  Case doesn't count.  The new columns replace
    columns of the same name.
    """
    at = docs.columns.index(text)
    sent = docs.sparkSession.sparkContext.broadcast(tuple(dictionaries.items()))

    def compute(batch: pa.RecordBatch) -> list[pa.Array]:
        found = [classify(x.as_py(), sent.value) for x in batch.column(at)]
        return [pa.array([x[0] for x in found], pa.string()), pa.array([x[1] for x in found], pa.float64())]

    return add_columns(docs, "lang_pred string, score double", compute)


def accepted(min_margin: float = 0.002) -> Column:
    """Whether an identified document's language is known by a wide enough margin."""
    return (F.col("lang_pred") != UNKNOWN) & (F.col("score") >= min_margin)
