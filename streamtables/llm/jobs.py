"""Corpus jobs over a deployment's tables: each takes ``(spark, base)`` and returns a table of digests.

The operators keep the real outputs (texts, spans, formatted conversations); these jobs
run them over whole tables and report, per document or conversation, what they did.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from streamtables.llm import (
    chat, decontamination, fuzzy_lines, hosts, language, licenses, mixing, repeats, search, sharding, simhash, sketches, tables,
)
from streamtables.sources.tables import read_table


def _hex_digest(text: Column) -> Column:
    return F.sha2(text.cast("binary"), 256)


def n_words(text: Column) -> Column:
    """Words of a text, 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(tables.SPACED_WORD)), F.lit(0))


def source_mix(spark: SparkSession, base: str) -> DataFrame:
    """Mix all documents with source weights 1, 2, 3, repeating, at most three copies each.

    One row per document: its words, its source's words and target, and the words taken.
    """
    docs = read_table(spark, base, "documents").select("doc_id", "source", "text")
    sized = docs.select("doc_id", "source", n_words(F.col("text")).alias("words"))
    mixed = mixing.plan_mix(sized, F.col("words"), weight=F.col("rank") % 3 + 1)
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"), "copies")


def formatted_conversations(turns: DataFrame) -> DataFrame:
    """Format conversations and report what can be read back from the formatted text."""
    template = chat.ChatTemplate()
    talks = chat.format_conversations(turns, template)
    read = talks.select(
        "conv_id", "valid", F.length("formatted").cast("long").alias("formatted_chars"),
        chat.read_turns(F.col("formatted"), template).alias("turns"),
        chat.read_loss_text(F.col("segments"), template).alias("loss_text"),
    )
    said = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return read.select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"), _hex_digest(said).alias("turns_sha256"),
        F.length("loss_text").cast("long").alias("loss_chars"), _hex_digest(F.col("loss_text")).alias("loss_sha256"),
        "formatted_chars", "valid",
    )


def metadata_shards(spark: SparkSession, base: str, shards: int = 24) -> DataFrame:
    """Deal all documents into shards of near equal bytes by length, source and language."""
    docs = read_table(spark, base, "documents").select("doc_id", "text", "source", "lang")
    dealt = sharding.shard(docs, "text", "doc_id", shards, sharding.document_dims(docs))
    return dealt.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


#: A document fails when a measure passes these limits.
HOST_RULES = {
    "short": "n_words < 50",
    "repetitive": "100 * n_repeat_words > 50 * n_words",
    "symbols": "10 * n_symbols > word_chars",
    "copied_lines": "n_dup_lines > 20",
}


def host_quality(spark: SparkSession, base: str) -> DataFrame:
    """Quality measures of every document, and whether it and its source pass the rules."""
    docs = read_table(spark, base, "documents").select("doc_id", "source", "text")
    measured = tables.store(docs.select("doc_id", "source", hosts.text_measures(F.col("text")).alias("m")).select("doc_id", "source", "m.*"), "document-measures")
    rules = {name: F.expr(rule) for name, rule in HOST_RULES.items()}
    judged = hosts.judge_hosts(measured, "source", rules)
    failed = rules["short"] | rules["repetitive"]
    return judged.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        failed.alias("base_failed"), (~failed & ~F.col("host_failed")).alias("kept"), "host_failed",
    )


def repeated_passages(spark: SparkSession, base: str) -> DataFrame:
    """Remove passages of 20 words or more that stand earlier in the corpus, from all documents."""
    docs = read_table(spark, base, "documents").select("doc_id", "text")
    kept = repeats.remove_repeats(docs, length=20)
    return kept.select("doc_id", "n_words", "n_removed", _hex_digest(F.col("kept_text")).alias("kept_sha256"))


def benchmark_leaks(spark: SparkSession, base: str) -> DataFrame:
    """Benchmark passages of 10 words found in all documents, with the items they come from."""
    docs = read_table(spark, base, "documents").select("doc_id", "text")
    found = decontamination.find_leaks(docs, read_table(spark, base, "benchmark"), length=10)
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("hit_items").cast("long").alias("n_items"),
        _hex_digest(F.array_join("hit_items", ",")).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"),
    )


def license_labels(spark: SparkSession, base: str) -> DataFrame:
    """Licence statements and licence texts in all documents."""
    found = licenses.find_licenses(read_table(spark, base, "documents").select("doc_id", "text"))
    return found.select(
        "doc_id", "n_words", F.col("n_phrases").alias("n_base"), "first_word", "last_word",
        F.array_join("phrase_labels", ",").alias("base_labels"), F.array_join("labels", ",").alias("labels"), "score",
    )


def predicted_languages(spark: SparkSession, base: str) -> DataFrame:
    """Language of all documents, learned from the labels of two thirds of them.

    The other third, chosen by a checksum of the id, is held out to measure accuracy.
    """
    docs = read_table(spark, base, "documents").select("doc_id", "text", "lang")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 3 == 1, F.lit(False))
    learned = language.learn_dictionaries(docs.filter(~held_out))
    found = language.identify(docs.select("doc_id", "text", held_out.alias("held_out")), learned)
    return found.select("doc_id", "held_out", "lang_pred", "score")


def near_equal_lines(spark: SparkSession, base: str) -> DataFrame:
    """Lines of all documents that repeat an earlier line exactly or nearly."""
    return fuzzy_lines.drop_near_lines(read_table(spark, base, "documents").select("doc_id", "text"))


def near_copy_components(spark: SparkSession, base: str) -> DataFrame:
    """SimHash of all documents over three-word shingles, and the component of near copies."""
    docs = read_table(spark, base, "documents").select("doc_id", "text")
    marked = tables.store(simhash.add_fingerprint(docs, shingle=3).select("doc_id", "simhash"), "document-fingerprints")
    found = simhash.near_copies(marked, max_bits=3)
    return found.select("doc_id", F.lower(F.lpad(F.hex("simhash"), 16, "0")).alias("fingerprint"), "component_id")


def ranked_documents(spark: SparkSession, base: str) -> DataFrame:
    """The 50 best documents for the text of each benchmark item, to review what comes close to it."""
    docs = read_table(spark, base, "documents").select("doc_id", "text")
    index = tables.store(search.index_documents(docs), "search-index", search.STORE_OPTIONS)
    return search.search(index, read_table(spark, base, "benchmark").select("item_id", "text"), k=50)


def near_duplicate_components(spark: SparkSession, base: str) -> DataFrame:
    """Documents that share 80 % of their four-word shingles, and the one kept of each group."""
    return sketches.near_duplicates(read_table(spark, base, "documents").select("doc_id", "text"), shingle=4, percent=80)
