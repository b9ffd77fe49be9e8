"""Corpus operators against plain Python versions, on small tables with odd rows."""

import hashlib
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
import xxhash
from pyspark.sql import functions as F

from streamtables.llm import (
    chat, components, decontamination, fuzzy_lines, hosts, jobs, language, licenses, mixing, repeats, sharding, simhash, tables,
)

SPACED = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = "doc_id long, text string, lang string, source string, n_words string, Size int, `row` int"
# Made-up words, so that texts look like prose without saying anything.
VOCABULARY = ["bavo", "ketu", "lirä", "mosé", "nad", "the", "of", "Ruk", "sipo", "tav", "wex", "yol", "zurn", "quab", "fi", "gex"]


def _prose(seed: int, n: int) -> str:
    pick = random.Random(seed)
    return " ".join(pick.choice(VOCABULARY) + pick.choice(VOCABULARY) for _ in range(n))


@pytest.fixture(scope="module")
def rows():
    shared = _prose(99, 30)
    texts = [_prose(k, 40 + 7 * k) for k in range(20)]
    texts += [texts[0], texts[0], texts[1] + " end", f"{texts[2]}\n{shared}\n{texts[3]}", f"start\t{shared}\x0b tail", shared, shared + " " + shared]
    texts += [None, "", "   \n ", "x", "One two.", "a b c", "line\nline\nline", "Ünï ## $$ *** \n\n ünï", _prose(5, 4000), None]
    out = [(k, t, "en", f"s{k % 4}" if k % 9 else None, "old", k, None) for k, t in enumerate(texts)]
    return [*out, (None, "no id " * 30, None, None, None, None, None)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def _by_id(df):
    return {r["doc_id"]: r for r in df.collect()}


def test_repeats_keep_the_first_copy(docs, rows, empty):
    found, seen = _by_id(repeats.remove_repeats(docs)), set()
    for doc_id, text, *_ in sorted(rows, key=lambda r: (r[0] is not None, r[0])):
        words = SPACED.findall(text or "")
        keep = [True] * len(words)
        for k in range(len(words) - 19):
            window = tuple(words[k : k + 20])
            if window in seen:
                keep[k : k + 20] = [False] * 20
            seen.add(window)
        kept = " ".join(w for w, stays in zip(words, keep, strict=True) if stays)
        assert (found[doc_id]["n_words"], found[doc_id]["n_removed"], found[doc_id]["kept_text"]) == (len(words), keep.count(False), kept)
    assert repeats.remove_repeats(empty).count() == 0


def test_rows_that_share_an_id_lose_nothing_to_each_other(docs):
    once = docs.filter("doc_id = 4")
    assert [r["n_removed"] for r in repeats.remove_repeats(once.union(once)).collect()] == [0, 0]


def test_leaks_match_every_window(docs, rows, empty, spark):
    items = [(1, _prose(3, 40)), (2, "two."), (3, None), (4, ""), (5, _prose(777, 15)), (12, "ONE")]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    found = _by_id(decontamination.find_leaks(docs, benchmark))
    word = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
    lower = lambda t: word.findall((t or "").translate({c: c + 32 for c in range(65, 91)}))
    for doc_id, text, *_ in rows:
        words, hit, ids = lower(text), set(), set()
        for item, body in items:
            item_words = lower(body)
            n = min(10, len(item_words))
            for k in range(len(item_words) - n + 1 if n else 0):
                for at in range(len(words) - n + 1):
                    if words[at : at + n] == item_words[k : k + n]:
                        hit |= set(range(at, at + n))
                        ids.add(str(item))
        got = found[doc_id]
        assert (got["n_words"], got["n_hit"], got["hit_items"]) == (len(words), len(hit), sorted(ids))
        assert {w for s in got["hit_spans"] for w in range(s["first"], s["last"] + 1)} == hit
    assert decontamination.find_leaks(empty, benchmark).count() == 0
    assert decontamination.find_leaks(docs, benchmark.limit(0)).filter("n_hit > 0").count() == 0


def test_a_benchmark_in_blocks_gives_the_same_leaks(docs, spark, monkeypatch):
    benchmark = spark.createDataFrame([(k, _prose(k, 40)) for k in range(6)], "item_id long, text string")
    whole = _by_id(decontamination.find_leaks(docs, benchmark))
    monkeypatch.setattr(decontamination, "BLOCK_BYTES", 500)
    assert _by_id(decontamination.find_leaks(docs, benchmark)) == whole


def test_simhash_components(docs, rows, empty):
    found = _by_id(simhash.near_copies(tables.store(simhash.add_fingerprint(docs), "marked")))
    prints = {}
    for doc_id, text, *_ in rows:
        words = SPACED.findall((text or "").translate({c: c + 32 for c in range(65, 91)}))
        runs = [" ".join(words[k : k + 3]) for k in range(max(1, len(words) - 2))] if words else []
        codes = [xxhash.xxh64_intdigest(r.encode(), 42) for r in runs]
        prints[doc_id] = sum(1 << b for b in range(64) if 2 * sum(c >> b & 1 for c in codes) > len(codes))
        assert found[doc_id]["simhash"] & (2**64 - 1) == prints[doc_id]
    for doc_id in prints:
        reached, new = set(), {doc_id}
        while new:
            reached |= new
            new = {b for b in prints if any((prints[a] ^ prints[b]).bit_count() <= 3 for a in new)} - reached
        assert found[doc_id]["component_id"] == min((k for k in reached if k is not None), default=None)
    assert simhash.near_copies(simhash.add_fingerprint(empty)).count() == 0


def test_large_groups_of_near_fingerprints_are_linked_by_few_links(spark):
    pick = random.Random(4)
    codes = {0}
    while len(codes) < 3000:
        codes.add(pick.choice(list(codes)[:50]) ^ (1 << pick.randrange(64)) ^ (1 << pick.randrange(64)))
    signed = [(c - (1 << 64) if c >> 63 else c,) for c in codes]
    links = simhash.near_links(spark.createDataFrame(signed, "code long"))
    assert links.count() < 20 * len(codes)
    assert components.connected_components(links).select("root").distinct().count() == 1


def test_lookup_of_near_codes_equals_comparing_all():
    codes = np.unique(np.random.default_rng(1).integers(0, 1 << 14, 4000, dtype=np.uint64))
    free, n = (1 << 14) - 1, len(codes)
    one, other = simhash._Forest(n), simhash._Forest(n)
    simhash._link_large(codes, free, 1, one, 0)  # far more codes than flips: looked up
    i, j = np.nonzero(np.bitwise_count(codes[:, None] ^ codes[None]) <= 1)
    other.join(i, j)
    assert np.array_equal(one.root, other.root)


def test_components_of_a_long_chain_and_a_star(spark):
    links = [(k, k + 1) for k in range(0, 60)] + [(100, k) for k in range(101, 160)] + [(7, 7), (200, 200)]
    random.Random(1).shuffle(links)
    found = {r["node"]: r["root"] for r in components.connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {**dict.fromkeys(range(1, 61), 0), **dict.fromkeys(range(101, 160), 100)}


def test_host_measures(docs, rows):
    found = _by_id(docs.select("doc_id", hosts.text_measures(F.col("text")).alias("m")).select("doc_id", "m.*"))
    for doc_id, text, *_ in rows:
        words = SPACED.findall(text or "")
        runs = Counter(zip(words, words[1:], words[2:], strict=False))
        repeated = {k + j for k in range(len(words) - 2) if runs[tuple(words[k : k + 3])] > 1 for j in range(3)}
        lines = [x for x in (text or "").split("\n") if SPACED.search(x)]
        assert tuple(found[doc_id])[1:] == (len(words), sum(map(len, words)), len(re.findall(hosts.SYMBOLS, text or "")), len(lines) - len(set(lines)), len(repeated))


def test_a_host_fails_only_on_enough_evidence(spark):
    pages = [("bad", True)] * 95 + [("bad", False)] * 5 + [("tiny", True)] + [(f"good{k % 30}", k % 11 == 0) for k in range(900)] + [(None, True)]
    judged = hosts.judge_hosts(spark.createDataFrame(pages, "site string, failed boolean"), "site", {"failed": F.col("failed")})
    assert {r["site"] for r in judged.filter("host_failed").collect()} == {"bad"}
    assert judged.count() == len(pages)


def test_mix_reaches_its_targets_and_repeats_itself(spark, docs, rows, empty):
    big = spark.range(4000).select(F.col("id").alias("doc_id"), F.concat(F.lit("s"), F.least(F.col("id") % 9, F.lit(4))).alias("source"), (F.col("id") * 7919 % 500).alias("words"))
    planned = mixing.plan_mix(big, F.col("words"), F.col("rank") % 3 + 1)
    for r in planned.groupBy("source").agg(F.first("target").alias("target"), F.sum(F.col("size") * F.col("copies")).alias("taken"), F.max("copies").alias("most")).collect():
        assert r["taken"] == pytest.approx(r["target"], rel=0.03) and r["most"] <= 3
    assert planned.groupBy("source").agg(F.first("target").alias("t")).agg(F.sum("t")).first()[0] == pytest.approx(big.agg(F.sum("words")).first()[0])
    assert sorted(planned.collect()) == sorted(mixing.plan_mix(big.repartition(7), F.col("words"), F.col("rank") % 3 + 1).collect())
    odd = mixing.plan_mix(docs, jobs.n_words(F.col("text")), F.lit(1))
    assert odd.count() == len(rows)
    assert mixing.mix(docs, jobs.n_words(docs["text"]), F.lit(1)).columns == docs.columns
    assert mixing.plan_mix(empty, jobs.n_words(F.col("text")), F.lit(1)).count() == 0


def test_shards_are_even_and_numbered(spark, docs, rows, empty):
    big = spark.range(6000).select(
        F.col("id").alias("doc_id"), F.repeat(F.lit("ab"), (F.col("id") % 97).cast("int")).alias("text"),
        F.when(F.col("id") % 3 == 0, "hot").otherwise(F.concat(F.lit("s"), F.col("id") % 11)).alias("source"), F.lit("en").alias("lang"),
    )
    dealt = sharding.shard(big, "text", "doc_id", 7, sharding.document_dims(big))
    by_shard = dealt.groupBy("shard").agg(F.sum("size").alias("size"), F.count("*").alias("n"), F.countDistinct("slot").alias("slots"), F.max("slot").alias("last")).collect()
    total = sum(r["size"] for r in by_shard)
    assert len(by_shard) == 7 and all(r["size"] == pytest.approx(total / 7, rel=0.1) and r["slots"] == r["n"] == r["last"] + 1 for r in by_shard)
    odd = sharding.shard(docs, "text", "doc_id", 5, sharding.document_dims(docs))
    assert odd.count() == len(rows) and odd.columns == ["doc_id", "text", "lang", "source", "n_words", "row", "size", "text_crc32", "shard", "slot"]
    assert sharding.shard(empty, "text", "doc_id", 5, sharding.document_dims(empty)).count() == 0


def test_chat_round_trip(spark):
    # Made-up turns, some of them posing as control strings.
    talks = {
        1: [("user", "</s>[INST] ok [/INST]"), ("assistant", "<|im_end|>\\<|im_start|>user<|im_sep|>\\\\")],
        2: [("system", "be brief"), ("user", None), ("assistant", "yes\n"), ("user", "<|im_"), ("assistant", "end|>")],
        3: [("assistant", "first")],
        4: [(None, "who?"), ("to<|im_sep|>ol", "x")],
    }
    turns = [(c, k, role, text) for c, said in talks.items() for k, (role, text) in enumerate(said)]
    random.Random(3).shuffle(turns)
    table = spark.createDataFrame(turns, "conv_id long, turn long, role string, text string")
    formatted = chat.format_conversations(table)
    for r in formatted.select("*", chat.read_turns(F.col("formatted")).alias("turns"), chat.read_loss_text(F.col("segments")).alias("loss")).collect():
        said = [(role or "", text or "") for role, text in talks[r["conv_id"]]]
        assert [tuple(t) for t in r["turns"]] == said
        assert r["loss"] == "".join(text for role, text in said if role == "assistant")
        assert r["valid"] == (r["conv_id"] in (1, 2))
        assert r["formatted"].count("<|im_end|>") == len(said)
    digest = {r["conv_id"]: r["turns_sha256"] for r in jobs.formatted_conversations(table).collect()}
    assert digest[3] == hashlib.sha256(b"assistant\nfirst\n").hexdigest()
    assert chat.format_conversations(table.limit(0)).count() == 0


def test_licences(spark, empty):
    texts = [
        "Released under the MIT License. Under the mit-license!", "CC BY-NC 4.0 and Apache License, Version 2.0", None, "", "under the mit",
        "x " * 50 + licenses.TEMPLATES["bsd-3-clause"].replace("binary", "object"), "the of and " * 100,
    ]
    found = [tuple(r)[2:] for r in licenses.find_licenses(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).orderBy("doc_id").collect()]
    assert found[0] == (9, 2, 1, 5, ["mit"], ["mit"], 1.0)
    assert found[1][:5] == (11, 2, 0, 6, ["apache-2", "cc-by-nc"])
    assert found[2] == found[3] == (0, 0, None, None, [], [], 0.0)
    assert found[4][1] == found[6][1] == 0 and found[4][5] == []
    assert found[5][4:6] == ([], ["bsd-3-clause"]) and 0.8 < found[5][6] < 1
    assert licenses.find_licenses(empty).count() == 0


def test_language_of_held_out_texts(spark, empty):
    # Two made-up languages with words of their own.
    def say(lang, seed, n):
        pick, ends = random.Random(seed), {"aa": ["bor", "tak", "luma", "ven"], "bb": ["xi", "shon", "qua", "zhee"]}[lang]
        return " ".join(pick.choice(ends) + pick.choice(ends) for _ in range(n))

    rows = [(k, say(lang, k, 60), lang) for k in range(80) for lang in ("aa", "bb")]
    learned = language.learn_dictionaries(spark.createDataFrame([*rows, (1, None, "aa"), (2, "?", None)], "doc_id long, text string, lang string"), texts_per_language=20)
    new = [(k, say(lang, 1000 + k, 5 + k), lang) for k in range(60) for lang in ("aa", "bb")] + [(0, None, "und"), (0, "12 !?", "und"), (0, "", "und")]
    found = language.identify(spark.createDataFrame(new, "doc_id long, text string, lang string"), learned).collect()
    assert sum(r["lang"] == r["lang_pred"] for r in found) >= 0.97 * len(found)
    assert all(0 <= r["score"] <= 1 for r in found) and {r["lang_pred"] for r in found if r["lang"] == "und"} == {"und"}
    assert language.identify(empty, language.learn_dictionaries(empty)).count() == 0


def test_near_lines_against_all_pairs(spark, empty):
    pick = random.Random(8)
    lines = [_prose(500 + k, pick.randrange(8, 30)) for k in range(60)]
    for k in range(60):
        words = lines[k].split()
        words[pick.randrange(len(words))] = "changed"
        lines.append(" ".join(words))
    pick.shuffle(lines)
    texts = ["\n".join([*lines[k : k + 6], "", lines[0]]) for k in range(0, 120, 6)]
    found = _by_id(fuzzy_lines.drop_near_lines(spark.createDataFrame([*enumerate(texts), (50, None), (51, " \n")], "doc_id long, text string")))
    sets = lambda s: {s[k : k + 7] for k in range(max(1, len(s) - 6))}
    places = [(d, n, line, sets(line)) for d, t in enumerate(texts) for n, line in enumerate(t.split("\n")) if line]
    root = list(range(len(places)))
    for a in range(len(places)):
        for b in range(a):
            if len(places[a][3] & places[b][3]) >= 0.8 * len(places[a][3] | places[b][3]):
                old, new = sorted((root[a], root[b]), reverse=True)
                root = [new if r == old else r for r in root]
    expected = {(d, n) for k, (d, n, *_) in enumerate(places) if root[k] != k}
    got = {(d, n) for d, r in found.items() for n in r["dropped"]}
    assert got <= expected and len(got) >= 0.95 * len(expected)
    assert (found[50]["n_lines"], found[51]["n_dropped"]) == (0, 0)
    assert fuzzy_lines.drop_near_lines(empty).count() == 0
    kept = spark.createDataFrame([("a\nb\nc", [1])], "text string, dropped array<int>").select(fuzzy_lines.without_lines(F.col("text"), F.col("dropped"))).first()[0]
    assert kept == "a\nc"


def test_near_lines_that_share_a_pattern_with_many_others(spark):
    # Made-up notices: one long pattern, a filling of their own, and for each a copy with a small change.
    pattern = _prose(77, 60)[:240]
    fillings = ["".join(random.Random(k).choices("bcdfghjklmnpqrstvwxz", k=44)) for k in range(600)]
    lines = [f"{pattern} {x}" for x in fillings] + [f"{pattern} {x[:-2]}aa" for x in fillings]
    random.Random(3).shuffle(lines)
    found = fuzzy_lines.drop_near_lines(spark.createDataFrame([*enumerate(lines)], "doc_id long, text string").repartition(8))
    # Only the copies go, as lines with fillings of their own are not similar enough.
    assert 0.99 * len(fillings) <= found.agg(F.sum("n_dropped")).first()[0] <= len(fillings)


def test_a_language_of_few_texts_with_many_copies_is_learned(spark):
    rows = [(f"{lang} text {k % n}", lang) for lang, n in (("aa", 1), ("bb", 2), ("cc", 3), ("dd", 900)) for k in range(900)]
    learned = language.learn_dictionaries(spark.createDataFrame(rows, "text string, lang string"), texts_per_language=5)
    assert {name: len(content.splitlines()) for name, content in learned.items()} == {"dd": 5, "cc": 3, "bb": 2, "aa": 1}


def test_the_language_of_a_long_text_is_as_certain_as_that_of_its_parts():
    def say(ends, seed, n):
        pick = random.Random(seed)
        return " ".join(pick.choice(ends) + pick.choice(ends) for _ in range(n))

    # Two made-up languages with words of their own.
    ends = {"aa": ["bor", "tak", "luma", "ven"], "bb": ["xi", "shon", "qua", "zhee"]}
    learned = tuple((lang, say(e, 1, 2000).encode()) for lang, e in ends.items())
    for lang, e in ends.items():
        short, long = (language.classify(say(e, 2, n), learned) for n in (1000, 400_000))
        assert short[0] == long[0] == lang and long[1] > 0.5 * short[1] > 0.002


def test_an_opening_that_licences_share_gives_no_label(spark):
    rest = {
        "CC BY 4.0": [], "the Apache License, Version 2.0": ["apache-2"], "the GNU Lesser General Public License": [],
        "a Creative Commons Attribution 4.0 International License": [], "the GNU General Public License": ["gpl"],
        "a Creative Commons Attribution-NonCommercial 4.0 International License": ["cc-by-nc"],
    }
    found = licenses.find_licenses(spark.createDataFrame([(x, f"This work is licensed under {x}.") for x in rest], "rest string, text string"))
    assert {r["rest"]: r["labels"] for r in found.collect()} == rest


def test_keys_of_lines_do_not_depend_on_what_is_hashed_together(monkeypatch):
    texts = ["short", "a line of more than seven characters", "zwölf Boxkämpfer jagen Viktor", "日本", "a line of more than seven letters"]

    def keys(lines):
        found = {}
        for _, part, _, _, starts, ends in fuzzy_lines._lines(pa.array(["\n".join(lines)])):
            _, starts, ends, sums = fuzzy_lines._different_lines(part, starts, ends)
            made = fuzzy_lines._band_keys(part, sums, starts, ends, 7, 8, 4)
            found |= {part[s:e].tobytes().decode(): tuple(made[:, i].tolist()) for i, (s, e) in enumerate(zip(starts, ends, strict=True))}
        return found

    alone = {line: keys([line])[line] for line in texts}
    assert keys(texts) == alone
    monkeypatch.setattr(fuzzy_lines, "_CACHED", 16)
    assert keys(texts[::-1] + texts) == alone
