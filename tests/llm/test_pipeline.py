"""Each stage of the corpus pipeline on a small made-up corpus with odd rows."""

import random

import pytest
from pyspark.sql import functions as F

import corpus_pipeline

# Made-up words of two languages.
WORDS = {"aa": ["bavo", "ketu", "sipo", "tavi", "lomu", "niro"], "bb": ["zurn", "quab", "wexk", "gryf", "yolt", "strik"]}
COLUMNS = ["score", "row_number", "simhash", "n_words", "lang_pred", "place", "component_id", "n_hit", "hit_spans", "hit_items", "row", "words", "text_hash"]


def _text(lang: str, seed: int, n: int = 60) -> str:
    pick = random.Random(seed)
    return " ".join(pick.choice(WORDS[lang]) + pick.choice(WORDS[lang]) for _ in range(n))


@pytest.fixture(scope="module")
def docs(spark):
    texts = [(k, _text(lang, k), lang, f"s{k % 3}") for k, lang in enumerate(["aa", "bb"] * 40)]
    texts += [(80, texts[5][1], "bb", "s1"), (81, texts[5][1] + " more", None, None), (82, None, "aa", "s1"), (83, "", "bb", None), (84, "123 456", None, "s2")]
    texts += [(85, f"start {_text('aa', 999, 30)} end", "aa", "s0"), (86, _text("aa", 86, 20_000), None, "s0"), texts[7], (None, _text("bb", 87), "bb", "s2")]
    df = spark.createDataFrame(texts, "doc_id long, text string, lang string, source string")
    return df.select("*", *(F.concat(F.lit(f"{name} of "), F.coalesce(F.col("doc_id").cast("string"), F.lit("none"))).alias(name) for name in COLUMNS)).repartition(3)


@pytest.fixture(scope="module")
def base(spark, docs, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("corpus"))
    docs.write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(1, _text("aa", 999, 30)), (2, None), (3, "")], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    return folder


def _kept(df, docs):
    """Ids of the rows left, after checking that every other column is as it was."""
    assert df.columns == docs.columns
    rows = df.collect()
    for r in rows:
        assert [r[c] for c in COLUMNS] == [f"{c} of {'none' if r['doc_id'] is None else r['doc_id']}" for c in COLUMNS]
    return sorted((r["doc_id"] for r in rows), key=lambda x: (x is None, x))


def test_language_stage_labels_and_rejects(spark, docs, base):
    found = corpus_pipeline.known_language(spark, docs, base)
    assert _kept(found, docs) == [*range(8), 7, *range(8, 82), 85, 86, None]
    assert {r["doc_id"]: r["lang"] for r in found.filter("doc_id IN (81, 86)").collect()} == {81: "bb", 86: "aa"}


def test_near_copies_leave_one_document(spark, docs, base):
    found = _kept(corpus_pipeline.one_of_near_copies(spark, docs, base), docs)
    # 80 and 81 are copies of 5, row 7 stands twice, and 83 has no words like 82.
    assert found == [*range(80), 82, 84, 85, 86, None]


def test_leaking_documents_go(spark, docs, base):
    assert _kept(corpus_pipeline.without_leaks(spark, docs, base), docs) == [*range(8), 7, *range(8, 85), 86, None]


def test_mixed_documents_are_whole_rows(spark, docs, base):
    found = _kept(corpus_pipeline.mixed_sources(spark, docs, base), docs)
    assert set(found) <= {*range(87), None} and len(set(found)) > 40


@pytest.mark.parametrize("name", [name for name, _ in corpus_pipeline.STAGES])
def test_stages_take_empty_tables(spark, docs, base, name):
    stage = dict(corpus_pipeline.STAGES)[name]
    found = stage(spark, docs.limit(0), base)
    assert found.count() == 0 and set(docs.columns) <= set(found.columns)


def test_run_shards_what_all_stages_keep(spark, docs, base):
    found = corpus_pipeline.run(spark, base)
    assert set(docs.columns) <= set(found.columns)
    ids = {r["doc_id"] for r in found.collect()}
    assert ids and not ids & {80, 81, 82, 83, 84, 85}
    assert found.filter("shard NOT BETWEEN 0 AND 23").count() == 0
