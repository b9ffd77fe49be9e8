"""Quality rules judged per host: a few failing pages do not condemn a site, a failing site does."""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from streamtables.llm import tables

SYMBOLS = "[#*$%&|<>]"


def _let(value: Column, then: Callable[[Column], Column]) -> Column:
    """Compute ``value`` once and use it many times in ``then``."""
    return F.transform(F.array(value), then)[0]


def text_measures(text: Column) -> Column:
    """Counts that the quality rules use, as a struct; a null text counts as empty.

    ``n_words`` and ``word_chars`` (code points in words); ``n_symbols``; ``n_dup_lines``
    (lines with a word that equal an earlier line); ``n_repeat_words`` (words inside a run
    of three words that stands in the text twice or more).
    """
    text = F.coalesce(text, F.lit(""))

    def repeated_words(words: Column) -> Column:
        runs = F.transform(
            F.slice(words, 1, F.greatest(F.size(words) - 2, F.lit(0))),
            lambda word, i: F.struct(F.xxhash64(word, F.get(words, i + 1), F.get(words, i + 2)).alias("code"), i.alias("at")),
        )

        def places(found: Column) -> Column:
            same = lambda run, i: run["code"] == F.get(found, i)["code"]
            twice = F.filter(found, lambda run, i: F.coalesce(same(run, i + 1), F.lit(False)) | ((i > 0) & F.coalesce(same(run, i - 1), F.lit(False))))
            return F.sort_array(F.transform(twice, lambda run: run["at"]))

        # A run covers three words, less those that the next repeated run covers too.
        covered = lambda at: F.aggregate(
            F.transform(at, lambda p, i: F.least(F.lit(3), F.coalesce(F.get(at, i + 1) - p, F.lit(3)))), F.lit(0).cast("long"), lambda a, b: a + b,
        )
        return _let(F.sort_array(runs), lambda found: _let(places(found), covered))

    def measures(words: Column) -> Column:
        return F.struct(
            F.size(words).cast("long").alias("n_words"),
            F.length(F.array_join(words, "")).cast("long").alias("word_chars"),
            repeated_words(words).alias("n_repeat_words"),
        )

    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(tables.SPACED_WORD))
    counted = _let(F.filter(F.split(text, r"[\x20\x09-\x0D]+"), lambda word: word != ""), measures)
    return F.struct(
        counted["n_words"].alias("n_words"),
        counted["word_chars"].alias("word_chars"),
        (F.length(text) - F.length(F.regexp_replace(text, SYMBOLS, ""))).cast("long").alias("n_symbols"),
        _let(lines, lambda kept: F.size(kept) - F.size(F.array_distinct(kept))).cast("long").alias("n_dup_lines"),
        counted["n_repeat_words"].alias("n_repeat_words"),
    )


def host_rates(measured: DataFrame, host: str, rules: Mapping[str, Column]) -> DataFrame:
    """Each host's failure rate per rule, drawn towards the rate of all hosts.

    A beta prior is fitted to the hosts' rates by their mean and variance, separately for
    each rule.  A host with few documents stays near the mean; one with many shows its own
    rate.  Columns: ``host``, ``host_rows`` and ``rate_<rule>``.
    """
    failed = [F.sum(F.coalesce(rule, F.lit(False)).cast("long")).alias(f"failed_{name}") for name, rule in rules.items()]
    hosts = tables.store(measured.filter(F.col(host).isNotNull()).groupBy(F.col(host).alias("host")).agg(F.count(F.lit(1)).alias("host_rows"), *failed), "host-failures")
    moments = []
    for name in rules:
        failures, n = F.col(f"failed_{name}"), F.sum("host_rows")
        mean = F.sum(failures) / n
        # Between hosts, weighted by their documents, less what chance alone would give.
        spread = F.sum(failures * failures / F.col("host_rows")) / n - mean * mean - mean * (1 - mean) * (F.count(F.lit(1)) - 1) / n
        moments += [mean.alias(f"mean_{name}"), spread.alias(f"var_{name}")]
    prior = hosts.agg(*moments)
    rates = []
    for name in rules:
        mean, var = F.col(f"mean_{name}"), F.col(f"var_{name}")
        # Documents that the prior counts for: two, as an even prior has, if hosts differ much, and many if they are alike.
        strength = F.when(var > 0, F.greatest(mean * (1 - mean) / var - 1, F.lit(2.0))).otherwise(F.lit(1e6))
        rates.append(((F.col(f"failed_{name}") + strength * mean) / (F.col("host_rows") + strength)).alias(f"rate_{name}"))
    return hosts.join(F.broadcast(prior)).select("host", "host_rows", *rates)


def judge_hosts(measured: DataFrame, host: str, rules: Mapping[str, Column], max_rate: float = 0.5) -> DataFrame:
    """Add ``host_failed``: whether the document's host fails a rule at a rate above ``max_rate``.

    ``rules`` maps a name to a condition that is true where a document fails; null counts
    as passed.  Documents without a host have no host to blame and get false.  A column
    ``host_failed`` in the input is replaced; other columns and repeated rows stay.
    """
    bad = F.lit(False)
    for name in rules:
        bad = bad | (F.col(f"rate_{name}") > max_rate)
    verdicts = tables.store(host_rates(measured, host, rules).select("host", bad.alias("verdict")), "host-verdicts")
    work = tables.packed(measured, of=measured[f"`{host}`"])
    joined = work.join(verdicts, F.col("of") == F.col("host"), "left")
    return tables.with_results(joined, "row", host_failed=F.coalesce("verdict", F.lit(False)))
