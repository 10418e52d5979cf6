"""Judge documents by rules on their text and by how often their host breaks those rules.

A host with few documents says little about itself, so its failure rate is shrunk towards
the rate of all hosts: a beta prior is fitted to the hosts' rates by their moments, and the
posterior mean decides.  All of it is DataFrame functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from agendakit.llm.store import saved
from agendakit.llm.words import WORD_SQL

MIN_WORDS = 10
MAX_REPEAT_PERCENT = 20
WINDOW = 5
SYMBOLS = r"[#*$%&|<>]"
MAX_HOST_RATE = 0.5
BROADCAST_HOSTS = 100_000
SALTS = 32


def bound_to(value: Column, use) -> Column:
    """``use(value)`` with ``value`` worked out once, however often ``use`` reads it."""
    return F.transform(F.array(value), use)[0]


def _repeated_words(words: Column) -> Column:
    """Words that lie in a run of five words which the text holds twice or more.

    Runs are compared by a 64-bit hash.  Only a text with a repeated run has its runs
    sorted with their places; there, each repeated run adds the words up to the next one.
    """
    def count(w: Column) -> Column:
        runs = F.transform(F.sequence(F.lit(0), F.size(w) - WINDOW),
                           lambda i: F.xxhash64(*[F.get(w, i + k) for k in range(WINDOW)]))

        def covered(h: Column) -> Column:
            placed = F.sort_array(F.transform(h, lambda x, i: F.struct(x.alias("h"), i.alias("i"))))

            def places(p: Column) -> Column:
                twice = F.filter(p, lambda x, i: (F.get(p, i - 1)["h"] == x["h"]) | (F.get(p, i + 1)["h"] == x["h"]))
                return F.sort_array(F.transform(twice, lambda x: x["i"]))

            def total(s: Column) -> Column:
                steps = F.transform(s, lambda x, i: F.least(F.lit(WINDOW), F.coalesce(F.get(s, i + 1) - x, F.lit(WINDOW))))
                return F.aggregate(steps, F.lit(0), lambda a, x: a + x)

            return bound_to(bound_to(placed, places), total)

        return bound_to(runs, lambda h: F.when(F.size(F.array_distinct(h)) < F.size(h), covered(h)).otherwise(0))

    return F.when(F.size(words) > WINDOW, bound_to(words, count)).otherwise(0)


def text_measures(docs: DataFrame, text: str = "text") -> DataFrame:
    """Add the counts that the rules use, and ``base_failed``.

    n_words and word_chars count words and their characters, n_symbols markup-like
    characters, n_dup_lines lines with a word that equal an earlier line, and
    n_repeat_words words in repeated runs of five.  A null text counts as empty.
    """
    whole = F.coalesce(F.col(f"`{text}`"), F.lit(""))
    lines = F.filter(F.split(whole, "\n"), lambda x: x.rlike(r"[^\x20\x09-\x0D]"))
    out = docs.withColumn("_words", F.array_remove(F.split(whole, WORD_SQL), ""))
    out = out.withColumns({
        "n_words": F.size("_words").cast("long"),
        "word_chars": F.length(F.array_join("_words", "")).cast("long"),
        "n_symbols": F.regexp_count(whole, F.lit(SYMBOLS)).cast("long"),
        "n_dup_lines": bound_to(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long"),
        "n_repeat_words": _repeated_words(F.col("_words")).cast("long"),
    }).drop("_words")
    return out.withColumn("base_failed", (F.col("n_words") < MIN_WORDS)
                          | (100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words")))


def host_rates(measured: DataFrame, host: str = "source") -> DataFrame:
    """One row per host: host, n_docs, n_failed, host_rate (the shrunk failure rate).

    The prior's mean m is the mean rate of the hosts and its weight k follows from how far
    their rates spread beyond what m alone explains; host_rate = (n_failed + k m) / (n_docs + k).
    With one host, or rates that spread no more than chance, k is the mean number of documents.
    Documents without a host are left out.
    """
    hosts = saved(measured.where(F.col(f"`{host}`").isNotNull()).groupBy(F.col(f"`{host}`").alias("host")).agg(
        F.count("*").alias("n_docs"), F.sum(F.col("base_failed").cast("long")).alias("n_failed")), "host-counts")
    rate = F.col("n_failed") / F.col("n_docs")
    mean, variance, size, noise = hosts.agg(
        F.avg(rate), F.var_samp(rate), F.avg("n_docs"), F.avg(1 / F.col("n_docs"))).first()
    if mean is None:
        return hosts.withColumn("host_rate", F.lit(0.0))
    spread = mean * (1 - mean)
    real = (variance or 0.0) - spread * noise
    k = max(spread / real - 1, 1.0) if real > 0 else size
    return hosts.withColumn("host_rate", (F.col("n_failed") + k * mean) / (F.col("n_docs") + k))


def judge_documents(docs: DataFrame, text: str = "text", host: str = "source", keep_text: bool = True,
                    max_host_rate: float = MAX_HOST_RATE) -> DataFrame:
    """Add the measures of each text, ``host_rate`` and ``kept`` to every document.

    A document is kept if it passes the base rules and its host's shrunk failure rate is at
    most ``max_host_rate``.  Documents without a host are judged by their own text alone:
    their host_rate is null.  Repeated rows count as often as they stand.  An empty table
    gives an empty result.  Columns of ``docs`` that bear a measure's name are replaced.

    The measured documents are written once.  The hosts' rates are broadcast if there are at
    most 100,000 hosts; beyond, they are joined by host and one of 32 salts, so that a host
    with a third of all documents is spread over 32 groups.
    """
    measured = text_measures(docs.drop("host_rate", "kept"), text)
    measured = saved(measured if keep_text else measured.drop(text), "host-rules")
    hosts = host_rates(measured, host).select(F.col("host").alias("_host"), "host_rate")
    same = F.col(f"`{host}`") == F.col("_host")
    if hosts.count() <= BROADCAST_HOSTS:
        joined = measured.join(F.broadcast(hosts), same, "left")
    else:
        salted = hosts.withColumn("_salt", F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1))))
        dealt = measured.withColumn("_deal", F.pmod(F.xxhash64(*[F.col(f"`{c}`") for c in measured.columns
                                                                 if c != text]), F.lit(SALTS)).cast("int"))
        joined = dealt.join(salted, same & (F.col("_deal") == F.col("_salt")), "left").drop("_deal", "_salt")
    return joined.drop("_host").withColumn(
        "kept", ~F.col("base_failed") & (F.coalesce(F.col("host_rate"), F.lit(0.0)) <= max_host_rate))
