"""Quality rules for documents, judged per document and per host.

A document fails by itself if it is short or mostly repeats itself. Hosts whose documents fail
far more often than usual are rejected whole: their remaining documents passed by luck more than
by merit. A host with few documents says little about itself, so its failure rate is shrunk
towards the rates of all hosts with an empirical beta prior before it is judged.

Everything runs as built-in column functions; texts are read once and never shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from snaplake.llm.shared_tables import settle
from snaplake.llm.text_columns import bind, words
from snaplake.sources.files import cut_lineage
from snaplake.sources.tables import read_table

SYMBOLS = r"[#*$%&|<>]"
MEASURES = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed"]

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
# A host goes if more than this share of its documents is expected to fail.
MAX_HOST_FAILURE_RATE = 0.8
# The prior weighs as much as this many documents at least: fewer can't condemn a host.
MIN_PRIOR_DOCS = 5.0


def repeated_window_words(w: Column) -> Column:
    """Words lying in 3-word windows that occur twice or more in the array ``w``.

    Windows are hashed to 64 bits and sorted with their positions, so equal ones are neighbours;
    the covered words are then summed over the sorted positions. Time grows as n log n.
    """
    starts = F.slice(w, F.lit(1), F.greatest(F.size(w) - 2, F.lit(0)))
    windows = F.sort_array(F.transform(
        starts, lambda x, i: F.struct(F.xxhash64(x, F.get(w, i + 1), F.get(w, i + 2)).alias("h"),
                                      i.alias("p"))))

    def repeated(s: Column) -> Column:
        same = F.filter(s, lambda x, i: F.coalesce(
            (x["h"] == F.get(s, i - 1)["h"]) | (x["h"] == F.get(s, i + 1)["h"]),
            x["h"] == F.get(s, i - 1)["h"], x["h"] == F.get(s, i + 1)["h"], F.lit(False)))
        return F.sort_array(F.transform(same, lambda x: x["p"]))

    def covered(p: Column) -> Column:
        gaps = F.transform(p, lambda x, i: F.least(F.lit(3), F.get(p, i + 1) - x))
        return F.aggregate(gaps, F.lit(0), lambda a, x: a + x)

    return bind(windows, lambda s: bind(repeated(s), covered))


def repeated_lines(text: Column) -> Column:
    """Lines holding a word that equal an earlier line of the same text."""
    lines = F.filter(F.split(text, "\n"), lambda x: x.rlike(r"[^\x20\x09-\x0D]"))
    return bind(lines, lambda a: F.size(a) - F.size(F.array_distinct(a)))


def with_measures(docs: DataFrame, text: str = "text", min_words: int = MIN_WORDS,
                  max_repeat_percent: int = MAX_REPEAT_PERCENT) -> DataFrame:
    """``docs`` with the columns of ``MEASURES``, which replace columns of the same names.

    A null or empty text has no words, so it fails as too short.
    """
    body = F.coalesce(F.col(text), F.lit(""))
    per_word = bind(words(body), lambda w: F.struct(
        F.size(w).cast("long").alias("n_words"),
        F.char_length(F.array_join(w, "")).cast("long").alias("word_chars"),
        repeated_window_words(w).cast("long").alias("n_repeat_words")))
    rest = [c for c in docs.columns if c not in MEASURES]
    measured = docs.select(*[F.col(f"`{c}`") for c in rest], per_word.alias("__w"),
                           F.regexp_count(body, F.lit(SYMBOLS)).cast("long").alias("n_symbols"),
                           repeated_lines(body).cast("long").alias("n_dup_lines"))
    n, r = F.col("__w.n_words"), F.col("__w.n_repeat_words")
    return measured.select(
        *[F.col(f"`{c}`") for c in rest], n.alias("n_words"),
        F.col("__w.word_chars").alias("word_chars"), "n_symbols", "n_dup_lines",
        r.alias("n_repeat_words"),
        ((n < min_words) | (100 * r > max_repeat_percent * n)).alias("base_failed"))


def host_verdicts(measured: DataFrame, host: str = "source",
                  max_failure_rate: float = MAX_HOST_FAILURE_RATE) -> DataFrame:
    """One row per host: host, host_docs, host_failures, host_rate, host_failed.

    ``host_rate`` is the mean of the beta posterior. The prior is fitted to the hosts' own rates by
    their mean and variance; if all hosts fail alike, it is worth as much as the average host.
    Documents without a host belong to none and are left out.
    """
    hosts = (measured.where(F.col(host).isNotNull()).groupBy(F.col(host).alias("host"))
             .agg(F.count(F.lit(1)).alias("host_docs"),
                  F.count_if("base_failed").alias("host_failures")))
    rate = F.col("host_failures") / F.col("host_docs")
    moments = hosts.agg(F.avg(rate).alias("__m"), F.var_pop(rate).alias("__v"),
                        F.avg("host_docs").alias("__n"))
    m, v = F.col("__m"), F.col("__v")
    strength = F.greatest(F.when(v > 0, m * (1 - m) / v - 1).otherwise(F.col("__n")),
                          F.lit(MIN_PRIOR_DOCS))
    shrunk = (F.col("host_failures") + strength * m) / (F.col("host_docs") + strength)
    # The moments are a single row. The result has a row per host, so it is mostly small enough to go
    # to the documents; a host with most of them is then no burden.
    return settle(hosts.join(F.broadcast(moments)).select(
        "host", "host_docs", "host_failures", shrunk.alias("host_rate"),
        (shrunk > max_failure_rate).alias("host_failed")), "host-verdicts")


def judge(measured: DataFrame, verdicts: DataFrame, host: str = "source") -> DataFrame:
    """``measured`` with ``host_rate`` and ``kept``: passed its own rules, on a host that did too."""
    found = verdicts.select(F.col("host").alias("__host"), "host_rate",
                            F.col("host_failed").alias("__failed"))
    rest = [c for c in measured.columns if c not in ("host_rate", "kept")]
    joined = measured.select(*[F.col(f"`{c}`") for c in rest]).join(
        found, F.col(host) == F.col("__host"), "left")
    return joined.select(*[F.col(f"`{c}`") for c in rest], "host_rate",
                         (~F.col("base_failed") & ~F.coalesce("__failed", F.lit(False)))
                         .alias("kept"))


def run_quality_rules(spark: SparkSession, root: str) -> DataFrame:
    """Measures and verdict of every document: doc_id, source, the measures, host_rate, kept."""
    docs = read_table(spark, root, "documents").select("doc_id", "source", "text")
    # The measures are a few numbers per document; kept, they serve both the hosts and the result.
    measured = cut_lineage(with_measures(docs).drop("text"))
    return judge(measured, host_verdicts(measured)).select(
        "doc_id", *MEASURES, "kept", "source", "host_rate")
