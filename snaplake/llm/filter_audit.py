"""How filters of a corpus interact: what each removes, in every order they could run in.

The ids of documents that fail a filter are kept as sorted lists, for each part of the corpus and range of
ids. What filters remove together is the union of their lists, and what one adds to those before it is
the difference of two unions. The lists are merged side by side; a merge gallops through stretches that
only one list has. Ranges of ids don't overlap, so their sizes add up. The texts are read once, whatever
orders are asked for.
"""

from __future__ import annotations

import json
from bisect import bisect_left
from collections.abc import Iterator
from heapq import heapify, heappop, heapreplace
from itertools import permutations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from snaplake.llm.shared_tables import settle
from snaplake.llm.text_columns import bind, words
from snaplake.sources.tables import read_table

FILTERS = "ABCDE"
# Populations whose losses are counted apart: all documents, good ones, toxic ones.
ALL, GOOD, TOXIC = range(3)
# Ids of one range stay together.
RANGE = 1 << 11


def failures(text: Column) -> Column:
    """Which filters on the text alone a document fails: an array for A, B, C and D.

    A: under 200 words. B: fewer than half of the words are distinct. C: over 2% capitals. D: any of the
    characters ``#$%&*|``. A null text counts as an empty one.
    """
    whole = F.coalesce(text, F.lit(""))
    return bind(words(whole), lambda w: F.array(
        F.size(w) < 200,
        F.size(F.array_distinct(w)) * 100 < F.size(w) * 50,
        F.regexp_count(whole, F.lit("[A-Z]")) * 100 > F.char_length(whole) * 2,
        whole.rlike("[#$%&*|]")))


def document_failures(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """part, doc_id, fails (an array for A to E), good and toxic, one row per part and document.

    E: the text is that of a document with a smaller id, anywhere in the table. ``docs`` has doc_id, text
    and source, which names the part; a null source is the part ``""``. Of rows that repeat a doc_id within
    a part, a failure or label of any counts. Rows without doc_id can't be listed and are left out.
    """
    measured = settle(docs.where("doc_id IS NOT NULL").select(
        F.coalesce("source", F.lit("")).alias("part"), "doc_id", failures(F.col("text")).alias("fails"),
        F.unhex(F.sha2(F.coalesce("text", F.lit("")).cast("binary"), 256)).alias("digest")), "failures")
    # Joined by id, so that many copies of one text don't meet in one task.
    firsts = measured.groupBy("digest").agg(F.min("doc_id").alias("doc_id")).withColumn("first", F.lit(True))
    marks = labels.groupBy("doc_id").agg(F.max(F.col("quality") == 1).alias("good"),
                                         F.max(F.col("toxic") == 1).alias("toxic"))
    joined = measured.join(firsts, ["doc_id", "digest"], "left").join(marks, "doc_id", "left").select(
        "part", "doc_id", F.floor(F.col("doc_id") / RANGE).alias("range"),
        *[F.get("fails", F.lit(i)).alias(f) for i, f in enumerate(FILTERS[:-1])],
        F.col("first").isNull().alias(FILTERS[-1]),
        F.coalesce("good", F.lit(False)).alias("good"), F.coalesce("toxic", F.lit(False)).alias("toxic"))
    return joined.repartition("part", "range").groupBy("part", "range", "doc_id").agg(
        *[F.max(c).alias(c) for c in [*FILTERS, "good", "toxic"]]).select(
        "part", "doc_id", F.array(*FILTERS).alias("fails"), "good", "toxic")


def failing_ids(flags: DataFrame) -> DataFrame:
    """Sorted lists of failing ids from the rows of ``document_failures``.

    A row stands for some ids of one part: part, population, n documents, and ``lists``, the failing ids by
    filter. Other rows of the part hold other ids.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            parts = np.array(batch.column(0).to_pylist(), dtype=object)
            ids = batch.column(1).to_numpy()
            fails = batch.column(2).flatten().to_numpy(zero_copy_only=False).reshape(len(ids), -1)
            marks = [np.ones(len(ids), dtype=bool),
                     *[c.to_numpy(zero_copy_only=False) for c in batch.columns[3:]]]
            starts = np.flatnonzero(np.append(True, parts[1:] != parts[:-1]))
            rows = []
            for start, end in zip(starts, np.append(starts[1:], len(ids)), strict=True):
                for population, mark in enumerate(marks):
                    held = mark[start:end]
                    lists = [ids[start:end][held & failed] for failed in fails[start:end].T]
                    rows.append((parts[start], population, int(held.sum()), lists))
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(zip(*rows, strict=True), [
                    pa.string(), pa.int32(), pa.int64(), pa.list_(pa.list_(pa.int64()))], strict=True)],
                ["part", "population", "n", "lists"])

    return flags.sortWithinPartitions("part", "doc_id").mapInArrow(
        run, "part string, population int, n long, lists array<array<long>>")


def gallop(ids: list[int], start: int, bound: int) -> int:
    """First place from ``start`` on whose id is at least ``bound``, in steps that double."""
    step = 1
    while start + step < len(ids) and ids[start + step] < bound:
        start += step
        step *= 2
    return bisect_left(ids, bound, start, min(start + step, len(ids)))


def union_size(lists: list[list[int]]) -> int:
    """Number of different ids in sorted lists that have no repeats themselves."""
    size, places = 0, [0] * len(lists)
    heads = [(ids[0], i) for i, ids in enumerate(lists) if ids]
    heapify(heads)
    while len(heads) > 1:
        head, i = heads[0]
        ids, place = lists[i], places[i]
        other = min(heads[1:3])[0]
        if other == head:
            # Counted with the last list that has it.
            end = place + 1
        else:
            end = gallop(ids, place, other)
            size += end - place
        places[i] = end
        if end < len(ids):
            heapreplace(heads, (ids[end], i))
        else:
            heappop(heads)
    return size + sum(len(lists[i]) - places[i] for _, i in heads)


def removed_together(lists: DataFrame) -> DataFrame:
    """part, population, filters (a bit for each) and size: documents that fail any of these filters.

    For no filters, the size is that of the population.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                held = row["lists"]
                sizes = [row["n"]] + [union_size([ids for i, ids in enumerate(held) if chosen >> i & 1])
                                      for chosen in range(1, 1 << len(held))]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([row["part"]] * len(sizes)), pa.array([row["population"]] * len(sizes), pa.int32()),
                     pa.array(range(len(sizes)), pa.int32()), pa.array(sizes, pa.int64())],
                    ["part", "population", "filters", "size"])

    return lists.mapInArrow(run, "part string, population int, filters int, size long").groupBy(
        "part", "population", "filters").agg(F.sum("size").alias("size"))


def audit(lists: DataFrame, filters: str = FILTERS) -> DataFrame:
    """What each filter does in each order, from the lists of ``failing_ids``.

    One row per part, filter_order and step, with counts of documents: kept after the step; removed by it;
    redundant, which fail its filter but were removed earlier; unique_fails, which fail its filter alone;
    good_lost and toxic_lost, among the removed; and shapley, what the filter removes in all orders taken
    together, which shares out overlaps fairly.
    """
    every = (1 << len(filters)) - 1
    steps = []
    for order in permutations(range(len(filters))):
        before = 0
        for step, f in enumerate(order, 1):
            steps.append({"filter_order": "".join(filters[i] for i in order), "step": step, "filter": f,
                          "before": before})
            before |= 1 << f
    # The same few hundred steps for every part.
    plan = F.from_json(F.lit(json.dumps(steps)),
                       "array<struct<filter_order string, step int, filter int, before int>>")

    sizes = removed_together(lists).groupBy("part").agg(F.map_from_entries(F.collect_list(F.struct(
        F.struct("population", "filters"), "size"))).alias("sizes"))

    def size(population: int, chosen: Column) -> Column:
        return F.when(chosen == 0, 0).otherwise(F.element_at("sizes", F.struct(
            F.lit(population).alias("population"), chosen.cast("int").alias("filters"))))

    own = F.expr("shiftleft(1, filter)")
    before, after = F.col("before"), F.col("before").bitwiseOR(own)
    everyone = F.element_at("sizes", F.struct(F.lit(ALL).alias("population"), F.lit(0).alias("filters")))

    def lost(population: int) -> Column:
        return size(population, after) - size(population, before)

    rows = sizes.select("part", "sizes", F.inline(plan)).select(
        "part", "filter_order", "step", "filter", (everyone - size(ALL, after)).alias("kept"),
        lost(ALL).alias("removed"), (size(ALL, own) - lost(ALL)).alias("redundant"),
        (size(ALL, F.lit(every)) - size(ALL, F.lit(every) - own)).alias("unique_fails"),
        lost(GOOD).alias("good_lost"), lost(TOXIC).alias("toxic_lost"))
    return rows.withColumn("shapley", F.sum("removed").over(Window.partitionBy("part", "filter"))).drop("filter")


def run_filter_audit(spark: SparkSession, root: str) -> DataFrame:
    """Audit five filters over all documents by source, to choose which to run and in which order."""
    flags = document_failures(read_table(spark, root, "documents"), read_table(spark, root, "labels"))
    return audit(settle(failing_ids(flags), "failing-ids"))
