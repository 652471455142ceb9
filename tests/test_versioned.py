"""Commits of partitioned tables: whole or not at all, and without growing copies."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from snaplake.sources.versioned import VersionedTable, label, upsert

SCHEMA = "k int, v int"


def rows(table: VersionedTable) -> list[tuple]:
    return sorted(tuple(r) for r in table.read().collect())


@pytest.mark.parametrize("broken", ["_commit", "_names", "_held"])
def test_an_interrupted_merge_loses_nothing(spark, scratch, monkeypatch, broken):
    table = VersionedTable(spark, f"{scratch}/t", SCHEMA)
    part = F.col("k") % 2
    first = spark.createDataFrame([(1, 1), (2, 1), (3, 1)], SCHEMA)
    second = spark.createDataFrame([(1, 2), (3, 0), (4, 2)], SCHEMA)
    upsert(table, first, ["k"], ["v"], part)

    original, calls = getattr(VersionedTable, broken), []

    def fail(self, *args):
        calls.append(args)
        # Reading the old rows works; the job ends when it is about to switch to the new ones.
        if broken == "_commit" or len(calls) > 3:
            raise KeyboardInterrupt
        return original(self, *args)

    monkeypatch.setattr(VersionedTable, broken, fail)
    try:
        upsert(table, second, ["k"], ["v"], part)
    except KeyboardInterrupt:
        pass
    monkeypatch.undo()
    again = VersionedTable(spark, f"{scratch}/t", SCHEMA)
    assert rows(again) in ([(1, 1), (2, 1), (3, 1)], [(1, 2), (2, 1), (3, 1), (4, 2)])
    upsert(again, second, ["k"], ["v"], part)
    assert rows(again) == [(1, 2), (2, 1), (3, 1), (4, 2)]


def test_storage_does_not_grow_with_the_number_of_merges(spark, scratch):
    table = VersionedTable(spark, f"{scratch}/t", SCHEMA)

    def stored() -> int:
        return sum(f.endswith(".parquet") for _, _, files in os.walk(scratch) for f in files)

    sizes = []
    for i in range(6):
        upsert(table, spark.createDataFrame([(k, i) for k in range(4)], SCHEMA), ["k"], ["v"], F.col("k"))
        sizes.append(stored())
    assert sizes == [4, 8, 8, 8, 8, 8]
    assert rows(table) == [(k, 5) for k in range(4)]
    assert len(os.listdir(f"{scratch}/t/commits")) <= 4  # two commits and their checksum files


def test_partitions_without_rows_are_gone(spark, scratch):
    table = VersionedTable(spark, f"{scratch}/t", SCHEMA)
    assert not table.exists() and rows(table) == []
    part = label(F.col("k"))
    table.replace(spark.createDataFrame([(1, 1), (2, 2), (None, 3)], SCHEMA), part, ["1", "2", "none"])
    table.replace(table.read(["1"]).where("v > 1"), part, ["1"])
    assert sorted((r.k or 0, r.v) for r in table.read().collect()) == [(0, 3), (2, 2)]
    with pytest.raises(ValueError):
        table.replace(spark.createDataFrame([(2, 9)], SCHEMA), part, ["1"])
