"""Partitioned tables that change by whole commits, for streams that merge into what they hold.

Overwriting a partition in place deletes its only copy before the new one is complete. Here a change
writes the partitions it touches to a new folder, and then a small file that names the folder of every
partition. Until that file stands, readers and restarts see the table as it was. ::

    <path>/data/<version>/part=<value>/   rows of one partition as one change wrote them
    <path>/commits/<number>.json          partition value -> version that holds it

One job at a time may change a table.
"""

from __future__ import annotations

import json
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


class VersionedTable:
    """A table at ``path`` with the columns of ``schema``.

    Folders and commits that this object made, and that neither the newest commit nor the one before
    needs, are deleted as it goes on. What earlier runs left stays.
    """

    def __init__(self, spark: SparkSession, path: str, schema: StructType | str):
        self.spark, self.path = spark, path.rstrip("/")
        self.schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        self.made: set[str] = set()

    def _place(self, name: str):
        return self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{self.path}/{name}")

    def _files(self):
        return self._place("").getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())

    def _names(self, folder: str) -> list[str]:
        files, place = self._files(), self._place(folder)
        return [s.getPath().getName() for s in files.listStatus(place)] if files.exists(place) else []

    def _last_commit(self) -> int:
        """Number of the newest commit, 0 if there is none."""
        return max((int(n[:-5]) for n in self._names("commits") if n.endswith(".json")
                    and n[:-5].isdigit()), default=0)

    def _held(self, number: int) -> dict[str, str]:
        """The version that holds each partition, by a commit's number."""
        if not number:
            return {}
        stream = self._files().open(self._place(f"commits/{number}.json"))
        try:
            return json.loads(bytes(stream.readAllBytes()))
        finally:
            stream.close()

    def exists(self) -> bool:
        """Whether anything was ever committed."""
        return self._last_commit() > 0

    def read(self, values: list[str] | None = None) -> DataFrame:
        """All rows, or those of the partitions ``values``."""
        held = self._held(self._last_commit())
        folders = [f"{self.path}/data/{version}/part={value}" for value, version in held.items()
                   if values is None or value in values]
        if not folders:
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self.schema).parquet(*folders)

    def replace(self, rows: DataFrame, partition: Column, values: list[str]) -> None:
        """Put ``rows`` in place of the partitions ``values``; one that gets no rows is gone.

        ``rows`` may be made from this table. ``partition`` gives each row's partition, as ``label`` does.
        """
        version = uuid.uuid4().hex
        (rows.select(*self.schema.names, partition.alias("part")).hint("rebalance", "part")
         .write.partitionBy("part").parquet(f"{self.path}/data/{version}"))
        written = {n.removeprefix("part=") for n in self._names(f"data/{version}") if n.startswith("part=")}
        if not written <= set(values):
            raise ValueError(f"rows of partitions not to be replaced: {sorted(written - set(values))}")
        number = self._last_commit()
        before = self._held(number)
        held = {v: old for v, old in before.items() if v not in values} | dict.fromkeys(written, version)
        self._commit(number + 1, held)
        self.made |= {f"data/{version}/part={v}" for v in written} | {f"commits/{number + 1}.json"}
        needed = {f"data/{v}/part={p}" for table in (before, held) for p, v in table.items()}
        needed |= {f"commits/{number}.json", f"commits/{number + 1}.json"}
        for name in self.made - needed:
            self._files().delete(self._place(name), True)
        self.made &= needed

    def _commit(self, number: int, held: dict[str, str]) -> None:
        """Write the commit under another name first, so that it appears complete or not at all."""
        files, draft = self._files(), self._place(f"commits/{uuid.uuid4().hex}.draft")
        stream = files.create(draft)
        stream.write(bytearray(json.dumps(held).encode()))
        stream.close()
        if files.exists(self._place(f"commits/{number}.json")) or not files.rename(
                draft, self._place(f"commits/{number}.json")):
            raise RuntimeError(f"another job changed {self.path} at the same time")


def label(partition: Column) -> Column:
    """A partition's name: the value as text, ``none`` for null."""
    return F.coalesce(partition.cast("string"), F.lit("none"))


def upsert(table: VersionedTable, batch: DataFrame, keys: list[str], order: list[str],
           partition: Column) -> list[str]:
    """Merge ``batch`` into a table with one row per key: of the rows stored and new, the greatest by
    ``order`` (then by the other columns) stays.

    ``partition`` depends on the key alone. Only the partitions the batch touches are read and
    written; their names are returned. Merging a batch again changes nothing.
    """
    part, columns = label(partition), table.schema.names
    # The partitions of one batch are few: buckets of keys, or days.
    touched = [r[0] for r in batch.select(part).distinct().collect()]
    if touched:
        rest = [c for c in columns if c not in keys and c not in order]
        merged = (batch.select(*columns).union(table.read(touched).select(*columns)).groupBy(*keys)
                  .agg(F.max(F.struct(*order, *rest)).alias("__r"))
                  .select(*keys, *[F.col(f"__r.{c}").alias(c) for c in order + rest]))
        table.replace(merged, part, touched)
    return touched
