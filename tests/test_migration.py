"""A lake of flat daily files, made up for the test, comes over whole."""

from __future__ import annotations

import datetime as dt
import os

import pyarrow as pa
import pyarrow.parquet as pq

from snaplake.plans.migration import migrate_flat_lake
from snaplake.schemas import BASE_TABLES


def save(folder: str, table: str, name: str, columns: dict) -> None:
    os.makedirs(f"{folder}/{table}", exist_ok=True)
    pq.write_table(pa.table(columns), f"{folder}/{table}/{name}")


def test_flat_files_become_partitioned_tables(spark, scratch):
    first, second = dt.date(2024, 1, 1), dt.date(2024, 1, 2)
    ints = pa.int32()
    flat = f"{scratch}/uploads"
    tags = pa.array([[], None, ["a", None]], pa.list_(pa.string()))
    # Names in several cases and orders, one load in two files, a repeated row.
    save(flat, "general", "part-00000-a_2024-01-01.parquet", {
        "Cmc_rank": pa.array([1, 2, 3], ints), "ID": pa.array([10, 11, 12], ints), "Tags": tags,
        "INS_DATE": [first] * 3})
    save(flat, "general", "part-00001-a_2024-01-01.parquet", {"ins_date": [first], "Id": pa.array([12], ints)})
    save(flat, "general", "part-00000-b_2024-01-02.parquet", {
        "ins_Date": [second] * 2, "id": pa.array([10, 10], ints), "NAME": ["x", "x"]})
    save(flat, "platform", "part-0_2024-01-01.parquet", {"Platform_Id": pa.array([None], ints), "Ins_date": [first]})
    save(flat, "quote", "part-0_2024-01-02.parquet", {"Price": [1.5, None], "Quote_ID": pa.array([10, 11], ints),
                                                      "ins_date": [second] * 2})
    save(flat, "statuslog", "part-0.snappy.parquet_2024-01-02.parquet", {"Total_Count": pa.array([5], ints)})
    before = {(d, f, os.path.getmtime(f"{d}/{f}")) for d, _, names in os.walk(flat) for f in names}

    expected = [("general", first, 4, 13), ("general", second, 2, 6), ("platform", first, 1, 1),
                ("quote", second, 2, 5), ("statuslog", second, 1, 2)]
    for _ in range(2):
        got = migrate_flat_lake(spark, flat, f"{scratch}/lake", "taken_over", f"{scratch}/taken_over.db")
        assert sorted(map(tuple, got.collect())) == expected
    assert before == {(d, f, os.path.getmtime(f"{d}/{f}")) for d, _, names in os.walk(flat) for f in names}
    assert os.path.isdir(f"{scratch}/lake/general/ins_date=2024-01-01")
    for name, (schema, _) in BASE_TABLES.items():
        table = spark.table(f"taken_over.{name}")
        assert [(f.name, f.dataType) for f in table.schema] == [(f.name, f.dataType) for f in schema]
    assert {(r.id, tuple(r.tags) if r.tags is not None else None) for r in
            spark.table("taken_over.general").where("cmc_rank IS NOT NULL").collect()} == {
        (10, ()), (11, None), (12, ("a", None))}
