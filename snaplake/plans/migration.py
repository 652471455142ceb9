"""Taking over a lake of flat daily files as partitioned tables."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from snaplake.plans.warehouse import TABLE_ORDER, declare_lake_tables
from snaplake.schemas import BASE_TABLES

# The load date at the end of a flat file's name.
NAME_DATE = r"_(\d{4}-\d{2}-\d{2})(?:\.parquet)?$"


def read_flat_table(spark: SparkSession, path: str, name: str) -> DataFrame:
    """The rows of a base table's flat files, with the columns and types of the lake.

    Columns match by name, whatever their case or position in a file; those that a file lacks are null.
    Rows without a load date take it from their file's name.
    """
    rows = spark.read.schema(BASE_TABLES[name][0]).parquet(path)
    named = F.to_date(F.nullif(F.regexp_extract(F.col("_metadata.file_name"), NAME_DATE, 1), F.lit("")))
    return rows.withColumn("ins_date", F.coalesce("ins_date", named))


def filled_values(spark: SparkSession, tables: dict[str, str]) -> DataFrame:
    """Rows and non-null values per table and load date; ``tables`` maps names to catalog tables."""
    def counts(name: str, table: str) -> DataFrame:
        df = spark.table(table)
        filled = reduce(lambda a, b: a + b, [F.col(c).isNotNull().cast("long") for c in df.columns])
        return df.groupBy("ins_date").agg(F.count(F.lit(1)).alias("row_count"), F.sum(filled).alias("filled_values")
                                          ).select(F.lit(name).alias("table_name"), "*")

    return reduce(DataFrame.union, [counts(name, table) for name, table in tables.items()])


def migrate_flat_lake(spark: SparkSession, uploads: str, lake: str, namespace: str = "migrated_lake",
                      location: str | None = None) -> DataFrame:
    """Write ``<uploads>/<table>/*_<date>.parquet`` as four tables by load date and declare them.

    Every row comes along, repeated ones too, and the old files stay as they are. A second run rebuilds the
    new tables. Returns rows and non-null values per table and load date, read through the catalog, to be
    compared with the old lake before it is given up.

    A flat file holds a single day, so tasks write the days they read and nothing is shuffled.
    """
    for name in TABLE_ORDER:
        read_flat_table(spark, f"{uploads}/{name}", name).write.mode("overwrite").option(
            "partitionOverwriteMode", "static").partitionBy("ins_date").parquet(f"{lake}/{name}")
    declare_lake_tables(spark, lake, namespace, location)
    return filled_values(spark, {name: f"{namespace}.{name}" for name in TABLE_ORDER})
