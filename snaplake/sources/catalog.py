"""Catalog publishing: namespaces, external lake tables, views and rebuilt tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


def _ident(name: str) -> str:
    return ".".join(f"`{part}`" for part in name.split("."))


def create_namespace(spark: SparkSession, name: str, location: str | None = None) -> None:
    """Create a namespace (database) if it is absent."""
    loc = f" LOCATION '{location}'" if location else ""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {_ident(name)}{loc}")


def _ddl(schema: T.StructType) -> str:
    return ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)


def table_location(spark: SparkSession, name: str) -> str | None:
    """Storage location of a catalog table, or None when the table does not exist."""
    if not spark.catalog.tableExists(name):
        return None
    rows = spark.sql(f"DESCRIBE TABLE EXTENDED {_ident(name)}").where(
        "col_name = 'Location'").collect()
    return rows[0].data_type if rows else None


def _same_place(a: str, b: str) -> bool:
    def norm(p: str) -> str:
        return p.removeprefix("file:").rstrip("/")
    return norm(a) == norm(b)


def register_external(spark: SparkSession, name: str, schema: T.StructType, location: str,
                      partition_by: list[str] | None = None) -> None:
    """Declare a Parquet table over existing files and discover its partitions.

    Declaring again over the same location changes nothing. A table of that name over another
    location is re-declared (its files are left alone). Without partition discovery a
    partitioned external table reads no rows.
    """
    current = table_location(spark, name)
    if current is not None and not _same_place(current, location):
        if spark.catalog.getTable(name).tableType != "EXTERNAL":
            raise ValueError(f"{name} is a managed table at {current}; not re-declaring it")
        spark.sql(f"DROP TABLE {_ident(name)}")  # external: only the declaration goes
    parts = f" PARTITIONED BY ({', '.join(partition_by)})" if partition_by else ""
    spark.sql(f"CREATE TABLE IF NOT EXISTS {_ident(name)} ({_ddl(schema)}) USING parquet"
              f"{parts} LOCATION '{location}'")
    if partition_by:
        spark.catalog.recoverPartitions(name)


def publish_view(df: DataFrame, name: str) -> None:
    """Expose a model without storing it (session-scoped view)."""
    df.createOrReplaceTempView(name)


def publish_catalog_view(spark: SparkSession, name: str, query: str) -> None:
    """Store a query over catalog tables as a view that other sessions can read too."""
    spark.sql(f"CREATE OR REPLACE VIEW {_ident(name)} AS {query}")


def publish_table(df: DataFrame, name: str, location: str) -> None:
    """Fully rebuild table ``name`` at ``location`` (overwrite)."""
    df.write.mode("overwrite").option("path", location).saveAsTable(name)
