"""File sinks: raw zone, current batch, partitioned lake history and keyed tables.

All partitioned writes use *dynamic* partition overwrite: only the partitions present in the
written DataFrame are replaced, so rewriting a day replaces that day and leaves the others alone,
and an empty batch changes nothing. Before writing, rows are rebalanced on the partition columns
(the ``REBALANCE`` hint): adaptive execution gathers each small partition into one task - one
file per day instead of one per day and task - and splits a partition too large for one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from snaplake.session import checkpoint_dir


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists on its Hadoop file system (local, HDFS, object store)."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath))


def write_partitions(df: DataFrame, path: str, partition_by: str | list[str]) -> None:
    """Replace exactly the partitions present in ``df`` under ``path``."""
    cols = [partition_by] if isinstance(partition_by, str) else list(partition_by)
    (df.hint("rebalance", *cols).sortWithinPartitions(*cols).write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy(*cols).parquet(path))


def write_batch(df: DataFrame, path: str) -> None:
    """Replace a table's current batch (a plain, unpartitioned overwrite)."""
    df.write.mode("overwrite").parquet(path)


def replace_days(df: DataFrame, days: DataFrame, path: str, day: str = "ins_date") -> None:
    """Replace the partitions of all ``days``, also of those for which ``df`` has no rows.

    Such a day could not be overwritten by nothing, so each day gets one more row, empty but for the
    mark ``__day_only``. ``read_days`` leaves these rows out.
    """
    marks = days.select(day).where(F.col(day).isNotNull()).distinct().withColumn(
        "__day_only", F.lit(True))
    write_partitions(df.withColumn("__day_only", F.lit(False)).unionByName(
        marks, allowMissingColumns=True), path, day)


def read_days(spark: SparkSession, path: str) -> DataFrame:
    """The rows of a table written by ``replace_days``."""
    return (spark.read.option("basePath", path).parquet(path)
            .where(~F.coalesce("__day_only", F.lit(False))).drop("__day_only"))


def rebuild_partitions(df: DataFrame, path: str, partition_by: str) -> None:
    """Replace a whole partitioned table; partitions that ``df`` lacks are gone afterwards."""
    (df.hint("rebalance", partition_by).sortWithinPartitions(partition_by).write.mode("overwrite")
     .option("partitionOverwriteMode", "static").partitionBy(partition_by).parquet(path))


def read_partitioned(spark: SparkSession, path: str, partition_types: dict[str, str]) -> DataFrame:
    """Read a partitioned table, casting partition columns to their declared types."""
    df = spark.read.option("basePath", path).parquet(path)
    for col, dtype in partition_types.items():
        df = df.withColumn(col, F.col(col).cast(dtype))
    return df


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialize ``df`` in the checkpoint folder (reliable, survives executor loss)."""
    checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


# --------------------------------------------------------------------------------------------
# Raw zone
# --------------------------------------------------------------------------------------------

def land_snapshots(responses: DataFrame, raw_path: str) -> None:
    """Keep each source file's newest landing under its listing day; a day rewrite replaces it.

    Bodies are stored byte for byte, parseable or not, one row per source file. A file that landed
    for two days counts for the day of its newest landing.
    """
    newest = (responses.groupBy("source_file")
              .agg(F.max(F.struct("landed_at", "response_id", "ins_date", "body")).alias("__r"))
              .select("__r.ins_date", "source_file", F.col("__r.body").alias("document")))
    write_partitions(newest, raw_path, "ins_date")


def read_raw_zone(spark: SparkSession, raw_path: str) -> DataFrame:
    df = read_partitioned(spark, raw_path, {"ins_date": "date"})
    return df.select("ins_date", "source_file", "document")


def write_documents(pages: DataFrame, path: str) -> None:
    """Save JSON documents (ins_date, body) as JSON Lines in a folder per day, replacing all of ``path``.

    A line break can only stand between the values of a document, where a space serves as well.
    """
    lines = pages.select("ins_date", F.translate("body", "\n", " ").alias("value"))
    (lines.hint("rebalance", "ins_date").write.mode("overwrite")
     .option("partitionOverwriteMode", "static").option("lineSep", "\n").partitionBy("ins_date").text(path))


# --------------------------------------------------------------------------------------------
# Lake history
# --------------------------------------------------------------------------------------------

def append_history(batch: DataFrame, lake_root: str, table: str) -> None:
    """Replace the lake partitions of ``table`` for the load dates present in ``batch``."""
    write_partitions(batch, f"{lake_root}/{table}", "ins_date")


def bootstrap_lake(spark: SparkSession, lake_root: str, tables: dict[str, DataFrame]) -> bool:
    """Create a partitioned lake from flat history tables unless it already exists.

    Each table is laid out by ``ins_date`` so day replacement and partition pruning work. Returns
    True when the lake was created by this call.
    """
    marker = f"{lake_root}/_BOOTSTRAPPED"
    if path_exists(spark, marker):
        return False
    for table, df in tables.items():
        write_partitions(df, f"{lake_root}/{table}", "ins_date")
    spark.createDataFrame([("ok",)], "status string").coalesce(1).write.mode(
        "overwrite").text(marker)
    return True


def lake_row_counts(spark: SparkSession, lake_root: str, tables: list[str]) -> DataFrame:
    """(table_name, ins_date, row_count) over the lake's tables."""
    parts = [read_partitioned(spark, f"{lake_root}/{t}", {"ins_date": "date"})
             .groupBy("ins_date").count()
             .select(F.lit(t).alias("table_name"), "ins_date",
                     F.col("count").alias("row_count")) for t in tables]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# --------------------------------------------------------------------------------------------
# Keyed tables
# --------------------------------------------------------------------------------------------

def key_bucket(keys: list[str], buckets: int) -> Column:
    """Stable bucket of a key, used as the partition of a keyed table."""
    return F.pmod(F.xxhash64(*keys), F.lit(buckets)).cast("int")
