"""Incremental ingestion of landed listing responses into the lake.

Landed files are read as a file stream with an explicit schema. Each micro-batch only says which
listing days changed; every touched day is then rebuilt from *all* of its landed files and its
lake partitions replaced, table by table. A day whose files arrive over several batches therefore
ends up complete, and replaying a batch after a crash rewrites the same partitions with the same
rows. Progress (which files were seen) lives in the checkpoint, so a restart skips them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from snaplake.plans.warehouse import TABLE_ORDER, refresh_lake, seed_lake
from snaplake.session import output_root
from snaplake.sources import files

LANDING_SCHEMA = T.StructType([
    T.StructField("response_id", T.LongType()),
    T.StructField("source_file", T.StringType()),
    T.StructField("ins_date", T.DateType()),
    T.StructField("landed_at", T.TimestampType()),
    T.StructField("body", T.StringType()),
])


def landing_glob(root: str, name: str = "listing_responses") -> str:
    """Files of a table landing in ``root``: ``<root>/<name>*.parquet``."""
    return f"{root.rstrip('/')}/{name}*.parquet"


def ingest_new_snapshots(spark: SparkSession, landing: str, lake: str, checkpoint: str,
                         out: str, max_files_per_trigger: int | None = None,
                         available_now: bool = True):
    """Start the ingestion stream; returns the ``StreamingQuery``."""
    reader = spark.readStream.schema(LANDING_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    stream = reader.parquet(landing)

    def process(batch: DataFrame, epoch_id: int) -> None:
        session = batch.sparkSession
        # The days of one batch are few; named in the filter, they let the scan skip other files.
        days = [r[0] for r in batch.select("ins_date").distinct().collect()]
        landed = session.read.schema(LANDING_SCHEMA).parquet(landing)
        refresh_lake(session, landed.where(F.col("ins_date").isin(days)), lake, out)

    writer = (stream.writeStream.foreachBatch(process)
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(
        processingTime="1 minute")
    return writer.start()


def run_ingest_new_snapshots(spark: SparkSession, root: str, out_root: str | None = None,
                             max_files_per_trigger: int | None = None) -> DataFrame:
    """Ingest the files landed in ``root`` (resuming from the checkpoint); return lake counts."""
    out = f"{output_root(spark, root, out_root)}/ingest_new_snapshots"
    lake = f"{out}/lake"
    seed_lake(spark, root, lake)
    query = ingest_new_snapshots(spark, landing_glob(root), lake, f"{out}/checkpoint", out,
                                 max_files_per_trigger)
    query.awaitTermination()
    return files.lake_row_counts(spark, lake, TABLE_ORDER)
