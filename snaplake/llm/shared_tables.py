"""Intermediate tables in the folder that all executors share."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame

from snaplake.session import checkpoint_dir


def settle(df: DataFrame, name: str) -> DataFrame:
    """Write a derived table to the checkpoint folder and read it back.

    Plans then start from a table of known size: Spark sends it to all executors if it is below the
    session's broadcast threshold, and else joins it by key.
    """
    path = f"{checkpoint_dir(df.sparkSession)}/{name}-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)
