"""Which fields and JSON types the listing service really sends, and since when.

The tables are read by an explicit schema, so a new field or a changed type goes unnoticed there. Fields of
any name and depth are counted here. SQL has no function that walks a document of unknown shape and still
tells 1 from 1.0, so each task walks its documents in Python and hands on one row per field, type and day.
"""

from __future__ import annotations

import json
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from snaplake.plans.snapshots import accepted_bodies
from snaplake.sources.tables import read_responses

WHOLE, DECIMAL = "whole", "decimal"
DECODER = json.JSONDecoder(parse_int=lambda text: 0, parse_float=lambda text: 0.0,
                           parse_constant=lambda text: 0.0, strict=False)
TYPE_NAMES = {dict: "object", list: "array", str: "string", bool: "boolean", type(None): "null",
              int: WHOLE, float: DECIMAL}


def count_fields(body: str) -> Counter:
    """How often each (path, JSON type) occurs in a document, its root left out.

    A path joins the keys with dots; ``[]`` stands for an element of an array. Numbers written without
    point or exponent are ``whole``.
    """
    found: Counter = Counter()
    open_values = [("", DECODER.decode(body))]
    while open_values:
        path, value = open_values.pop()
        if isinstance(value, dict):
            inner = [(f"{path}.{key}" if path else key, v) for key, v in value.items()]
        else:
            inner = [(f"{path}[]", v) for v in value]
        for where, v in inner:
            found[where, TYPE_NAMES[type(v)]] += 1
            if isinstance(v, dict | list):
                open_values.append((where, v))
    return found


COUNTS_SCHEMA = "path string, json_type string, ins_date date, n_values bigint, n_documents bigint"


def _count_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        values, documents = Counter(), Counter()
        for day, body in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
            for (path, kind), n in count_fields(body.as_py()).items():
                values[path, kind, day] += n
                documents[path, kind, day] += 1
        keys = list(values)
        columns = [*([key[i] for key in keys] for i in range(3)), [values[k] for k in keys],
                   [documents[k] for k in keys]]
        types = [pa.string(), pa.string(), pa.date32(), pa.int64(), pa.int64()]
        names = ["path", "json_type", "ins_date", "n_values", "n_documents"]
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types, strict=True)], names)


def schema_drift_report(responses: DataFrame) -> DataFrame:
    """Every field and JSON type in the accepted documents, with counts and the days it was seen on.

    One row per path and type that occur together: how many values, in how many documents, on which first
    and last day. A field that the tables don't load counts like any other.
    """
    return accepted_bodies(responses).select("ins_date", "body").mapInArrow(_count_batches, COUNTS_SCHEMA).groupBy(
        "path", "json_type").agg(
        F.sum("n_values").alias("n_values"), F.sum("n_documents").alias("n_documents"),
        F.min("ins_date").alias("first_date"), F.max("ins_date").alias("last_date"))


def run_schema_drift_report(spark: SparkSession, root: str) -> DataFrame:
    return schema_drift_report(read_responses(spark, root))
