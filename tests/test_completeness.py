"""Loads that lack assets, and fields that the service sends, against plain Python."""

from __future__ import annotations

import datetime as dt
import json
from collections import Counter

import pandas as pd
import pytest
from snaplake.plans import schema_drift as D
from tests import listing_reference as R
from tests.support import canonical_rows, data_dir, spark_rows


def walk(value, path, out):
    """Recursive counterpart of the counting of fields; numbers come as the text they were written in."""
    inner = value.items() if isinstance(value, dict) else [(None, v) for v in value]
    for key, v in inner:
        where = f"{path}[]" if key is None else f"{path}.{key}" if path else key
        if isinstance(v, tuple):
            kind = v[0]
        else:
            kind = {dict: "object", list: "array", str: "string", bool: "boolean", type(None): "null"}[type(v)]
        out.append((where, kind))
        if isinstance(v, dict | list):
            walk(v, where, out)


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_fields_equal_a_recursive_walk(spark, scale):
    folder = data_dir(scale)
    values, documents, days = Counter(), Counter(), {}
    for row, _ in R.accepted(R.load(folder)):
        out: list = []
        walk(json.loads(row["body"], parse_int=lambda t: ("whole",), parse_float=lambda t: ("decimal",)), "", out)
        values.update(out)
        for key in set(out):
            documents[key] += 1
            days.setdefault(key, set()).add(row["ins_date"])
    expected = [(*k, values[k], documents[k], min(days[k]), max(days[k])) for k in values]
    columns = ["path", "json_type", "n_values", "n_documents", "first_date", "last_date"]
    got = spark_rows(D.run_schema_drift_report(spark, folder))
    assert list(got.columns) == columns
    assert canonical_rows(got, columns) == canonical_rows(pd.DataFrame(expected, columns=columns, dtype=object), columns)


def test_types_are_told_by_how_values_are_written():
    # A document made up for the test.
    body = '{"a.b": {"c": [1, 1.0, 1e2, -3, null, [], [[true]]]}, "d": {}, "e": "", "f": 123456789012345678901234567890}'
    assert D.count_fields(body) == {
        ("a.b", "object"): 1, ("a.b.c", "array"): 1, ("a.b.c[]", "whole"): 2, ("a.b.c[]", "decimal"): 2,
        ("a.b.c[]", "null"): 1, ("a.b.c[]", "array"): 2, ("a.b.c[][]", "array"): 1, ("a.b.c[][][]", "boolean"): 1,
        ("d", "object"): 1, ("e", "string"): 1, ("f", "whole"): 1}
