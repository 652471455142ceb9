"""The staging models as catalog views, which other sessions can read.

A view that outlives its session is stored as SQL text over catalog tables. These texts give the same
columns and rows as the staging functions of ``snaplake.plans.models``.
"""

from __future__ import annotations

from pyspark.sql import SparkSession
from pyspark.sql import types as T

from snaplake.functions.keys import NULL_SENTINEL
from snaplake.plans.models import STAGED_STATUS_COLUMNS, STATUS_KEY_FIELDS
from snaplake.schemas import BASE_TABLES
from snaplake.sources import catalog

# View -> lake table, key column and its fields, column whose greatest value marks the latest load.
STAGING_VIEWS = {
    "general_data": ("general", "gen_key", ["id", "name", "last_updated"], "ins_date"),
    "platform_data": ("platform", "platform_key", ["platform_id", "name", "ins_date"], "ins_date"),
    "quote_data": ("quote", "quote_key", ["quote_id", "last_updated"], "ins_date"),
    "statuslog_data": ("statuslog", "statuslog_key", STATUS_KEY_FIELDS, "timestamp"),
}
RENAMED = {("general", "id"): "gen_id"}


def key_text_sql(field: T.StructField) -> str:
    """The text a column contributes to a row key; instants are written in UTC in every session."""
    text = f"CAST(`{field.name}` AS STRING)"
    if isinstance(field.dataType, T.TimestampType):
        seconds = f"CAST(unix_micros(`{field.name}`) / CAST(1000000 AS DECIMAL(7, 0)) AS DECIMAL(18, 6))"
        text = (f"date_format(TIMESTAMP_NTZ '1970-01-01 00:00:00' + make_dt_interval(0, 0, 0, {seconds}), "
                "'yyyy-MM-dd HH:mm:ss.SSS')")
    return f"coalesce({text}, '{NULL_SENTINEL}')"


def staging_sql(view: str, source: str) -> str:
    """The query of a staging view over the lake table ``source``."""
    table, key, key_fields, latest = STAGING_VIEWS[view]
    schema = BASE_TABLES[table][0]
    kept = STAGED_STATUS_COLUMNS if table == "statuslog" else schema.names
    columns = [f"`{c}` AS `{RENAMED.get((table, c), c)}`" for c in kept]
    parts = ", ".join(key_text_sql(schema[c]) for c in key_fields)
    return (f"SELECT md5(concat_ws('-', {parts})) AS {key}, {', '.join(columns)} FROM {source} "
            f"WHERE `{latest}` = (SELECT max(`{latest}`) FROM {source})")


def publish_staging_views(spark: SparkSession, lake: str = "lake", staging: str = "staging",
                          location: str | None = None) -> dict[str, str]:
    """Define the four views in the catalog namespace ``staging``; returns their full names."""
    catalog.create_namespace(spark, staging, location)
    for view, (table, *_) in STAGING_VIEWS.items():
        catalog.publish_catalog_view(spark, f"{staging}.{view}", staging_sql(view, f"`{lake}`.`{table}`"))
    return {view: f"{staging}.{view}" for view in STAGING_VIEWS}
