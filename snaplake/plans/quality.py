"""Data-quality checks over the lake, staging and facts, and the declared rule suites.

Each check returns its violations (an empty result is a pass). Counting checks compute all of a
table's rules in one aggregation pass; uniqueness is a grouped count, relationships an anti join.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from snaplake.plans.models import (
    RUN_TS_SQL,
    STAGE_GENERAL_SQL,
    STAGE_PLATFORM_SQL,
    STAGE_QUOTE_SQL,
    STAGE_STATUS_SQL,
    default_run_date,
    default_run_ts,
    stage_general,
    stage_platform,
    stage_quote,
    stage_status,
    stamp_fact_time,
)
from snaplake.schemas import GENERAL_COLUMNS, PLATFORM_COLUMNS, QUOTE_COLUMNS, STATUS_COLUMNS
from snaplake.sources.files import cut_lineage
from snaplake.sources.tables import HISTORY_TABLES, read_history


def null_profile(name: str, df: DataFrame) -> DataFrame:
    """(table_name, column_name, null_rows, total_rows, failed) for every column of ``df``."""
    aggs = [F.count(F.lit(1)).alias("__total")] + [
        F.count_if(F.col(c).isNull()).alias(f"__n{i}") for i, c in enumerate(df.columns)]
    stacked = F.inline(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(f"__n{i}").alias("null_rows"))
        for i, c in enumerate(df.columns)]))
    return (df.agg(*aggs)
            .select(F.lit(name).alias("table_name"), stacked, F.col("__total").alias("total_rows"))
            .withColumn("failed", F.col("null_rows") > 0))


def check_not_null(tables: dict[str, DataFrame]) -> DataFrame:
    """Null profile of every column of every table."""
    parts = [null_profile(name, df) for name, df in tables.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def null_rows(df: DataFrame, column: str) -> DataFrame:
    """Rows where ``column`` is NULL (an empty result passes)."""
    return df.where(F.col(column).isNull())


def unaccepted_values(df: DataFrame, column: str, values: list) -> DataFrame:
    """Non-NULL values of ``column`` outside ``values``, with their row counts."""
    allowed = [F.lit(v) for v in values]
    return (df.where(F.col(column).isNotNull() & ~F.col(column).isin(*allowed))
            .groupBy(column).count())


def repeated_values(model: str, df: DataFrame, column: str) -> DataFrame:
    """Non-null values of ``column`` held by more than one row, with their row counts."""
    return (df.where(F.col(column).isNotNull()).groupBy(column).count()
            .where(F.col("count") > 1)
            .select(F.lit(model).alias("model"), F.col(column).cast("string").alias("key_value"),
                    F.col("count").alias("occurrences")))


def _union(parts: list[DataFrame]) -> DataFrame:
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def staged_models(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    return {
        "general_data": stage_general(read_history(spark, root, "general")),
        "platform_data": stage_platform(read_history(spark, root, "platform")),
        "quote_data": stage_quote(read_history(spark, root, "quote")),
        "statuslog_data": stage_status(read_history(spark, root, "statuslog")),
    }


MODEL_KEYS = {"general_data": "gen_key", "platform_data": "platform_key",
              "quote_data": "quote_key", "statuslog_data": "statuslog_key"}

FACT_OF = {"general_data": "gen_data_h", "platform_data": "pltf_data_h",
           "quote_data": "quotes_data_h", "statuslog_data": "stlog_data_h"}


def check_unique(models: dict[str, DataFrame]) -> DataFrame:
    """Repeated row keys of the staging models."""
    return _union([repeated_values(m, df, MODEL_KEYS[m]) for m, df in models.items()])


def stale_loads(model: str, df: DataFrame, run_date) -> DataFrame:
    """Load dates other than ``run_date`` in a model, with row counts (NULL dates ignored)."""
    return (unaccepted_values(df, "ins_date", [run_date])
            .select(F.lit(model).alias("model"), "ins_date", F.col("count").alias("rows")))


def check_freshness(models: dict[str, DataFrame], run_date) -> DataFrame:
    """Load dates other than the run date in the given models."""
    return _union([stale_loads(m, df, run_date) for m, df in models.items()])


def child_counts(child: DataFrame, child_col: str) -> DataFrame:
    """Rows per non-null child value; counted before any join so a hot value is one row."""
    return (child.where(F.col(child_col).isNotNull())
            .groupBy(F.col(child_col).alias("child_value")).agg(F.count(F.lit(1)).alias("rows")))


def parent_values(parent: DataFrame, parent_col: str) -> DataFrame:
    return (parent.where(F.col(parent_col).isNotNull())
            .select(F.col(parent_col).alias("child_value")).distinct())


def orphans(rule: str, child: DataFrame, child_col: str, parent: DataFrame,
            parent_col: str) -> DataFrame:
    """Non-null child values absent from the parent column, with child row counts."""
    missing = child_counts(child, child_col).join(
        parent_values(parent, parent_col), "child_value", "left_anti")
    return missing.select(F.lit(rule).alias("rule"), F.col("child_value").cast("int"), "rows")


def check_relationship(staged: dict[str, DataFrame], facts: dict[str, DataFrame]) -> DataFrame:
    """Quotes without assets (staging and facts) and platforms without a hosting reference."""
    return _union([
        orphans("quote_data.quote_id -> general_data.gen_id", staged["quote_data"], "quote_id",
                staged["general_data"], "gen_id"),
        orphans("platform_data.platform_id -> general_data.platform_id",
                staged["platform_data"], "platform_id", staged["general_data"], "platform_id"),
        orphans("quotes_data_h.quote_id -> gen_data_h.gen_id", facts["quotes_data_h"],
                "quote_id", facts["gen_data_h"], "gen_id"),
    ])


# The declared suites: table -> (not-null columns, unique column, is-today column,
# relationship (child column, parent table, parent column)).
QUALITY_RULES = {
    "general_data": (["gen_key", "gen_id", "date_added", "ins_date"], "gen_key", "ins_date", None),
    "gen_data_h": (["gen_key", "gen_id", "date_added", "ins_date"], "gen_key", "ins_date", None),
    "quote_data": (["quote_key", "quote_id", "ins_date"], "quote_key", "ins_date",
                   ("quote_id", "general_data", "gen_id")),
    "quotes_data_h": (["quote_key", "quote_id", "ins_date"], "quote_key", "ins_date",
                      ("quote_id", "gen_data_h", "gen_id")),
    "platform_data": (["platform_key", "ins_date"], "platform_key", "ins_date",
                      ("platform_id", "general_data", "platform_id")),
    "pltf_data_h": (["platform_key", "platform_id", "ins_date"], "platform_key", "ins_date", None),
    "statuslog_data": (["statuslog_key", "timestamp"], "statuslog_key", None, None),
    "stlog_data_h": (["statuslog_key", "timestamp"], "statuslog_key", None, None),
}


def _table_rules(tables: list[str], models: dict[str, DataFrame], run_date) -> DataFrame:
    """All rules of tables with the same rows, from one aggregation pass; a row per table and rule.

    The rows are those of the first table. Uniqueness and relationship failures are scalar subqueries
    (a grouped count, an anti join) evaluated alongside that pass.
    """
    df = models[tables[0]]
    counts: dict[tuple[str, str], Column] = {}
    reported = []
    for table in tables:
        not_null, unique, today, rel = QUALITY_RULES[table]
        rules = [(c, "not_null") for c in not_null] + [(unique, "unique")]
        rules += [(today, "is_today")] if today else []
        rules += [(rel[0], "relationship")] if rel else []
        reported += [(table, *rule) for rule in rules]
        for c in not_null:
            counts[c, "not_null"] = F.count_if(F.col(c).isNull())
        if (unique, "unique") not in counts:
            counts[unique, "unique"] = F.first(
                df.where(F.col(unique).isNotNull()).groupBy(unique).count()
                .where(F.col("count") > 1).select(F.count(F.lit(1))).scalar())
        if today:
            counts[today, "is_today"] = F.count_if(F.col(today).isNotNull()
                                                   & (F.col(today) != F.lit(run_date)))
        if rel and (rel[0], "relationship") not in counts:
            child_col, parent_table, parent_col = rel
            counts[child_col, "relationship"] = F.first(
                child_counts(df, child_col)
                .join(parent_values(models[parent_table], parent_col), "child_value", "left_anti")
                .select(F.sum("rows")).scalar())
    number = {rule: f"__r{i}" for i, rule in enumerate(counts)}
    return df.agg(*[c.alias(number[rule]) for rule, c in counts.items()]).select(F.inline(F.array(*[
        F.struct(F.lit(table).alias("table_name"), F.lit(column).alias("column_name"),
                 F.lit(check).alias("check"),
                 F.coalesce(F.col(number[column, check]), F.lit(0)).cast("long").alias("failures"))
        for table, column, check in reported])))


def quality_report(models: dict[str, DataFrame], run_date) -> DataFrame:
    """Every declared rule with its failure count and pass flag (40 rules).

    Fact tables hold the rows of their staging model. One that isn't among ``models`` is reported from
    that model, whose rules are then computed once for both.
    """
    parts = []
    for staged, fact in FACT_OF.items():
        layers = [[staged], [fact]] if fact in models else [[staged, fact]]
        parts += [_table_rules(tables, models, run_date) for tables in layers]
    return _union(parts).withColumn("passed", F.col("failures") == 0)


def duplicate_loads(tables: dict[str, DataFrame]) -> DataFrame:
    """Per table and load date with exact repeats: rows, distinct rows and repeated rows."""
    parts = []
    for name, df in tables.items():
        groups = df.groupBy(*df.columns).count()
        per_day = groups.groupBy("ins_date").agg(
            F.sum("count").alias("rows"), F.count(F.lit(1)).alias("distinct_rows"))
        parts.append(per_day.where(F.col("rows") > F.col("distinct_rows")).select(
            F.lit(name).alias("table_name"), "ins_date", F.col("rows").cast("long"),
            "distinct_rows", (F.col("rows") - F.col("distinct_rows")).cast("long").alias("repeated")))
    return _union(parts)


def api_credit_usage(status: DataFrame) -> DataFrame:
    """Per load day: responses, credits, errors, latency and listed assets (repeats once)."""
    d = status.distinct()
    return d.groupBy("ins_date").agg(
        F.count(F.lit(1)).alias("responses"),
        F.sum(F.col("credit_count").cast("long")).alias("credits"),
        F.count_if(F.col("error_message").isNotNull()).alias("errors"),
        F.avg("elapsed").alias("avg_elapsed_ms"), F.max("elapsed").alias("max_elapsed_ms"),
        F.max("total_count").alias("listed_assets"))


def status_errors(status: DataFrame) -> DataFrame:
    """Distinct error responses."""
    return (status.where(F.col("error_message").isNotNull())
            .select("ins_date", "timestamp", "error_message", "credit_count", "total_count")
            .distinct())


def unquoted_listings(general: DataFrame, quotes: DataFrame) -> DataFrame:
    """Assets listed in a load with no quote row in the same load.

    Such assets vanish from every asset-to-quote join of that day. One row per (ins_date, id) with
    the asset's best rank and its trimmed name that day. The anti join is keyed by (id, ins_date),
    so a heavily quoted asset is spread over its days.
    """
    listed = general.groupBy("ins_date", "id").agg(
        F.min("cmc_rank").alias("cmc_rank"), F.min(F.trim(F.col("name"))).alias("name"))
    quoted = quotes.select(F.col("quote_id").alias("id"), "ins_date").distinct()
    return listed.join(quoted, ["id", "ins_date"], "left_anti").select(
        "ins_date", "id", "name", "cmc_rank")


def quote_gap_report(general: DataFrame, quotes: DataFrame) -> DataFrame:
    """Runs of consecutive load days in which a listed asset had no quote (feed outages).

    Load days are the distinct load dates of the asset history, numbered in order (one row per
    day, so the numbering window and its broadcast are bounded by the length of the history).
    Within an asset, unquoted days whose numbers are consecutive form one run: the day number minus
    the row number is constant along a run. The per-asset window holds at most one row per day.
    """
    days = general.select("ins_date").distinct()
    numbered = F.broadcast(days.select(
        "ins_date", F.row_number().over(Window.orderBy("ins_date")).alias("__i")))
    missing = unquoted_listings(general, quotes).select("id", "ins_date").join(numbered, "ins_date")
    run = F.col("__i") - F.row_number().over(Window.partitionBy("id").orderBy("__i"))
    return (missing.withColumn("__run", run).groupBy("id", "__run")
            .agg(F.min("ins_date").alias("gap_start"), F.max("ins_date").alias("gap_end"),
                 F.count(F.lit(1)).alias("missing_loads"))
            .select("id", "gap_start", "gap_end", "missing_loads"))


# --------------------------------------------------------------------------------------------
# Jobs over a table folder
# --------------------------------------------------------------------------------------------

def history_tables(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    return {name: read_history(spark, root, base) for base, name in HISTORY_TABLES.items()}


def fact_frames(staged: dict[str, DataFrame], run_ts: dt.datetime) -> dict[str, DataFrame]:
    return {FACT_OF[m]: stamp_fact_time(df, run_ts) for m, df in staged.items()}


def model_frames(spark: SparkSession, root: str, run_ts: dt.datetime) -> dict[str, DataFrame]:
    """Staging models and their fact tables (staged rows stamped with ``run_ts``)."""
    staged = staged_models(spark, root)
    return {**staged, **fact_frames(staged, run_ts)}


def run_check_not_null(spark, root):
    return check_not_null(history_tables(spark, root))


def run_check_unique(spark, root):
    return check_unique(staged_models(spark, root))


def run_check_freshness(spark, root, run_date=None):
    run_date = run_date or default_run_date(spark, root)
    frames = model_frames(spark, root, default_run_ts(run_date))
    keep = ["general_data", "platform_data", "quote_data", "gen_data_h", "pltf_data_h",
            "quotes_data_h"]
    return check_freshness({m: frames[m] for m in keep}, run_date)


def run_check_relationship(spark, root):
    run_ts = default_run_ts(default_run_date(spark, root))
    frames = model_frames(spark, root, run_ts)
    return check_relationship(frames, frames)


def run_quality_report(spark, root, run_date=None):
    """Check staging and facts. Each staged model and its rules are computed once for both layers."""
    run_date = run_date or default_run_date(spark, root)
    return quality_report({m: cut_lineage(df) for m, df in staged_models(spark, root).items()}, run_date)


def run_duplicate_loads(spark, root):
    return duplicate_loads(history_tables(spark, root))


def run_api_credit_usage(spark, root):
    return api_credit_usage(read_history(spark, root, "statuslog"))


def run_unquoted_listings(spark, root):
    return unquoted_listings(read_history(spark, root, "general"), read_history(spark, root, "quote"))


def run_quote_gap_report(spark, root):
    return quote_gap_report(read_history(spark, root, "general"), read_history(spark, root, "quote"))


def run_status_errors(spark, root):
    return status_errors(read_history(spark, root, "statuslog"))


# --------------------------------------------------------------------------------------------
# Reference SQL (DuckDB, over the input tables registered as views under their names)
# --------------------------------------------------------------------------------------------

RUN_DATE_SQL = "(SELECT max(ins_date) FROM asset_history)"

STAGED_SQL = {"general_data": STAGE_GENERAL_SQL, "platform_data": STAGE_PLATFORM_SQL,
              "quote_data": STAGE_QUOTE_SQL, "statuslog_data": STAGE_STATUS_SQL}
MODEL_SQL = {**STAGED_SQL, **{FACT_OF[m]: f"SELECT {RUN_TS_SQL} AS fact_date, * FROM ({q})"
                              for m, q in STAGED_SQL.items()}}

HISTORY_COLUMNS = {"asset_history": GENERAL_COLUMNS, "platform_history": PLATFORM_COLUMNS,
                   "quote_history": QUOTE_COLUMNS, "status_history": STATUS_COLUMNS}

CHECK_NOT_NULL_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, '{c}' AS column_name, "
    f'count(*) FILTER (WHERE "{c}" IS NULL) AS null_rows, count(*) AS total_rows, '
    f'count(*) FILTER (WHERE "{c}" IS NULL) > 0 AS failed FROM {t}'
    for t, cols in HISTORY_COLUMNS.items() for c in cols)

CHECK_UNIQUE_SQL = "\nUNION ALL\n".join(
    f"SELECT '{m}' AS model, {k} AS key_value, count(*) AS occurrences FROM ({STAGED_SQL[m]}) "
    f"WHERE {k} IS NOT NULL GROUP BY {k} HAVING count(*) > 1"
    for m, k in MODEL_KEYS.items())

CHECK_FRESHNESS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{m}' AS model, ins_date, count(*) AS rows FROM ({MODEL_SQL[m]}) "
    f"WHERE ins_date IS NOT NULL AND ins_date <> {RUN_DATE_SQL} GROUP BY ins_date"
    for m in ["general_data", "platform_data", "quote_data", "gen_data_h", "pltf_data_h",
              "quotes_data_h"])

_RELATIONSHIPS = [
    ("quote_data.quote_id -> general_data.gen_id", "quote_data", "quote_id", "general_data",
     "gen_id"),
    ("platform_data.platform_id -> general_data.platform_id", "platform_data", "platform_id",
     "general_data", "platform_id"),
    ("quotes_data_h.quote_id -> gen_data_h.gen_id", "quotes_data_h", "quote_id", "gen_data_h",
     "gen_id"),
]

CHECK_RELATIONSHIP_SQL = "\nUNION ALL\n".join(
    f"SELECT '{rule}' AS rule, c.{cc} AS child_value, count(*) AS rows "
    f"FROM ({MODEL_SQL[ct]}) c WHERE c.{cc} IS NOT NULL AND c.{cc} NOT IN "
    f"(SELECT {pc} FROM ({MODEL_SQL[pt]}) WHERE {pc} IS NOT NULL) GROUP BY c.{cc}"
    for rule, ct, cc, pt, pc in _RELATIONSHIPS)


def _report_sql() -> str:
    parts = []
    for table, (not_null, unique, today, rel) in QUALITY_RULES.items():
        src = f"({MODEL_SQL[table]})"
        for c in not_null:
            parts.append(f"SELECT '{table}' AS table_name, '{c}' AS column_name, "
                         f"'not_null' AS \"check\", count(*) FILTER (WHERE \"{c}\" IS NULL) "
                         f"AS failures FROM {src}")
        parts.append(f"SELECT '{table}', '{unique}', 'unique', count(*) FROM "
                     f"(SELECT {unique} FROM {src} WHERE {unique} IS NOT NULL "
                     f"GROUP BY {unique} HAVING count(*) > 1)")
        if today:
            parts.append(f"SELECT '{table}', '{today}', 'is_today', count(*) FILTER (WHERE "
                         f"{today} IS NOT NULL AND {today} <> {RUN_DATE_SQL}) FROM {src}")
        if rel:
            cc, pt, pc = rel
            parts.append(f"SELECT '{table}', '{cc}', 'relationship', count(*) FROM {src} c "
                         f"WHERE c.{cc} IS NOT NULL AND c.{cc} NOT IN (SELECT {pc} FROM "
                         f"({MODEL_SQL[pt]}) WHERE {pc} IS NOT NULL)")
    union = "\nUNION ALL\n".join(parts)
    return f"SELECT *, failures = 0 AS passed FROM ({union})"


QUALITY_REPORT_SQL = _report_sql()


def _duplicates_sql(table: str) -> str:
    return (f"SELECT '{table}' AS table_name, ins_date, sum(c) AS rows, count(*) AS distinct_rows, "
            f"sum(c) - count(*) AS repeated FROM (SELECT *, count(*) AS c FROM {table} "
            f"GROUP BY ALL) GROUP BY ins_date HAVING sum(c) > count(*)")


DUPLICATE_LOADS_SQL = "\nUNION ALL\n".join(_duplicates_sql(t) for t in HISTORY_COLUMNS)

API_CREDIT_USAGE_SQL = """
SELECT ins_date, count(*) AS responses, sum(credit_count) AS credits,
       count(*) FILTER (WHERE error_message IS NOT NULL) AS errors,
       avg(elapsed) AS avg_elapsed_ms, max(elapsed) AS max_elapsed_ms,
       max(total_count) AS listed_assets
FROM (SELECT DISTINCT * FROM status_history) GROUP BY ins_date
"""

STATUS_ERRORS_SQL = """
SELECT DISTINCT ins_date, "timestamp", error_message, credit_count, total_count
FROM status_history WHERE error_message IS NOT NULL
"""

UNQUOTED_LISTINGS_SQL = """
SELECT a.ins_date, a.id, min(trim(a.name)) AS name, min(a.cmc_rank) AS cmc_rank
FROM asset_history a
WHERE NOT EXISTS (SELECT 1 FROM quote_history q
                  WHERE q.quote_id = a.id AND q.ins_date = a.ins_date)
GROUP BY a.ins_date, a.id
"""

QUOTE_GAP_REPORT_SQL = f"""
WITH d AS (SELECT ins_date, row_number() OVER (ORDER BY ins_date) AS i
           FROM (SELECT DISTINCT ins_date FROM asset_history)),
m AS (SELECT u.id, u.ins_date, d.i FROM ({UNQUOTED_LISTINGS_SQL}) u JOIN d USING (ins_date)),
r AS (SELECT id, ins_date, i - row_number() OVER (PARTITION BY id ORDER BY i) AS run FROM m)
SELECT id, min(ins_date) AS gap_start, max(ins_date) AS gap_end, count(*) AS missing_loads
FROM r GROUP BY id, run
"""

