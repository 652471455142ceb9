"""Listing analytics over asset history: ranks, top-list membership, arrivals, departures, gaps.

Asset history has one row per asset per load (plus reruns), so per-asset windows over *load rows*
hold at most one row per load date - bounded by the length of the history.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from snaplake.functions.timestamps import utc_date, utc_month_start
from snaplake.operators.latest import high_water_mark
from snaplake.sources.tables import read_history


def ranked_load_rows(general: DataFrame) -> DataFrame:
    """Per (id, ins_date) with a rank: the smallest cmc_rank of that asset's rows that day."""
    return (general.where(F.col("cmc_rank").isNotNull())
            .groupBy("id", "ins_date").agg(F.min("cmc_rank").alias("cmc_rank")))


def rank_changes(general: DataFrame) -> DataFrame:
    """Rank change between consecutive loads of each asset (positive: moved up)."""
    w = Window.partitionBy("id").orderBy("ins_date")
    rows = ranked_load_rows(general).select(
        "id", "ins_date", "cmc_rank", F.lag("ins_date").over(w).alias("prev_ins_date"),
        F.lag("cmc_rank").over(w).alias("prev_rank"))
    return (rows.where(F.col("prev_ins_date").isNotNull())
            .select("id", "ins_date", "prev_ins_date", "cmc_rank", "prev_rank",
                    (F.col("prev_rank") - F.col("cmc_rank")).alias("rank_change")))


def top_listing_membership(general: DataFrame, top: int = 100) -> DataFrame:
    """Days each asset spent in the top ``top``, first and last such day, best rank."""
    rows = ranked_load_rows(general).where(F.col("cmc_rank") <= top)
    return rows.groupBy("id").agg(
        F.count_distinct("ins_date").alias("days_in_top"),
        F.min("ins_date").alias("first_top_date"), F.max("ins_date").alias("last_top_date"),
        F.min("cmc_rank").alias("best_rank"))


def _asset_spans(general: DataFrame) -> DataFrame:
    return general.groupBy("id").agg(
        F.min("ins_date").alias("first_seen"), F.max("ins_date").alias("last_seen"),
        F.count_distinct("ins_date").alias("loads"),
        F.min("date_added").alias("date_added_min"))


def new_listings(general: DataFrame) -> DataFrame:
    """Assets whose first load is later than the first load of the whole history."""
    first_load = general.select(F.min("ins_date")).scalar()
    return (_asset_spans(general).where(F.col("first_seen") > first_load)
            .select("id", "first_seen", "last_seen", "loads", "date_added_min"))


def delisted_assets(general: DataFrame) -> DataFrame:
    """Assets with history but no row in the latest load."""
    latest = high_water_mark(general, "ins_date")
    return (_asset_spans(general).where(F.col("last_seen") < latest)
            .select("id", "last_seen", "loads",
                    F.datediff(latest, F.col("last_seen")).cast("int").alias("days_missing")))


def listing_gaps(general: DataFrame) -> DataFrame:
    """Maximal runs of load dates an asset missed between its first and last appearance."""
    # Distinct load dates: one row per day of history, numbered by a window over that small set.
    dates = general.select("ins_date").distinct()
    numbered = F.broadcast(dates.select(
        "ins_date", F.row_number().over(Window.orderBy("ins_date")).alias("__i")))
    present = general.select("id", "ins_date").distinct().join(numbered, "ins_date")
    w = Window.partitionBy("id").orderBy("__i")
    runs = (present.select("id", "__i", F.lag("__i").over(w).alias("__prev"))
            .where(F.col("__i") - F.col("__prev") > 1))
    start = numbered.select(F.col("__i").alias("__s"), F.col("ins_date").alias("gap_start"))
    end = numbered.select(F.col("__i").alias("__e"), F.col("ins_date").alias("gap_end"))
    return (runs.withColumn("__s", F.col("__prev") + 1).withColumn("__e", F.col("__i") - 1)
            .join(start, "__s").join(end, "__e")
            .select("id", "gap_start", "gap_end",
                    (F.col("__e") - F.col("__s") + 1).cast("long").alias("missing_loads")))


def cohort_survival(general: DataFrame) -> DataFrame:
    """Per month of first ``date_added``: assets in the cohort and how many are still listed."""
    latest = high_water_mark(general, "ins_date")
    per_id = general.groupBy("id").agg(
        F.min("date_added").alias("__added"),
        F.max(F.col("ins_date") == latest).alias("__listed"))
    cohorts = (per_id.where(F.col("__added").isNotNull())
               .withColumn("cohort_month", utc_month_start(utc_date("__added"))))
    return (cohorts.groupBy("cohort_month")
            .agg(F.count(F.lit(1)).alias("assets"),
                 F.count_if(F.coalesce(F.col("__listed"), F.lit(False))).alias("still_listed"))
            .withColumn("survival", F.col("still_listed") / F.col("assets")))


def _g(spark: SparkSession, root: str) -> DataFrame:
    return read_history(spark, root, "general")


def run_rank_changes(spark, root):
    return rank_changes(_g(spark, root))


def run_top_listing_membership(spark, root):
    return top_listing_membership(_g(spark, root))


def run_new_listings(spark, root):
    return new_listings(_g(spark, root))


def run_delisted_assets(spark, root):
    return delisted_assets(_g(spark, root))


def run_listing_gaps(spark, root):
    return listing_gaps(_g(spark, root))


def run_cohort_survival(spark, root):
    return cohort_survival(_g(spark, root))


# --------------------------------------------------------------------------------------------
# Reference SQL (DuckDB, over the input tables registered as views under their names)
# --------------------------------------------------------------------------------------------

RANKED_LOAD_ROWS_SQL = """
SELECT id, ins_date, min(cmc_rank) AS cmc_rank FROM asset_history
WHERE cmc_rank IS NOT NULL GROUP BY id, ins_date
"""

RANK_CHANGES_SQL = f"""
SELECT id, ins_date, prev_ins_date, cmc_rank, prev_rank, prev_rank - cmc_rank AS rank_change
FROM (SELECT id, ins_date, cmc_rank,
             lag(ins_date) OVER (PARTITION BY id ORDER BY ins_date) AS prev_ins_date,
             lag(cmc_rank) OVER (PARTITION BY id ORDER BY ins_date) AS prev_rank
      FROM ({RANKED_LOAD_ROWS_SQL}))
WHERE prev_ins_date IS NOT NULL
"""

TOP_LISTING_MEMBERSHIP_SQL = f"""
SELECT id, count(DISTINCT ins_date) AS days_in_top, min(ins_date) AS first_top_date,
       max(ins_date) AS last_top_date, min(cmc_rank) AS best_rank
FROM ({RANKED_LOAD_ROWS_SQL}) WHERE cmc_rank <= 100 GROUP BY id
"""

NEW_LISTINGS_SQL = """
SELECT id, min(ins_date) AS first_seen, max(ins_date) AS last_seen,
       count(DISTINCT ins_date) AS loads, min(date_added) AS date_added_min
FROM asset_history GROUP BY id
HAVING min(ins_date) > (SELECT min(ins_date) FROM asset_history)
"""

DELISTED_ASSETS_SQL = """
SELECT id, max(ins_date) AS last_seen, count(DISTINCT ins_date) AS loads,
       CAST((SELECT max(ins_date) FROM asset_history) - max(ins_date) AS INTEGER) AS days_missing
FROM asset_history GROUP BY id
HAVING max(ins_date) < (SELECT max(ins_date) FROM asset_history)
"""

LISTING_GAPS_SQL = """
WITH d AS (SELECT ins_date, row_number() OVER (ORDER BY ins_date) AS i
           FROM (SELECT DISTINCT ins_date FROM asset_history)),
p AS (SELECT DISTINCT a.id, d.i FROM asset_history a JOIN d USING (ins_date)),
r AS (SELECT id, i, lag(i) OVER (PARTITION BY id ORDER BY i) AS prev FROM p)
SELECT r.id, ds.ins_date AS gap_start, de.ins_date AS gap_end,
       CAST(r.i - r.prev - 1 AS BIGINT) AS missing_loads
FROM r JOIN d ds ON ds.i = r.prev + 1 JOIN d de ON de.i = r.i - 1
WHERE r.i - r.prev > 1
"""

COHORT_SURVIVAL_SQL = """
WITH per_id AS (
  SELECT id, min(date_added) AS added,
         bool_or(ins_date = (SELECT max(ins_date) FROM asset_history)) AS listed
  FROM asset_history GROUP BY id)
SELECT CAST(date_trunc('month', CAST(timezone('UTC', added) AS DATE)) AS DATE) AS cohort_month,
       count(*) AS assets, count(*) FILTER (WHERE listed) AS still_listed,
       count(*) FILTER (WHERE listed) / count(*) AS survival
FROM per_id WHERE added IS NOT NULL GROUP BY 1
"""
