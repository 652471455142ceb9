"""Asset dimension and reference checks: versions, renames, merges, symbols, platforms, tags,
supply and market-cap consistency.

Attributes are compared after light normalisation: names lose surrounding spaces, symbols also
become upper case, so a padded name or a lower-case ticker is not a change.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from snaplake.operators.latest import latest_batch
from snaplake.plans.market import LOAD_QUOTES_SQL
from snaplake.plans.quotes import load_quotes
from snaplake.sources.files import cut_lineage
from snaplake.sources.tables import read_history

ATTRIBUTES = ["name", "symbol", "platform_id"]
WHITE_SPACE = " \t\n\r\x0b\x0c"
# Plain or scientific notation; other texts that a cast would take, such as 1d, are no numbers.
NUMBER_PATTERN = r"^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$"


def normalized_name(c: Column) -> Column:
    return F.btrim(c, F.lit(WHITE_SPACE))


def normalized_symbol(c: Column) -> Column:
    return F.upper(F.btrim(c, F.lit(WHITE_SPACE)))


def normalized_tag(c: Column) -> Column:
    return F.lower(F.btrim(c, F.lit(WHITE_SPACE)))


def load_rows(general: DataFrame) -> DataFrame:
    """One row per (id, ins_date): newest last_updated (NULL last), then smallest name."""
    order = F.struct(
        F.col("last_updated").isNull().alias("a"),
        (-F.unix_micros("last_updated")).alias("b"),
        normalized_name(F.col("name")).alias("name"),
        normalized_symbol(F.col("symbol")).alias("symbol"),
        F.col("platform_id").alias("platform_id"))
    picked = general.groupBy("id", "ins_date").agg(F.min(order).alias("__r"))
    return picked.select("id", "ins_date", *[F.col(f"__r.{c}").alias(c) for c in ATTRIBUTES])


def _same_attributes(w: Window) -> Column:
    same = F.lit(True)
    for c in ATTRIBUTES:
        same = same & F.col(c).eqNullSafe(F.lag(c).over(w))
    return same


def asset_versions(general: DataFrame) -> DataFrame:
    """SCD type 2: one row per run of loads with unchanged name, symbol and platform."""
    rows = load_rows(general)
    w = Window.partitionBy("id").orderBy("ins_date")
    flagged = rows.withColumn("__new", F.when(_same_attributes(w), 0).otherwise(1))
    versioned = flagged.withColumn("version", F.sum("__new").over(
        w.rowsBetween(Window.unboundedPreceding, 0)).cast("int"))
    spans = versioned.groupBy("id", "version").agg(
        F.min(F.struct("ins_date", *ATTRIBUTES)).alias("__first"))
    wv = Window.partitionBy("id").orderBy("version")
    out = spans.select("id", "version", *[F.col(f"__first.{c}").alias(c) for c in ATTRIBUTES],
                       F.col("__first.ins_date").alias("valid_from"))
    out = out.withColumn("valid_to", F.lead("valid_from").over(wv))
    return out.withColumn("is_current", F.col("valid_to").isNull())


def asset_renames(general: DataFrame) -> DataFrame:
    """Consecutive versions whose name or symbol differ (platform-only changes excluded)."""
    v = asset_versions(general)
    w = Window.partitionBy("id").orderBy("version")
    prev = v.select("id", "valid_from", "name", "symbol",
                    F.lag("name").over(w).alias("old_name"),
                    F.lag("symbol").over(w).alias("old_symbol"),
                    F.lag("version").over(w).alias("__pv"))
    changed = ~(F.col("name").eqNullSafe(F.col("old_name"))
                & F.col("symbol").eqNullSafe(F.col("old_symbol")))
    return (prev.where(F.col("__pv").isNotNull() & changed)
            .select("id", F.col("valid_from").alias("change_date"), "old_name",
                    F.col("name").alias("new_name"), "old_symbol",
                    F.col("symbol").alias("new_symbol")))


DIMENSION_SCHEMA = ("id int, name string, symbol string, platform_id int, first_seen date, last_seen date, "
                    "action string")


def current_state(rows: DataFrame) -> DataFrame:
    """Per id, the attributes of its newest load row plus the span of its loads."""
    return rows.groupBy("id").agg(
        F.max(F.struct("ins_date", *ATTRIBUTES)).alias("__n"),
        F.min("ins_date").alias("first_seen"), F.max("ins_date").alias("last_seen"),
    ).select("id", *[F.col(f"__n.{c}").alias(c) for c in ATTRIBUTES], "first_seen", "last_seen")


def merge_load(dimension: DataFrame, load: DataFrame) -> DataFrame:
    """Apply one load (rows of ``load_rows`` for a single date) to a current-state dimension.

    Returns the full merged dimension with the action taken per id. Rows already reflecting this
    load (``last_seen`` at or after the load date) are kept as they are, so merging the same load
    twice changes nothing.
    """
    d = dimension.alias("d")
    n = load.alias("n")
    j = d.join(n, F.col("d.id") == F.col("n.id"), "full_outer")
    applied = F.col("d.last_seen").isNotNull() & F.col("n.ins_date").isNotNull() & (
        F.col("d.last_seen") >= F.col("n.ins_date"))
    in_d, in_n = F.col("d.id").isNotNull(), F.col("n.id").isNotNull()
    same = F.lit(True)
    for c in ATTRIBUTES:
        same = same & F.col(f"d.{c}").eqNullSafe(F.col(f"n.{c}"))
    action = (F.when(applied, F.col("d.action"))
              .when(in_d & in_n & same, F.lit("unchanged"))
              .when(in_d & in_n, F.lit("update"))
              .when(in_n, F.lit("insert"))
              .otherwise(F.lit("absent")))
    take_new = in_n & ~applied
    cols = [F.coalesce(F.col("d.id"), F.col("n.id")).alias("id")]
    cols += [F.when(take_new, F.col(f"n.{c}")).otherwise(F.col(f"d.{c}")).alias(c)
             for c in ATTRIBUTES]
    cols += [F.least(F.col("d.first_seen"), F.col("n.ins_date")).alias("first_seen"),
             F.greatest(F.col("d.last_seen"), F.col("n.ins_date")).alias("last_seen"),
             action.alias("action")]
    return j.select(*cols)


def symbol_collisions(general: DataFrame) -> DataFrame:
    """Normalized symbols held by two or more assets in the latest load."""
    latest = latest_batch(general, "ins_date")
    pairs = latest.select(normalized_symbol(F.col("symbol")).alias("symbol"), "id").distinct()
    return (pairs.groupBy("symbol")
            .agg(F.count(F.lit(1)).alias("n_assets"), F.array_sort(F.collect_list("id")).alias("ids"))
            .where(F.col("n_assets") >= 2))


def _latest_asset_rows(general: DataFrame) -> DataFrame:
    """Per id of the latest load, its row with the newest last_updated, then smallest name, then
    best rank (null last)."""
    latest = latest_batch(general, "ins_date")
    order = F.struct(F.col("last_updated").isNull().alias("a"),
                     (-F.unix_micros("last_updated")).alias("b"),
                     normalized_name(F.col("name")).alias("name"),
                     F.col("cmc_rank").isNull().alias("unranked"),
                     F.col("cmc_rank").alias("cmc_rank"),
                     F.col("platform_id").alias("platform_id"))
    return latest.groupBy("id").agg(F.min(order).alias("__r")).select(
        "id", F.col("__r.name").alias("name"), F.col("__r.platform_id").alias("platform_id"),
        F.col("__r.cmc_rank").alias("cmc_rank"))


def platform_token_counts(general: DataFrame) -> DataFrame:
    """Assets per host platform in the latest load, with the host's name and rank."""
    latest = latest_batch(general, "ins_date")
    counts = (latest.where(F.col("platform_id").isNotNull())
              .groupBy("platform_id").agg(F.count_distinct("id").alias("tokens")))
    hosts = _latest_asset_rows(general).select(
        F.col("id").alias("platform_id"), F.col("name").alias("host_name"),
        F.col("cmc_rank").alias("host_rank"))
    return counts.join(hosts, "platform_id", "left").select(
        "platform_id", "tokens", "host_name", "host_rank")


def platform_hosting_depth(general: DataFrame) -> DataFrame:
    """Root chain and hosting depth of every asset in the latest load, by pointer doubling.

    Each round joins every unresolved asset to the entry of the ancestor it points at, doubling
    the distance covered, so a chain of length L resolves in about log2(L) rounds. Rounds stop
    when no more assets resolve; what remains is on or leads into a cycle and gets NULL. Lineage
    is cut with ``checkpoint()`` after each round. Assets resolved once are not joined again, so a
    root that carries most tokens is no hot key.
    """
    latest = latest_batch(general, "ins_date")
    order = F.struct(F.col("last_updated").isNull().alias("a"),
                     (-F.unix_micros("last_updated")).alias("b"),
                     F.col("platform_id").isNull().alias("c"),
                     F.col("platform_id").alias("host"))
    nodes = latest.groupBy("id").agg(F.min(order).alias("__r")).select(
        "id", F.col("__r.host").alias("host"))
    ids = nodes.select("id")
    # A host absent from the latest load is a root of its own.
    hosts_known = nodes.join(ids.withColumnRenamed("id", "host"), "host", "left_semi")
    state = (nodes.join(hosts_known.select("id", F.lit(True).alias("__known")), "id", "left")
             .select("id",
                     F.when(F.col("host").isNull(), F.col("id")).otherwise(F.col("host")).alias("anc"),
                     F.when(F.col("host").isNull(), 0).otherwise(1).alias("dist"),
                     (F.col("host").isNull() | F.col("__known").isNull()).alias("done")))
    # done: anc is the root (either the asset itself, or a host outside the load).
    unresolved = None
    while True:
        state = cut_lineage(state)
        count = state.where(~F.col("done")).count()
        if count == 0 or count == unresolved:
            break
        unresolved = count
        other = state.select(F.col("id").alias("anc"), F.col("anc").alias("anc2"),
                             F.col("dist").alias("dist2"), F.col("done").alias("done2"))
        jump = F.col("anc2").isNotNull()
        stepped = state.where(~F.col("done")).join(other, "anc", "left").select(
            "id", F.when(jump, F.col("anc2")).otherwise(F.col("anc")).alias("anc"),
            F.when(jump, F.col("dist") + F.col("dist2")).otherwise(F.col("dist")).alias("dist"),
            (jump & F.col("done2")).alias("done"))
        state = state.where("done").union(stepped)
    return state.select("id", F.when(F.col("done"), F.col("anc")).alias("root_id"),
                        F.when(F.col("done"), F.col("dist")).cast("int").alias("depth"))


def tag_counts(general: DataFrame) -> DataFrame:
    """Distinct assets per normalized tag in the latest load."""
    latest = latest_batch(general, "ins_date")
    tags = (latest.select("id", F.explode("tags").alias("tag"))
            .select("id", normalized_tag(F.col("tag")).alias("tag"))
            .where(F.col("tag").isNotNull() & (F.col("tag") != "")).distinct())
    return tags.groupBy("tag").agg(F.count(F.lit(1)).alias("n_assets"))


def tag_market_cap(general: DataFrame, quotes: DataFrame) -> DataFrame:
    """Per load day and tag: assets carrying it and their summed market cap."""
    tags = (general.select("id", "ins_date", F.explode("tags").alias("tag"))
            .select("id", "ins_date", normalized_tag(F.col("tag")).alias("tag"))
            .where(F.col("tag").isNotNull() & (F.col("tag") != "")).distinct())
    lq = load_quotes(quotes).select(F.col("quote_id").alias("id"), "ins_date", "market_cap")
    joined = tags.join(lq, ["id", "ins_date"])
    return joined.groupBy("ins_date", "tag").agg(
        F.count(F.lit(1)).alias("n_assets"),
        F.coalesce(F.sum("market_cap"), F.lit(0.0)).alias("market_cap"))


def supply_consistency_check(general: DataFrame) -> DataFrame:
    """Asset rows whose supplies contradict each other (negative, above total, above max)."""
    max_value = F.when(F.col("max_supply").rlike(NUMBER_PATTERN),
                       F.col("max_supply").try_cast("double"))
    rows = general.select("id", "ins_date", "circulating_supply", "total_supply",
                          max_value.alias("max_value"))
    circ, total, mx = F.col("circulating_supply"), F.col("total_supply"), F.col("max_value")
    issue = (F.when((circ < 0) | (total < 0) | (mx < 0), F.lit("negative"))
             .when(circ > total, F.lit("above_total"))
             .when(mx.isNotNull() & (circ > mx), F.lit("above_max")))
    return rows.withColumn("issue", issue).where(F.col("issue").isNotNull()).distinct()


def market_cap_consistency_check(general: DataFrame, quotes: DataFrame,
                                 tolerance: float = 0.01) -> DataFrame:
    """Load quotes whose market cap is more than 1% off price times circulating supply."""
    supply = general.groupBy("id", "ins_date").agg(F.max(F.struct(
        F.col("last_updated").isNotNull().alias("a"), F.col("last_updated").alias("b"),
        F.col("circulating_supply").alias("c"))).alias("__s")).select(
        F.col("id").alias("quote_id"), "ins_date", F.col("__s.c").alias("circulating_supply"))
    lq = load_quotes(quotes).select("quote_id", "ins_date", "price", "market_cap")
    implied = F.col("price") * F.col("circulating_supply")
    rel = F.abs(F.col("market_cap") - implied) / implied
    return (lq.join(supply, ["quote_id", "ins_date"])
            .where(implied.isNotNull() & (implied > 0) & F.col("market_cap").isNotNull())
            .select("quote_id", "ins_date", "price", "circulating_supply", "market_cap",
                    rel.alias("rel_diff"))
            .where(F.col("rel_diff") > tolerance))


def _g(spark: SparkSession, root: str) -> DataFrame:
    return read_history(spark, root, "general")


def run_asset_renames(spark, root):
    return asset_renames(_g(spark, root))


def run_symbol_collisions(spark, root):
    return symbol_collisions(_g(spark, root))


def run_platform_token_counts(spark, root):
    return platform_token_counts(_g(spark, root))


def run_platform_hosting_depth(spark, root):
    return platform_hosting_depth(_g(spark, root))


def run_tag_counts(spark, root):
    return tag_counts(_g(spark, root))


def run_tag_market_cap(spark, root):
    return tag_market_cap(_g(spark, root), read_history(spark, root, "quote"))


def run_supply_consistency_check(spark, root):
    return supply_consistency_check(_g(spark, root))


def run_market_cap_consistency_check(spark, root):
    return market_cap_consistency_check(_g(spark, root), read_history(spark, root, "quote"))


# --------------------------------------------------------------------------------------------
# Reference SQL (DuckDB, over the input tables registered as views under their names)
# --------------------------------------------------------------------------------------------

# One row per (id, load date): newest last_updated (NULL last), then smallest trimmed name.
LOAD_ROWS_SQL = """
SELECT id, ins_date, name, symbol, platform_id FROM (
  SELECT id, ins_date, trim(name) AS name, upper(trim(symbol)) AS symbol, platform_id,
         row_number() OVER (PARTITION BY id, ins_date
                            ORDER BY last_updated DESC NULLS LAST, trim(name) ASC,
                                     upper(trim(symbol)) ASC, platform_id ASC NULLS FIRST) AS rn
  FROM asset_history)
WHERE rn = 1
"""

ASSET_DIMENSION_SCD2_SQL = f"""
WITH f AS (
  SELECT *, CASE WHEN name IS NOT DISTINCT FROM lag(name) OVER w
                  AND symbol IS NOT DISTINCT FROM lag(symbol) OVER w
                  AND platform_id IS NOT DISTINCT FROM lag(platform_id) OVER w
                 THEN 0 ELSE 1 END AS is_new
  FROM ({LOAD_ROWS_SQL}) WINDOW w AS (PARTITION BY id ORDER BY ins_date)),
v AS (SELECT *, CAST(sum(is_new) OVER (PARTITION BY id ORDER BY ins_date
                                       ROWS UNBOUNDED PRECEDING) AS INTEGER) AS version FROM f),
s AS (SELECT id, version, arg_min_null(name, ins_date) AS name, arg_min_null(symbol, ins_date) AS symbol,
             arg_min_null(platform_id, ins_date) AS platform_id, min(ins_date) AS valid_from
      FROM v GROUP BY id, version)
SELECT id, version, name, symbol, platform_id, valid_from,
       lead(valid_from) OVER (PARTITION BY id ORDER BY version) AS valid_to,
       lead(valid_from) OVER (PARTITION BY id ORDER BY version) IS NULL AS is_current
FROM s
"""

ASSET_RENAMES_SQL = f"""
SELECT id, valid_from AS change_date, old_name, name AS new_name, old_symbol, symbol AS new_symbol
FROM (SELECT *, lag(name) OVER w AS old_name, lag(symbol) OVER w AS old_symbol,
             lag(version) OVER w AS pv
      FROM ({ASSET_DIMENSION_SCD2_SQL}) WINDOW w AS (PARTITION BY id ORDER BY version))
WHERE pv IS NOT NULL
  AND NOT (name IS NOT DISTINCT FROM old_name AND symbol IS NOT DISTINCT FROM old_symbol)
"""

ASSET_DIMENSION_UPSERT_SQL = f"""
WITH r AS ({LOAD_ROWS_SQL}),
latest AS (SELECT max(ins_date) AS d FROM asset_history),
prior AS (SELECT id, arg_max_null(name, ins_date) AS name, arg_max_null(symbol, ins_date) AS symbol,
                 arg_max_null(platform_id, ins_date) AS platform_id, min(ins_date) AS first_seen,
                 max(ins_date) AS last_seen
          FROM r WHERE ins_date < (SELECT d FROM latest) GROUP BY id),
cur AS (SELECT * FROM r WHERE ins_date = (SELECT d FROM latest))
SELECT coalesce(p.id, c.id) AS id,
       CASE WHEN c.id IS NOT NULL THEN c.name ELSE p.name END AS name,
       CASE WHEN c.id IS NOT NULL THEN c.symbol ELSE p.symbol END AS symbol,
       CASE WHEN c.id IS NOT NULL THEN c.platform_id ELSE p.platform_id END AS platform_id,
       coalesce(p.first_seen, c.ins_date) AS first_seen,
       coalesce(c.ins_date, p.last_seen) AS last_seen,
       CASE WHEN p.id IS NULL THEN 'insert' WHEN c.id IS NULL THEN 'absent'
            WHEN p.name IS NOT DISTINCT FROM c.name AND p.symbol IS NOT DISTINCT FROM c.symbol
             AND p.platform_id IS NOT DISTINCT FROM c.platform_id THEN 'unchanged'
            ELSE 'update' END AS action
FROM prior p FULL OUTER JOIN cur c ON p.id = c.id
"""

SYMBOL_COLLISIONS_SQL = """
SELECT symbol, count(*) AS n_assets, list_sort(list(id)) AS ids FROM (
  SELECT DISTINCT upper(trim(symbol)) AS symbol, id FROM asset_history
  WHERE ins_date = (SELECT max(ins_date) FROM asset_history))
GROUP BY symbol HAVING count(*) >= 2
"""

PLATFORM_TOKEN_COUNTS_SQL = """
WITH l AS (SELECT * FROM asset_history WHERE ins_date = (SELECT max(ins_date) FROM asset_history)),
h AS (SELECT id, trim(name) AS host_name, cmc_rank AS host_rank FROM (
        SELECT *, row_number() OVER (PARTITION BY id ORDER BY last_updated DESC NULLS LAST,
                                     trim(name), platform_id NULLS FIRST, cmc_rank NULLS FIRST)
                    AS rn FROM l) WHERE rn = 1)
SELECT t.platform_id, t.tokens, h.host_name, h.host_rank
FROM (SELECT platform_id, count(DISTINCT id) AS tokens FROM l
      WHERE platform_id IS NOT NULL GROUP BY platform_id) t
LEFT JOIN h ON h.id = t.platform_id
"""

TAG_COUNTS_SQL = """
SELECT tag, count(*) AS n_assets FROM (
  SELECT DISTINCT id, lower(trim(tag)) AS tag
  FROM (SELECT id, unnest(tags) AS tag FROM asset_history
        WHERE ins_date = (SELECT max(ins_date) FROM asset_history))
  WHERE tag IS NOT NULL AND lower(trim(tag)) <> '')
GROUP BY tag
"""

SUPPLY_CONSISTENCY_CHECK_SQL = """
SELECT DISTINCT id, ins_date, circulating_supply, total_supply, max_value, issue FROM (
  SELECT id, ins_date, circulating_supply, total_supply, max_value,
         CASE WHEN circulating_supply < 0 OR total_supply < 0 OR max_value < 0 THEN 'negative'
              WHEN circulating_supply > total_supply THEN 'above_total'
              WHEN max_value IS NOT NULL AND circulating_supply > max_value THEN 'above_max'
         END AS issue
  FROM (SELECT *, TRY_CAST(max_supply AS DOUBLE) AS max_value FROM asset_history))
WHERE issue IS NOT NULL
"""

TAG_MARKET_CAP_SQL = f"""
WITH t AS (SELECT DISTINCT id, ins_date, lower(trim(tag)) AS tag
           FROM (SELECT id, ins_date, unnest(tags) AS tag FROM asset_history)
           WHERE tag IS NOT NULL AND lower(trim(tag)) <> ''),
l AS ({LOAD_QUOTES_SQL})
SELECT t.ins_date, t.tag, count(*) AS n_assets, coalesce(sum(l.market_cap), 0) AS market_cap
FROM t JOIN l ON l.quote_id = t.id AND l.ins_date = t.ins_date
GROUP BY t.ins_date, t.tag
"""

MARKET_CAP_CONSISTENCY_CHECK_SQL = f"""
WITH s AS (SELECT id, ins_date, circulating_supply FROM (
             SELECT *, row_number() OVER (PARTITION BY id, ins_date
                                          ORDER BY last_updated DESC NULLS LAST,
                                                   circulating_supply DESC NULLS LAST) AS rn
             FROM asset_history) WHERE rn = 1),
j AS (SELECT l.quote_id, l.ins_date, l.price, s.circulating_supply, l.market_cap,
             l.price * s.circulating_supply AS implied
      FROM ({LOAD_QUOTES_SQL}) l JOIN s ON s.id = l.quote_id AND s.ins_date = l.ins_date)
SELECT quote_id, ins_date, price, circulating_supply, market_cap,
       abs(market_cap - implied) / implied AS rel_diff
FROM j
WHERE implied IS NOT NULL AND implied > 0 AND market_cap IS NOT NULL
  AND abs(market_cap - implied) / implied > 0.01
"""
