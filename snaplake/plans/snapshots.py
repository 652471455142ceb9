"""Landed listing responses -> accepted documents -> the four typed base tables.

A landed response is *counted* if it is the newest landing of its ``source_file`` (latest
``landed_at``, then larger ``response_id``), and *accepted* if its body also parses as one complete
JSON object under the explicit envelope schema. Records of accepted documents with id, name, symbol
and slug all present feed ``general``, ``platform`` and ``quote``; the rest are quarantined. A
document's status feeds ``statuslog`` only if its credit and total counts and its time are valid.

Parsing happens once per document with ``from_json``; the array of records is exploded with its
position so quarantine rows can name the record. Everything stays in the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from snaplake.functions.timestamps import is_unparseable_instant, parse_instant
from snaplake.operators.nested import explode_records
from snaplake.schemas import ENVELOPE_SCHEMA, QUOTE_MEASURES, with_text_values
from snaplake.sources.tables import read_responses

REQUIRED_FIELDS = ["id", "name", "slug", "symbol"]  # alphabetical, the order they are reported in
DEFAULT_CURRENCY = "USD"


# --------------------------------------------------------------------------------------------
# Landings and documents
# --------------------------------------------------------------------------------------------

def mark_superseded(responses: DataFrame) -> DataFrame:
    """Add ``superseded``: true when the same source_file landed again later.

    The newest landing of each file is a partially aggregated ``max`` (so a file landed a great
    many times collapses inside each task), and it is joined back on ``response_id``, which is
    unique, so no file's copies gather in one task.
    """
    newest = (responses.groupBy("source_file")
              .agg(F.max(F.struct("landed_at", "response_id")).alias("__n"))
              .select(F.col("__n.response_id").alias("response_id"),
                      F.lit(False).alias("superseded")))
    return (responses.join(newest, "response_id", "left")
            .withColumn("superseded", F.coalesce(F.col("superseded"), F.lit(True))))


def parse_envelope(body: Column) -> Column:
    """The document of a body, by the explicit envelope schema.

    Values are read as text and then converted one by one, so a value of the wrong type is null
    and costs neither its record nor its page.
    """
    text = F.from_json(body, with_text_values(ENVELOPE_SCHEMA))
    return text.try_cast(ENVELOPE_SCHEMA)


def is_complete_object(body: Column) -> Column:
    """Whether a body is one complete JSON object, whatever its fields hold.

    The body is read as a value inside another object. What follows it is only found if the body
    ends where its own object does.
    """
    whole = F.from_json(F.concat(F.lit('{"doc":'), body, F.lit(',"sentinel":1}')),
                        "doc string, sentinel int, _corrupt_record string",
                        {"allowSingleQuotes": "false"})
    return F.coalesce((whole["sentinel"] == 1) & whole["_corrupt_record"].isNull()
                      & whole["doc"].startswith("{"), F.lit(False))


def parse_responses(marked: DataFrame) -> DataFrame:
    """Responses with ``parsed`` (whether the body is one complete object) and its document ``env``."""
    return (marked.withColumn("env", parse_envelope(F.col("body")))
            .withColumn("parsed", is_complete_object(F.col("body"))))


def classify_responses(responses: DataFrame) -> DataFrame:
    """Every landed response with ``superseded``, ``parsed`` (complete object) and ``env``."""
    return parse_responses(mark_superseded(responses))


def accepted_bodies(responses: DataFrame) -> DataFrame:
    """The responses whose documents are accepted, with their bodies as landed."""
    return mark_superseded(responses).where(~F.col("superseded")).where(is_complete_object(F.col("body")))


def accepted_documents(responses: DataFrame) -> DataFrame:
    """Counted, parseable documents: response_id, source_file, ins_date, status, data."""
    return (accepted_bodies(responses)
            .select("response_id", "source_file", "ins_date",
                    parse_envelope(F.col("body")).alias("env"))
            .select("response_id", "source_file", "ins_date",
                    F.col("env.status").alias("status"), F.col("env.data").alias("data")))


def accepted_from_classified(classified: DataFrame) -> DataFrame:
    """``accepted_documents`` taken from already classified responses (no second parse)."""
    return (classified.where(~F.col("superseded") & F.col("parsed"))
            .select("response_id", "source_file", "ins_date",
                    F.col("env.status").alias("status"), F.col("env.data").alias("data")))


def status_is_valid(status: Column) -> Column:
    """A status loads when its counts are present and its time parses."""
    return (status.isNotNull() & status["credit_count"].isNotNull()
            & status["total_count"].isNotNull() & parse_instant(status["timestamp"]).isNotNull())


def read_snapshots(docs: DataFrame) -> DataFrame:
    """One typed row per accepted document, with its status fields and record count."""
    s = F.col("status")
    return docs.select(
        "response_id", "source_file", "ins_date",
        parse_instant(s["timestamp"]).alias("status_timestamp"),
        s["error_message"].alias("error_message"),
        s["elapsed"].alias("elapsed"),
        s["credit_count"].alias("credit_count"),
        s["notice"].alias("notice"),
        s["total_count"].alias("total_count"),
        F.coalesce(F.size(F.col("data")), F.lit(0)).cast("int").alias("n_records"),
    ).withColumn("n_records", F.greatest(F.col("n_records"), F.lit(0)))


# --------------------------------------------------------------------------------------------
# Records
# --------------------------------------------------------------------------------------------

def all_records(docs: DataFrame) -> DataFrame:
    """One row per element of ``data``: response_id, ins_date, record_index, rec.

    An empty or missing ``data`` yields no rows (``posexplode``, not the outer form).
    """
    return explode_records(docs, "data", ["response_id", "ins_date"], position="record_index")


def has_required_fields(rec: Column) -> Column:
    cond = F.lit(True)
    for field in REQUIRED_FIELDS:
        cond = cond & rec[field].isNotNull()
    return cond


def accepted_records(docs: DataFrame) -> DataFrame:
    """Records with id, name, symbol and slug present."""
    return all_records(docs).where(has_required_fields(F.col("rec")))


def general_columns(rec: Column, ins_date: Column) -> list[Column]:
    """The ``general`` table's columns from one record, bound by name."""
    return [
        rec["id"].alias("id"), rec["name"].alias("name"), rec["symbol"].alias("symbol"),
        rec["slug"].alias("slug"), rec["num_market_pairs"].alias("num_market_pairs"),
        parse_instant(rec["date_added"]).alias("date_added"), rec["tags"].alias("tags"),
        rec["max_supply"].alias("max_supply"),
        rec["circulating_supply"].alias("circulating_supply"),
        rec["total_supply"].alias("total_supply"),
        rec["infinite_supply"].alias("infinite_supply"), rec["cmc_rank"].alias("cmc_rank"),
        rec["self_reported_circulating_supply"].alias("self_reported_circulating_supply"),
        rec["self_reported_market_cap"].alias("self_reported_market_cap"),
        rec["tvl_ratio"].alias("tvl_ratio"),
        parse_instant(rec["last_updated"]).alias("last_updated"),
        rec["platform"]["id"].alias("platform_id"),
        ins_date.alias("ins_date"),
    ]


def platform_columns(rec: Column, ins_date: Column) -> list[Column]:
    """The ``platform`` table's columns from one record; a NULL platform gives five NULLs."""
    p = rec["platform"]
    return [p["id"].alias("platform_id"), p["name"].alias("name"), p["symbol"].alias("symbol"),
            p["slug"].alias("slug"), p["token_address"].alias("token_address"),
            ins_date.alias("ins_date")]


def select_currency(rec: Column, currency: str = DEFAULT_CURRENCY) -> Column:
    """The quote entry for ``currency`` (exact, case-sensitive key); NULL when absent."""
    return F.try_element_at(rec["quote"], F.lit(currency))



def quote_columns(rec: Column, ins_date: Column, currency: str = DEFAULT_CURRENCY) -> list[Column]:
    """The ``quote`` table's columns: the currency's measures, its tvl text and its own time."""
    q = select_currency(rec, currency)
    return ([rec["id"].alias("quote_id")]
            + [q[m].alias(m) for m in QUOTE_MEASURES]
            + [q["tvl"].alias("tvl"), parse_instant(q["last_updated"]).alias("last_updated"),
               ins_date.alias("ins_date")])


def normalize_general(docs: DataFrame) -> DataFrame:
    """The ``general`` table: one typed row of asset attributes per accepted record."""
    recs = accepted_records(docs)
    return recs.select(*general_columns(F.col("rec"), F.col("ins_date")))


def normalize_platform(docs: DataFrame) -> DataFrame:
    """The ``platform`` table: the host chain and token address of every accepted record."""
    recs = accepted_records(docs)
    return recs.select(*platform_columns(F.col("rec"), F.col("ins_date")))


def normalize_quote(docs: DataFrame, currency: str = DEFAULT_CURRENCY) -> DataFrame:
    """The ``quote`` table: one row per accepted record with the currency's measures (NULL when
    the record has no entry for it)."""
    recs = accepted_records(docs)
    return recs.select(*quote_columns(F.col("rec"), F.col("ins_date"), currency))


def normalize_status(docs: DataFrame) -> DataFrame:
    """One statuslog row per accepted document with a valid status."""
    s = F.col("status")
    return docs.where(status_is_valid(s)).select(
        s["credit_count"].alias("credit_count"), s["elapsed"].alias("elapsed"),
        s["error_message"].alias("error_message"), s["notice"].alias("notice"),
        parse_instant(s["timestamp"]).alias("timestamp"), s["total_count"].alias("total_count"),
        F.col("ins_date"))


# --------------------------------------------------------------------------------------------
# Quarantine and diagnostics
# --------------------------------------------------------------------------------------------

def validate_required_fields(docs: DataFrame) -> DataFrame:
    """Records lacking id, name, slug or symbol, with the missing names in alphabetical order."""
    rec = F.col("rec")
    missing = F.concat_ws(",", *[F.when(rec[f].isNull(), F.lit(f)) for f in REQUIRED_FIELDS])
    return (all_records(docs).where(~has_required_fields(rec))
            .select("response_id", "ins_date", F.col("record_index").cast("int"),
                    rec["id"].alias("id"), missing.alias("missing_fields")))


def quarantine_bad_responses(responses: DataFrame, keep_body: bool = False) -> DataFrame:
    """Every landed response not loaded in full, with the first issue that applies:
    ``duplicate`` (superseded landing), ``unparseable`` or ``bad_status``."""
    return quarantine_from_classified(classify_responses(responses), keep_body)


def quarantine_from_classified(classified: DataFrame, keep_body: bool = False) -> DataFrame:
    """``quarantine_bad_responses`` over responses already classified (no second parse)."""
    issue = (F.when(F.col("superseded"), F.lit("duplicate"))
             .when(~F.col("parsed"), F.lit("unparseable"))
             .when(~status_is_valid(F.col("env.status")), F.lit("bad_status")))
    cols = ["response_id", "source_file", "ins_date", "issue"] + (["body"] if keep_body else [])
    return classified.withColumn("issue", issue).where(F.col("issue").isNotNull()).select(*cols)


def timestamp_parse_failures(docs: DataFrame) -> DataFrame:
    """Non-null time texts that do not parse, with the response, record and field they sit in."""
    status_failures = docs.select(
        "response_id", F.lit(None).cast("int").alias("record_index"),
        F.lit("status.timestamp").alias("field"),
        F.col("status.timestamp").alias("raw_text"))
    rec = F.col("rec")
    fields = F.array(
        F.struct(F.lit("date_added").alias("field"), rec["date_added"].alias("raw_text")),
        F.struct(F.lit("last_updated").alias("field"), rec["last_updated"].alias("raw_text")),
        F.struct(F.lit("quote.USD.last_updated").alias("field"),
                 select_currency(rec, "USD")["last_updated"].alias("raw_text")))
    record_failures = (all_records(docs)
                       .select("response_id", F.col("record_index").cast("int"),
                               F.inline(fields)))
    return (status_failures.unionByName(record_failures)
            .where(is_unparseable_instant(F.col("raw_text"))))


def currency_coverage(docs: DataFrame, currency: str = DEFAULT_CURRENCY) -> DataFrame:
    """Per listing day: accepted records with the currency, with only others, or with none."""
    quote = F.col("rec.quote")
    n_keys = F.coalesce(F.size(F.map_keys(quote)), F.lit(0))
    has_cur = F.coalesce(F.array_contains(F.map_keys(quote), F.lit(currency)), F.lit(False))
    return (accepted_records(docs).groupBy("ins_date").agg(
        F.count(F.lit(1)).alias("records"),
        F.count_if(has_cur).alias("with_usd"),
        F.count_if(~has_cur & (n_keys > 0)).alias("other_only"),
        F.count_if(n_keys <= 0).alias("no_quote")))


def snapshot_head(docs: DataFrame) -> DataFrame:
    """The first record of every accepted document, USD quote unwrapped, times as raw text."""
    head = F.get(F.col("data"), 0)
    usd = select_currency(head, "USD")
    return docs.select(
        "response_id", "ins_date",
        head["id"].alias("id"), head["name"].alias("name"), head["symbol"].alias("symbol"),
        head["slug"].alias("slug"), head["num_market_pairs"].alias("num_market_pairs"),
        head["date_added"].alias("date_added"), head["tags"].alias("tags"),
        head["max_supply"].alias("max_supply"),
        head["circulating_supply"].alias("circulating_supply"),
        head["total_supply"].alias("total_supply"),
        head["infinite_supply"].alias("infinite_supply"),
        head["platform"]["id"].alias("platform_id"), head["cmc_rank"].alias("cmc_rank"),
        head["self_reported_circulating_supply"].alias("self_reported_circulating_supply"),
        head["self_reported_market_cap"].alias("self_reported_market_cap"),
        head["tvl_ratio"].alias("tvl_ratio"), head["last_updated"].alias("last_updated"),
        usd["price"].alias("usd_price"), usd["volume_24h"].alias("usd_volume_24h"),
        usd["market_cap"].alias("usd_market_cap"),
        usd["last_updated"].alias("usd_last_updated"))


# The last date in a file's path: that of its name, else of its folder.
FILE_DATE_PATTERN = r".*(\d{4}-\d{2}-\d{2})"


def read_snapshot_files(spark: SparkSession, path: str, multiline: bool = True) -> DataFrame:
    """JSON documents in files, as landed responses that are parsed and sorted out like any others.

    ``multiline`` takes each file as one (possibly pretty-printed) document; without it every line is a
    document (JSON Lines). Each counts, also if another is the same. The result has the columns of
    ``classify_responses``: ``accepted_from_classified`` gives the documents to load, and
    ``quarantine_from_classified`` those that don't parse. A path without files gives no rows.
    """
    text = spark.read.schema("value string").text(
        path, wholetext=multiline, lineSep=None if multiline else "\n", recursiveFileLookup=True)
    file, day = F.col("_metadata.file_path"), F.regexp_extract("_metadata.file_path", FILE_DATE_PATTERN, 1)
    return parse_responses(text.select(
        F.xxhash64(file, "value").alias("response_id"), F.col("_metadata.file_name").alias("source_file"),
        F.try_to_date(day).alias("ins_date"),
        F.col("_metadata.file_modification_time").alias("landed_at"), F.col("value").alias("body"),
        F.lit(False).alias("superseded")))


# --------------------------------------------------------------------------------------------
# Jobs over a table folder
# --------------------------------------------------------------------------------------------

def _docs(spark: SparkSession, root: str) -> DataFrame:
    return accepted_documents(read_responses(spark, root))


def run_read_snapshots(spark: SparkSession, root: str) -> DataFrame:
    return read_snapshots(_docs(spark, root))


def run_normalize_general(spark: SparkSession, root: str) -> DataFrame:
    return normalize_general(_docs(spark, root))


def run_normalize_platform(spark: SparkSession, root: str) -> DataFrame:
    return normalize_platform(_docs(spark, root))


def run_normalize_quote(spark: SparkSession, root: str,
                        currency: str = DEFAULT_CURRENCY) -> DataFrame:
    return normalize_quote(_docs(spark, root), currency)


def run_normalize_status(spark: SparkSession, root: str) -> DataFrame:
    return normalize_status(_docs(spark, root))


def run_timestamp_parse_failures(spark: SparkSession, root: str) -> DataFrame:
    return timestamp_parse_failures(_docs(spark, root))


def run_currency_coverage(spark: SparkSession, root: str) -> DataFrame:
    return currency_coverage(_docs(spark, root))


def run_snapshot_head(spark: SparkSession, root: str) -> DataFrame:
    return snapshot_head(_docs(spark, root))
