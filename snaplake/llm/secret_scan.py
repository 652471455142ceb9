"""Secret scanning with a ledger of texts already scanned.

A text is known by the hash of its content. The ledger keeps what each rule version found in each
text, so a text is scanned once however many documents, paths or historical versions hold it, and
again only when the rules change. Findings are joined back to every document with that text.

Everything runs as built-in column functions.
"""

from __future__ import annotations

import hashlib
import uuid
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from snaplake.llm.text_columns import bind
from snaplake.session import checkpoint_dir
from snaplake.sources.files import path_exists
from snaplake.sources.tables import read_table


class Rule(NamedTuple):
    """Matches of ``pattern`` whose ``group`` has ``least`` characters or more are secrets."""

    kind: str
    pattern: str
    group: int = 0
    least: int = 1


# A private key runs from its BEGIN line to its END line. Where the END line is missing, the key takes
# its headers, long runs of base64 with the shorter rest after them, and whole lines of base64, up to
# closing equals signs. Line breaks may be escaped and lines quoted or indented. Repeats are
# possessive, so that Java matches them in a loop and a long key can't exhaust the stack.
KEY_LINE = r"[A-Z ]{0,20}PRIVATE KEY-----"
KEY_GAP = r"""(?:\\+[nrt]|[\s"'>#*|,\\])"""
PRIVATE_KEY = (
    rf"-----BEGIN {KEY_LINE}(?:"
    rf"[^-]*+(?:-(?!----(?:BEGIN|END) )[^-]*+)*+-----END {KEY_LINE}"
    rf"|(?:{KEY_GAP}*+[A-Z][A-Za-z]*+-[A-Za-z-]++:\x20*+[^\s\\\"']++)*+"
    rf"(?:(?<!=)(?:{KEY_GAP}*+[A-Za-z0-9+/=]{{20,}}+"
    rf"|(?<=[A-Za-z0-9+/]{{20}}){KEY_GAP}++[A-Za-z0-9+/=]++"
    r"""|(?:[\x20\t\r]*+\n|(?:\\+r)?+\\+n)[\x20\t"'>#*|]*+[A-Za-z0-9+/=]++(?=[\x20\t"',]*+(?:[\r\n\\]|\z))"""
    r"))*+)")

# The first three are the base rules; the others add well-known key formats.
BASE_KINDS = ("assign", "access", "hex")
RULES = (
    Rule("assign", r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?"""
                   r"""([A-Za-z0-9+/_.=-]+)""", 2, 12),
    Rule("access", r"AKIA[A-Z0-9]{14,}"),
    Rule("hex", r"[0-9a-f]{16,}"),
    Rule("private_key", PRIVATE_KEY),
    Rule("hosting_token", r"gh[pousr]_[A-Za-z0-9]{36,}"),
)


def rule_version(rules: tuple[Rule, ...] = RULES) -> str:
    """Changes whenever a rule does."""
    return hashlib.sha256(repr([tuple(r) for r in rules]).encode()).hexdigest()[:16]


def blob_id(text: Column) -> Column:
    """Content address of a text; a null text counts as an empty one."""
    return F.sha2(F.coalesce(text, F.lit("")).cast("binary"), 256)


def _matches(text: Column, rule: Rule) -> Column:
    """Per match: ``gap``, the text since the match before, ``found`` and ``value``, its group.

    Splitting at the matches gives one gap more than there are matches: the rest of the text, with
    null ``found``.
    """
    return F.arrays_zip(F.split(text, rule.pattern).alias("gap"),
                        F.regexp_extract_all(text, F.lit(rule.pattern), F.lit(0)).alias("found"),
                        F.regexp_extract_all(text, F.lit(rule.pattern), F.lit(rule.group))
                        .alias("value"))


def _lengths(text: Column, number: int, rule: Rule) -> Column:
    """Per match: the rule's number, lengths of gap and match, and whether it counts."""
    found = F.filter(_matches(text, rule), lambda x: x["found"].isNotNull())
    return F.when(text.rlike(rule.pattern), F.transform(found, lambda x: F.struct(
        F.lit(number).alias("kind"), F.char_length(x["gap"]).alias("gap"),
        F.char_length(x["found"]).alias("length"),
        (F.char_length(x["value"]) >= rule.least).alias("counts"))))


def scan(blobs: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """Secrets in distinct texts (blob, text): one row per blob, with blob and spans.

    ``spans`` is an array of (start, kind number, end) in that order, in code points, end
    exclusive; it is empty for a clean text.
    """
    none = F.array().cast("array<struct<kind:int,gap:int,length:int,counts:boolean>>")
    pieces = F.concat(*[F.coalesce(_lengths(F.col("text"), i, r), none)
                        for i, r in enumerate(rules)])
    matches = blobs.select("blob", F.posexplode_outer(pieces).alias("at", "m")).select(
        "blob", "at", "m.*")
    so_far = Window.partitionBy("blob", "kind").orderBy("at").rowsBetween(
        Window.unboundedPreceding, 0)
    end = F.sum(F.col("gap") + F.col("length")).over(so_far)
    span = F.struct((F.col("end") - F.col("length")).alias("start"), "kind", "end")
    return (matches.withColumn("end", end).groupBy("blob")
            .agg(F.sort_array(F.collect_list(F.when(F.col("counts"), span))).alias("spans")))


def update_ledger(docs: DataFrame, ledger: str, text: str = "text",
                  rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """Scan the texts of ``docs`` that the ledger lacks under these rules, and add them.

    ``ledger`` is the folder of a table (version, blob, spans) that grows by one commit per call;
    clean texts are listed too, so they are not scanned again. Returns the findings of this rule
    version: blob and spans, one row per text that holds a secret.
    """
    spark, version = docs.sparkSession, rule_version(rules)
    held = docs.select(blob_id(F.col(text)).alias("blob"),
                       F.coalesce(F.col(text), F.lit("")).alias("text"))
    if path_exists(spark, ledger):
        known = spark.read.parquet(ledger).where(F.col("version") == version)
        held = held.join(known.select("blob"), "blob", "left_anti")
    unseen = held.groupBy("blob").agg(F.first("text").alias("text"))
    (scan(unseen, rules).select(F.lit(version).alias("version"), "blob", "spans")
     .write.mode("append").parquet(ledger))
    # Two writers at once may both add a text.
    return (spark.read.parquet(ledger)
            .where((F.col("version") == version) & (F.size("spans") > 0))
            .groupBy("blob").agg(F.first("spans").alias("spans")))


def new_ledger(spark: SparkSession) -> str:
    """A path for a fresh ledger in the shared checkpoint folder."""
    return f"{checkpoint_dir(spark)}/secret-ledger-{uuid.uuid4().hex}"


def find_secrets(docs: DataFrame, ledger: str, text: str = "text",
                 rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """``docs`` with ``secret_spans``: array of (start, kind number, end), empty if clean.

    A column of that name is replaced. A null text is clean.
    """
    found = update_ledger(docs, ledger, text, rules).select(
        F.col("blob").alias("__blob"), F.col("spans").alias("__spans"))
    columns = [F.col(f"`{c}`") for c in docs.columns if c != "secret_spans"]
    none = F.array().cast("array<struct<start:bigint,kind:int,end:bigint>>")
    return (docs.select(*columns, blob_id(F.col(text)).alias("__key"))
            .join(found, F.col("__key") == F.col("__blob"), "left")
            .select(*columns, F.coalesce("__spans", none).alias("secret_spans")))


def _mask_rule(text: Column, rule: Rule, mask: str) -> Column:
    def masked(x: Column) -> Column:
        secret = F.char_length(x["value"]) >= rule.least
        return F.concat(x["gap"], F.when(secret, F.lit(mask))
                        .otherwise(F.coalesce(x["found"], F.lit(""))))

    return bind(text, lambda t: F.when(
        t.rlike(rule.pattern), F.array_join(F.transform(_matches(t, rule), masked), ""))
        .otherwise(t))


def redact(found: DataFrame, text: str = "text", mask: str = "[secret]",
           rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """``found``, as from ``find_secrets``, with every secret in its texts replaced by ``mask``.

    Clean texts stay as they are, nulls included.
    """
    masked = F.col(text)
    # Private keys go first: other rules may match inside one and would break it up.
    for rule in sorted(rules, key=lambda r: r.kind != "private_key"):
        masked = _mask_rule(masked, rule, mask)
    return found.withColumn(text, F.when(F.size("secret_spans") > 0, masked)
                            .otherwise(F.col(text)))


def span_list(spans: Column, rules: tuple[Rule, ...] = RULES) -> Column:
    """Spans as text: ``kind:start:end``, joined by commas."""
    kinds = F.array(*[F.lit(r.kind) for r in rules])
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(
        ":", F.get(kinds, s["kind"]), s["start"], s["end"])), ",")


def span_count(spans: Column, kind: str, rules: tuple[Rule, ...] = RULES) -> Column:
    """Number of spans of one kind."""
    number = [r.kind for r in rules].index(kind)
    return F.size(F.filter(spans, lambda s: s["kind"] == number)).cast("long")


def run_secret_scan(spark: SparkSession, root: str) -> DataFrame:
    """Secrets of every document: doc_id, counts and digest of the base kinds, all spans."""
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    found = find_secrets(docs, new_ledger(spark))
    count = [span_count(F.col("secret_spans"), kind).alias(f"n_{kind}") for kind in BASE_KINDS]
    base = F.filter("secret_spans", lambda s: s["kind"] < len(BASE_KINDS))
    return found.select("doc_id", *count, F.sha2(span_list(base).cast("binary"), 256)
                        .alias("base_sha256"), span_list(F.col("secret_spans")).alias("spans"))
