"""From raw documents to token ids: filter, deduplicate, redact, mix and tokenize a corpus.

``STAGES`` lists the steps in order. Each takes ``(spark, docs, sf_dir)``, with the documents that the
step before kept, and returns the next ones; ``run`` writes every result as Parquet and reads it
again, so a lost executor costs at most one step. All steps but the last return the columns they were
given.
"""

from __future__ import annotations

import sys
import uuid

from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from snaplake.llm import bpe, mixing, quality_rules, secret_scan, simhash
from snaplake.llm.shared_tables import settle
from snaplake.session import checkpoint_dir
from snaplake.sources.tables import read_table

cloudpickle.register_pickle_by_value(sys.modules[__name__])


def set_aside(docs: DataFrame, *used: str) -> DataFrame:
    """The columns a stage works on; all others stand in a struct, where it can't overwrite them."""
    others = [F.col(f"`{c}`") for c in docs.columns if c not in used]
    return docs.select(*used, F.struct(F.lit(0).alias("__none"), *others).alias("__others"))


def restore(docs: DataFrame, columns: list[str]) -> DataFrame:
    """Undo ``set_aside``: the given columns, those that the stage worked on as it left them."""
    others = docs.schema["__others"].dataType.names
    return docs.select(*[F.col("__others")[c].alias(c) if c in others else F.col(f"`{c}`")
                         for c in columns])


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that pass the quality rules, on hosts that do."""
    # Written once, so that texts aren't measured for the hosts and then again for the verdict.
    measured = settle(quality_rules.with_measures(set_aside(docs, "source", "text")), "measured")
    verdicts = quality_rules.host_verdicts(measured)
    return restore(quality_rules.judge(measured, verdicts).where("kept"), docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return simhash.drop_near_duplicates(docs)


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with secrets masked in their texts and n_chars brought in line."""
    found = secret_scan.find_secrets(set_aside(docs, "text", "n_chars"), secret_scan.new_ledger(spark))
    changed = F.size("secret_spans") > 0
    return restore(secret_scan.redact(found).withColumn("n_chars", F.when(
        changed, F.char_length("text").cast("long")).otherwise(F.col("n_chars"))), docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents as often as the mix takes them, in shards that each hold a fair sample."""
    return restore(mixing.mix(set_aside(docs, "doc_id", "source", "text")), docs.columns)


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids in place of the texts."""
    return bpe.encode_texts(docs, bpe.share_tokenizer(spark))


STAGES = [
    ("quality_rules", keep_good_documents),
    ("near_duplicates", drop_near_duplicates),
    ("secrets", redact_secrets),
    ("source_mix", mix_sources),
    ("tokens", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Take the documents in ``sf_dir`` through all stages; returns the tokenized corpus."""
    folder = f"{checkpoint_dir(spark)}/corpus-{uuid.uuid4().hex}"
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
