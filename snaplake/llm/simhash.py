"""Near-duplicate documents by SimHash.

A document's fingerprint has 64 bits, each the majority of that bit over the hashes of its
shingles. Documents are linked if few bits differ. To find such pairs among all fingerprints, cut
them into so few segments that one of them differs by one bit at most. Each segment is indexed as
it is and once per bit with that bit left out; equal entries are candidates, whose whole distance
is then checked. Segments stay long, so few strangers meet.

Documents with equal fingerprints count as one while links are searched, so large groups of exact
copies cost nothing more.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import LongType, StructField, StructType

from snaplake.llm.components import connected_components
from snaplake.sources.files import cut_lineage
from snaplake.sources.tables import read_table

SHINGLE_WORDS = 4
MAX_DISTANCE = 4
HASH_SEED = 42
BITS = 64
# Shingles hashed at a time, which bounds memory for very long texts.
CHUNK = 100_000


def fingerprint(text: str | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """SimHash of a text as a signed 64-bit number.

    A-Z are lower-cased; words end at ASCII blanks. A text shorter than a shingle is one itself; one
    without words, or a null, has the fingerprint 0.
    """
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    total = max(1, len(words) - shingle_words + 1)
    ones = np.zeros(BITS, dtype=np.int64)
    for start in range(0, total, CHUNK):
        shingles = [b" ".join(words[i:i + shingle_words])
                    for i in range(start, min(start + CHUNK, total))]
        hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(HASH_SEED)),
                             dtype="<u8", count=len(shingles))
        bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        ones += bits.sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > total, bitorder="little").view("<i8")[0])


def with_fingerprints(docs: DataFrame, text: str = "text",
                      shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """``docs`` with the text replaced by its ``simhash``; other columns are carried along."""
    carried = [c for c in docs.columns if c not in (text, "simhash")]
    out = StructType([*[docs.schema[c] for c in carried], StructField("simhash", LongType())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = to_arrow_schema(out)
        for batch in batches:
            made = pa.array([fingerprint(t.as_py(), shingle_words) for t in batch.column(0)],
                            pa.int64())
            yield pa.RecordBatch.from_arrays([*batch.columns[1:], made], schema=schema)

    return docs.select(F.col(f"`{text}`"), *[F.col(f"`{c}`") for c in carried]).mapInArrow(run, out)


def segments(max_distance: int = MAX_DISTANCE) -> list[tuple[int, int]]:
    """First bit and end of the segments; one of them has one differing bit at most."""
    n = max_distance // 2 + 1
    return [(BITS * i // n, BITS * (i + 1) // n) for i in range(n)]


def _signed(mask: int) -> int:
    return mask - (1 << BITS) if mask >> (BITS - 1) else mask


def similar_fingerprints(prints: DataFrame, max_distance: int = MAX_DISTANCE) -> DataFrame:
    """Pairs (a, b) of different values of ``simhash`` that differ in ``max_distance`` bits or fewer.

    ``prints`` holds each value once. A pair can come out once per segment.
    """
    whole = [((1 << end) - (1 << start), 0) for start, end in segments(max_distance)]
    without = [(mask & ~(1 << bit), 1 << bit) for (mask, _), (start, end) in
               zip(whole, segments(max_distance), strict=True) for bit in range(start, end)]

    def index(masks: list[tuple[int, int]]) -> DataFrame:
        variants = F.array(*[F.struct(
            F.lit(i).alias("variant"),
            F.col("simhash").bitwiseAND(F.lit(_signed(mask))).alias("key"),
            (F.col("simhash").bitwiseAND(F.lit(_signed(bit))) != 0).alias("set"))
            for i, (mask, bit) in enumerate(masks)])
        return prints.select("simhash", F.explode(variants).alias("v")).select("simhash", "v.*")

    def verified(left: DataFrame, right: DataFrame, more: str = "true") -> DataFrame:
        return left.alias("l").join(right.alias("r"), F.expr(
            "l.variant = r.variant AND l.key = r.key"
            f" AND bit_count(l.simhash ^ r.simhash) <= {max_distance} AND {more}")).select(
            F.col("l.simhash").alias("a"), F.col("r.simhash").alias("b"))

    # Segments that agree meet as they are; those that differ in one bit meet where it is left out,
    # one from either side.
    same, off = index(whole), index(without)
    return verified(same, same, "l.simhash < r.simhash").union(
        verified(off.where("NOT set"), off.where("set")))


def near_duplicates(docs: DataFrame, doc_id: str = "doc_id", text: str = "text",
                    shingle_words: int = SHINGLE_WORDS,
                    max_distance: int = MAX_DISTANCE) -> DataFrame:
    """One row per row of ``docs``: doc_id, simhash, component_id.

    ``component_id`` is the smallest doc_id that links lead to, its own included.
    """
    ids = docs.select(F.col(f"`{doc_id}`").alias("doc_id"), F.col(f"`{text}`").alias("text"))
    marked = cut_lineage(with_fingerprints(ids, "text", shingle_words))
    prints = cut_lineage(marked.groupBy("simhash").agg(F.min("doc_id").alias("first")))
    groups = connected_components(similar_fingerprints(prints.select("simhash"), max_distance))
    # A fingerprint's group, and the smallest document of that group.
    grouped = prints.join(groups, F.col("simhash") == F.col("node"), "left").select(
        "simhash", "first", F.coalesce("component", "simhash").alias("group"))
    smallest = grouped.groupBy("group").agg(F.min("first").alias("component_id"))
    found = grouped.join(smallest, "group").select(F.col("simhash").alias("__print"), "component_id")
    return marked.join(found, F.col("simhash") == F.col("__print")).select(
        "doc_id", "simhash", "component_id")


def drop_near_duplicates(docs: DataFrame, doc_id: str = "doc_id", text: str = "text",
                         shingle_words: int = SHINGLE_WORDS,
                         max_distance: int = MAX_DISTANCE) -> DataFrame:
    """``docs`` with one row of each group of near duplicates: the one with the smallest doc_id.

    Rows without a doc_id come last. Of rows that share doc_id and text, one stays.
    """
    row = F.struct(F.col(f"`{doc_id}`").isNull().alias("none"), F.col(f"`{doc_id}`").alias("id"),
                   F.xxhash64(f"`{text}`").alias("tag"))
    rows = docs.withColumn("__row", row)
    groups = near_duplicates(rows, "__row", text, shingle_words, max_distance)
    first = groups.where("doc_id <=> component_id").select(F.col("doc_id").alias("__row"))
    return rows.join(first, "__row", "left_semi").dropDuplicates(["__row"]).drop("__row")


def run_near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Near-duplicate group of every document: doc_id, fingerprint (hexadecimal), component_id."""
    found = near_duplicates(read_table(spark, root, "documents"))
    return found.select("doc_id", F.lpad(F.lower(F.hex("simhash")), 16, "0").alias("fingerprint"),
                        "component_id")
