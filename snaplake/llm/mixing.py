"""Mixing sources of documents to target weights.

Every source is read in a random but repeatable order and cut into blocks of equally many words. A
source's target says how many of its blocks the mix takes; reading past the end starts the source
again, so documents repeat evenly. A splitting tree deals the blocks to output shards: each node
draws from a multivariate hypergeometric distribution how many blocks of each source go left, and
hands the rest right. Every shard is then a fair sample of the whole mix, no block is dealt twice,
and documents only need shuffling inside their shard.

The driver gathers one row per source and splits the top of the tree; tasks split the rest. Documents
stay in Spark, and one source may hold most of them: its blocks are numbered by ranges of the random
order, not in one task.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from snaplake.llm.text_columns import word_count
from snaplake.sources.files import cut_lineage
from snaplake.sources.tables import read_table

MAX_REPEATS = 3
WEIGHTS = (5.0, 2.0, 1.0)
BLOCK_WORDS = 50_000
SHARD_BLOCKS = 200
SEED = 7
# Numbers that the driver works out at most for the top of the splitting tree, and subtrees below it.
TOP_NUMBERS = 1_000_000
SUBTREES = 1024
# Ranges of a source's random order that are added up together.
BAND = 4096


def fill_targets(sizes: Sequence[int], weights: Sequence[float],
                 max_repeats: int = MAX_REPEATS) -> list[float]:
    """Share the sum of ``sizes`` by weight, none above ``max_repeats`` times its own size.

    What a full source can't take is shared among the others by their weights, again and again
    until none is above its limit.
    """
    targets, left = [0.0] * len(sizes), float(sum(sizes))
    open_ = [i for i, w in enumerate(weights) if w > 0]
    while open_:
        level = left / sum(weights[i] for i in open_)
        full = [i for i in open_ if level * weights[i] > max_repeats * sizes[i]]
        for i in full or open_:
            targets[i] = float(max_repeats * sizes[i]) if full else level * weights[i]
        if not full:
            break
        left -= sum(targets[i] for i in full)
        open_ = [i for i in open_ if i not in set(full)]
    return targets


def split_blocks(blocks: Sequence[int], shards: int, seed: int | Sequence[int] = SEED,
                 edges: Sequence[int] | None = None) -> np.ndarray:
    """Blocks of each source per shard, an array of shape (shards, sources).

    Columns sum to ``blocks``. Shard i gets ``edges[i + 1] - edges[i]`` blocks; by default the shards'
    totals differ by one at most.
    """
    rng = np.random.default_rng(seed)
    dealt = np.zeros((shards, len(blocks)), dtype=np.int64)
    if edges is None:
        edges = [int(sum(blocks)) * i // shards for i in range(shards + 1)]
    nodes = [(0, shards, np.asarray(blocks, dtype=np.int64))]
    while nodes:
        low, high, quota = nodes.pop()
        if high - low == 1:
            dealt[low] = quota
            continue
        middle = (low + high) // 2
        left = rng.multivariate_hypergeometric(quota, edges[middle] - edges[low],
                                               method="marginals")
        nodes += [(low, middle, left), (middle, high, quota - left)]
    return dealt


def deal_shards(spark: SparkSession, blocks: Sequence[int], shards: int, seed: int = SEED) -> DataFrame:
    """The splitting tree over all shards: source_no, shard, first and n.

    A shard gets the ``n`` blocks of a source from number ``first`` on. Sources that give it none have no
    row.
    """
    total, subtrees = int(sum(blocks)), max(1, min(shards, SUBTREES, TOP_NUMBERS // max(1, len(blocks))))
    lows = [shards * i // subtrees for i in range(subtrees + 1)]
    top = split_blocks(blocks, subtrees, seed, [total * low // shards for low in lows])
    firsts = np.cumsum(top, axis=0) - top
    nodes = spark.createDataFrame(
        [(low, high, q.tolist(), f.tolist()) for low, high, q, f in zip(lows, lows[1:], top, firsts, strict=False)],
        "low long, high long, quota array<long>, firsts array<long>").repartition(min(subtrees, 64))

    def run(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for part in parts:
            for low, high, quota, first in part.itertuples(index=False):
                edges = [total * i // shards - total * low // shards for i in range(low, high + 1)]
                dealt = split_blocks(quota, high - low, [seed, low], edges)
                starts = np.cumsum(dealt, axis=0) - dealt + first
                shard, source = np.nonzero(dealt)
                yield pd.DataFrame({"source_no": source, "shard": shard + low, "first": starts[shard, source],
                                    "n": dealt[shard, source]})

    return nodes.mapInPandas(run, "source_no int, shard int, first long, n long")


def source_plan(sized: DataFrame, weights: Sequence[float] = WEIGHTS,
                max_repeats: int = MAX_REPEATS) -> list[dict]:
    """One entry per source: source, total words, target words.

    ``weights`` are dealt in turn to the sources in code point order, null last.
    """
    rows = sized.groupBy("source").agg(F.sum("size").alias("total")).collect()
    rows = sorted(rows, key=lambda r: (r.source is None, r.source or ""))
    given = [weights[i % len(weights)] for i in range(len(rows))]
    targets = fill_targets([r.total for r in rows], given, max_repeats)
    return [{"source": r.source, "total": r.total, "target": t}
            for r, t in zip(rows, targets, strict=True)]


def sized_documents(docs: DataFrame, doc_id: str = "doc_id", text: str = "text",
                    source: str = "source") -> DataFrame:
    """What mixing needs of each row: doc_id, source, size (words), kept as a small table."""
    return cut_lineage(docs.select(F.col(doc_id).alias("doc_id"), F.col(source).alias("source"),
                                   word_count(F.col(text)).alias("size")))


def _read_range(units: pd.DataFrame) -> pd.DataFrame:
    """Place the documents of one range, and add a copy of those that the last reading takes.

    The range where that reading ends takes documents in order as long as they fit, then one more
    if that comes nearer to the target.
    """
    units = units.sort_values(["order", "size"], ignore_index=True)
    words = (units["size"] * units["rows"]).to_numpy()
    left = units["rest"].iloc[0] - units["at"].iloc[0]
    units["at"] += words.cumsum() - words
    if left >= words.sum():
        extra = np.ones(len(units), dtype=bool)
    else:
        extra = np.zeros(len(units), dtype=bool)
        for i, n in enumerate(words):
            if n <= left:
                extra[i], left = True, left - n
        miss = np.where(extra, np.inf, np.abs(left - words))
        if miss.min() < left:
            extra[miss.argmin()] = True
    units["copies"] = np.where(words > 0, units["copies"] + extra, 0)
    return units


def _range_starts(sizes: DataFrame) -> DataFrame:
    """Words of a source before each range: source_no, range, at. Added up by bands of ranges, then within."""
    def before(*groups: str, order: str) -> Window:
        return Window.partitionBy(*groups).orderBy(order).rowsBetween(Window.unboundedPreceding, -1)

    sizes = sizes.withColumn("band", F.floor(F.col("range") / BAND))
    bands = sizes.groupBy("source_no", "band").agg(F.sum("n").alias("n")).select(
        "source_no", "band", F.coalesce(F.sum("n").over(before("source_no", order="band")), F.lit(0)).alias("start"))
    within = F.coalesce(F.sum("n").over(before("source_no", "band", order="range")), F.lit(0))
    return sizes.withColumn("within", within).join(bands, ["source_no", "band"]).select(
        "source_no", "range", (F.col("start") + F.col("within")).alias("at"))


def draw(sized: DataFrame, plan: list[dict], seed: int = SEED, block_words: int = BLOCK_WORDS,
         shard_blocks: int = SHARD_BLOCKS) -> DataFrame:
    """How often each document is taken and where its copies go.

    Returns doc_id, source, size, rows, source_size, target, copies, shards. Rows that agree in
    doc_id, source and size are drawn together; ``rows`` counts them. ``shards`` has an entry for
    each copy. Documents without words add nothing to a mix: they get no copies.
    """
    spark = sized.sparkSession
    blocks = [int(-(-p["target"] // block_words)) for p in plan]
    shards = max(1, -(-sum(blocks) // shard_blocks))
    sources = spark.createDataFrame(
        [(i, p["source"], int(p["total"]), float(p["target"]), b,
          max(1, p["total"] // block_words))
         for i, (p, b) in enumerate(zip(plan, blocks, strict=True))],
        "source_no int, name string, source_size long, target double, blocks long, ranges long")
    owners = deal_shards(spark, blocks, shards, seed).select(
        "source_no", "shard", F.explode(F.expr("sequence(first, first + n - 1)")).alias("block"))

    units = (sized.groupBy("doc_id", "source", "size").agg(F.count(F.lit(1)).alias("rows"))
             .join(sources, F.col("source").eqNullSafe(F.col("name"))).drop("name")
             .withColumn("order", F.xxhash64("doc_id", F.lit(seed))))
    # Ranges of the random order hold about a block of words each: small enough to read in one
    # task, and few enough to sum up per source.
    share = (F.col("order") / F.lit(2.0 ** 64) + 0.5) * F.col("ranges")
    units = units.withColumn("range", F.least(F.floor(share), F.col("ranges") - 1))
    # Documents without words add nothing wherever they stand.
    wordless, units = units.where("size = 0"), units.where("size > 0")
    ranges = _range_starts(units.groupBy("source_no", "range").agg(
        F.sum(F.col("size") * F.col("rows")).alias("n")))
    # Whole readings of the source, then a last one that ends where the target is met.
    readings = F.floor(F.col("target") / F.greatest(F.col("source_size"), F.lit(1)))
    placed = (units.join(ranges, ["source_no", "range"]).withColumn("copies", readings)
              .withColumn("rest", F.col("target") - readings * F.col("source_size")))
    taken = placed.groupBy("source_no", "range").applyInPandas(_read_range, placed.schema)
    block = F.least(F.floor((F.col("copy") * F.col("source_size") + F.col("at")) / block_words),
                    F.col("blocks") - 1)
    where = (taken.where("copies > 0")
             .select("*", F.explode(F.expr("sequence(0, copies - 1)")).alias("copy"))
             .withColumn("block", block).join(owners, ["source_no", "block"])
             .groupBy("doc_id", "source_no", "size").agg(F.sort_array(F.collect_list("shard"))
                                                         .alias("shards")))
    drawn = ["doc_id", "source", "size", "rows", "source_size", "target", "copies"]
    none = F.array().cast("array<int>")
    # Joined null-safe by id, since a document may lack one.
    found = taken.alias("t").join(where.alias("w"), F.expr(
        "t.doc_id <=> w.doc_id AND t.source_no = w.source_no AND t.size = w.size"), "left")
    return found.select(*[f"t.{c}" for c in drawn], F.coalesce("w.shards", none).alias("shards")).union(
        wordless.withColumn("copies", F.lit(0).cast("long")).select(*drawn, none.alias("shards")))


def mix(docs: DataFrame, weights: Sequence[float] = WEIGHTS, max_repeats: int = MAX_REPEATS,
        seed: int = SEED) -> DataFrame:
    """The mix itself: each row of ``docs`` as often as it is taken, with its ``mix_shard``.

    Needs the columns doc_id, text and source; others are carried along. Rows are shuffled inside
    their shard, and one shard's rows lie together.
    """
    sized = sized_documents(docs)
    drawn = draw(sized, source_plan(sized, weights, max_repeats), seed).where("copies > 0").select(
        F.col("doc_id").alias("__id"), F.col("source").alias("__source"),
        F.col("size").alias("__size"), F.posexplode("shards").alias("__copy", "mix_shard"))
    columns = [c for c in docs.columns if c != "mix_shard"]
    joined = docs.select(*[F.col(f"`{c}`") for c in columns]).join(
        drawn, F.col("doc_id").eqNullSafe(F.col("__id"))
        & F.col("source").eqNullSafe(F.col("__source"))
        & (word_count(F.col("text")) == F.col("__size")))
    return (joined.withColumn("__order", F.xxhash64("doc_id", "__copy", F.lit(seed)))
            .repartitionByRange("mix_shard", "__order").sortWithinPartitions("mix_shard", "__order")
            .select(*[F.col(f"`{c}`") for c in columns], "mix_shard"))


def run_source_mix(spark: SparkSession, root: str) -> DataFrame:
    """Per document: doc_id, size, source_size, target, taken (its words in the mix), shards."""
    sized = sized_documents(read_table(spark, root, "documents"))
    drawn = draw(sized, source_plan(sized))
    return drawn.select(
        F.explode(F.expr("sequence(1, rows)")).alias("row"), "*").select(
        "doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"),
        "source", "shards")
