"""Exact top-k search by integer inner product.

Every query is scored against every vector. Both sides are packed into blocks; a pair of blocks is
scored term by term: a term's weights in the query rows, times its weights in all vectors of the
block, are added to a dense array of scores. This is done for a few queries at a time, so that their
scores stay in the processor's cache. Each query then keeps its best few of the block, and the
blocks' lists are merged. Work is spread over pairs of blocks, and no block outgrows a task.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from snaplake.sources.tables import read_table

TOP = 5
SCALE = 256
QUERY_STEP = 50
BLOCK_ROWS = 2048
SCORED_ROWS = 64  # queries scored at a time
HITS = "query_id long, vec_id long, score long"
BLOCK = "ids binary, weights binary"


def integer_vectors(vectors: DataFrame, vec_id: str = "vec_id", vector: str = "embedding",
                    scale: int = SCALE) -> DataFrame:
    """vec_id and weights: each component as floor(scale * x).

    Vectors that are null or hold a null or non-finite component are left out. Rows that repeat a
    vec_id count once, with the largest of their vectors. Scores must fit a 64-bit integer.
    """
    x = F.col(f"`{vector}`").cast("array<double>")
    finite = F.forall(x, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf")))
    return (vectors.where(x.isNotNull() & F.coalesce(finite, F.lit(False)))
            .select(F.col(f"`{vec_id}`").cast("long").alias("vec_id"),
                    F.transform(x, lambda v: F.floor(v * scale).cast("long")).alias("weights"))
            .where("vec_id IS NOT NULL").groupBy("vec_id").agg(F.max("weights").alias("weights")))


def _pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows to blocks: ids, and a matrix with a row per term; short vectors end in zeros."""
    for batch in batches:
        for start in range(0, len(batch), BLOCK_ROWS):
            part = batch.slice(start, BLOCK_ROWS)
            lists = part.column(1)
            lengths = np.diff(lists.offsets.to_numpy())
            terms = np.zeros((len(part), max(1, lengths.max())), dtype=np.int64)
            terms[np.arange(terms.shape[1]) < lengths[:, None]] = lists.flatten().to_numpy()
            yield pa.RecordBatch.from_arrays(
                [pa.array([part.column(0).to_numpy().tobytes()], pa.binary()),
                 pa.array([np.ascontiguousarray(terms.T).tobytes()], pa.binary())],
                ["ids", "weights"])


def _best(ids: np.ndarray, scores: np.ndarray, k: int) -> np.ndarray:
    """Positions of the k highest scores, ties to the smaller id."""
    if len(scores) > k:
        least = np.partition(scores, len(scores) - k)[-k]
        above, tied = np.flatnonzero(scores > least), np.flatnonzero(scores == least)
        missing = k - len(above)
        if len(tied) > missing:
            tied = tied[np.argpartition(ids[tied], missing - 1)[:missing]]
        return np.concatenate([above, tied])
    return np.arange(len(scores))


def _score_type(queries: np.ndarray, vectors: np.ndarray) -> type:
    """The narrowest integer type that no sum of products can exceed."""
    sizes = [max(int(w.max(initial=0)), -int(w.min(initial=0))) for w in (queries, vectors)]
    most = sizes[0] * sizes[1] * min(len(queries), len(vectors))
    return np.int32 if most <= np.iinfo(np.int32).max else np.int64


def score_block(query_ids: np.ndarray, queries: np.ndarray, ids: np.ndarray, vectors: np.ndarray,
                k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The k best vectors of a block for each query: query ids, vector ids and scores.

    ``queries`` and ``vectors`` have a row per term. A query's own id is no candidate.
    """
    kind = _score_type(queries, vectors)
    queries, vectors = queries.astype(kind, copy=False), vectors.astype(kind, copy=False)
    found = []
    for start in range(0, len(query_ids), SCORED_ROWS):
        some = slice(start, start + SCORED_ROWS)
        scores = np.zeros((len(query_ids[some]), len(ids)), dtype=kind)
        for wanted, weights in zip(queries[:, some], vectors, strict=False):
            rows = np.flatnonzero(wanted)
            if 2 * len(rows) > len(wanted):  # adding some zeros costs less than picking rows
                scores += wanted[:, None] * weights
            else:
                scores[rows] += wanted[rows, None] * weights
        for query, row in zip(query_ids[some], scores, strict=True):
            others = ids != query
            if others.all():
                best = _best(ids, row, k)
                found.append((np.full(len(best), query), ids[best], row[best]))
            else:
                own, left = ids[others], row[others]
                best = _best(own, left, k)
                found.append((np.full(len(best), query), own[best], left[best]))
    return tuple(np.concatenate(part).astype(np.int64) for part in zip(*found, strict=True))


def search(queries: DataFrame, vectors: DataFrame, k: int = TOP) -> DataFrame:
    """query_id, rank, vec_id, score: the k best vectors of each query, fewer if there are fewer.

    Both tables come from ``integer_vectors``. Ties go to the smaller vec_id.
    """
    blocks = max(1, -(-queries.count() // BLOCK_ROWS))
    wanted = queries.repartition(blocks, "vec_id").mapInArrow(_pack, BLOCK).select(
        F.col("ids").alias("query_ids"), F.col("weights").alias("query_weights"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(len(batch)):
                ids, weights, query_ids, query_weights = (
                    np.frombuffer(c[row].as_buffer(), dtype=np.int64) for c in batch.columns)
                hits = score_block(query_ids, query_weights.reshape(-1, len(query_ids)), ids,
                                   weights.reshape(-1, len(ids)), k)
                yield pa.RecordBatch.from_arrays([pa.array(h) for h in hits],
                                                 ["query_id", "vec_id", "score"])

    # A row here is a whole block, so this pairs blocks, not vectors.
    hits = vectors.mapInArrow(_pack, BLOCK).crossJoin(wanted).mapInArrow(run, HITS)
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return hits.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select(
        "query_id", "rank", "vec_id", "score")


def run_exact_search(spark: SparkSession, root: str) -> DataFrame:
    """The five nearest vectors of every fiftieth embedding, to judge approximate indexes by."""
    vectors = integer_vectors(read_table(spark, root, "embeddings"))
    return search(vectors.where(F.col("vec_id") % QUERY_STEP == 0), vectors)
