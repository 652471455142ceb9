"""Removing passages that occur more than once, to the byte.

A byte goes if it lies in a string of ``LENGTH`` bytes that also starts anywhere else. Whether two
such strings are equal shows in a suffix array: sorted, they are neighbours with a common prefix of
that length.

No single array could hold the suffixes of a large corpus, so they are dealt out first. Every
string of ``LENGTH`` bytes has a pivot: of the 8-byte groups starting in its first part, the one with
the smallest hash. Equal strings have equal pivots, and all that share a pivot's surroundings (the
bytes that every such string covers) meet in one task. Neighbouring starts mostly share their
pivot, so a text falls into segments of some 160 starts. Segments that are equal as a whole are
sorted once; segments whose pivot occurs nowhere else, not at all.

A task sorts the suffixes of its segments in two stages. Only suffixes smaller than their successor
are compared directly. The others follow from scanning the buckets of smaller first bytes in order.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import BinaryType, IntegerType, LongType, StructField, StructType

from snaplake.llm.shared_tables import settle
from snaplake.sources.files import cut_lineage
from snaplake.sources.tables import read_table

LENGTH = 400
# Part of a string whose 8-byte groups can be its pivot.
PIVOT_SHARE = 0.8
GROUP = 8
# Bytes of text cut, or starts sorted, at a time.
CHUNK = 1 << 22
SORTED_STARTS = 200_000
# More segments around one pivot than this are compared by hashes of their strings instead.
MAX_SEGMENTS = 20_000

# What the pivot's surroundings and the whole segment hash to, and where the segment lies: its first
# start in the text, the number of starts, and the pivot's distance from the first.
SEGMENT = StructType([StructField(name, LongType()) for name in ("key", "seg_a", "seg_b")]
                     + [StructField(name, IntegerType()) for name in ("first", "starts", "pivot")])


def cut_segments(data: bytes, length: int = LENGTH) -> Iterator[tuple[int, int, int]]:
    """Segments of one text: first start, last start and pivot, in order.

    A text shorter than ``length`` has none.
    """
    reach = int(length * PIVOT_SHARE)
    total = len(data) - length + 1
    held = None
    for begin in range(0, max(total, 0), CHUNK):
        starts = min(CHUNK, total - begin)
        part = np.frombuffer(data, np.uint8, starts + reach + GROUP - 2, begin)
        groups = np.lib.stride_tricks.sliding_window_view(part, GROUP)
        mixed = np.ascontiguousarray(groups).view("<u8").ravel() * np.uint64(0x9E3779B97F4A7C15)
        mixed ^= mixed >> np.uint64(32)
        mixed *= np.uint64(0x9E3779B97F4A7C15)
        # The place breaks ties to the left and is read off the smallest value.
        place = np.uint64((1 << 24) - 1)
        low = (mixed & ~place) | np.arange(len(mixed), dtype=np.uint64)
        width = 1
        while width < reach:
            step = min(width, reach - width)
            low = np.minimum(low[:-step], low[step:])
            width += step
        pivots = (low & place).astype(np.int64)
        cuts = np.flatnonzero(np.diff(pivots, prepend=-1))
        ends = np.append(cuts[1:], starts) - 1
        for first, last, pivot in zip(cuts.tolist(), ends.tolist(), pivots[cuts].tolist(),
                                      strict=True):
            segment = (first + begin, last + begin, pivot + begin)
            if held and held[2] == segment[2]:
                held = (held[0], segment[1], segment[2])
                continue
            if held:
                yield held
            held = segment
    if held:
        yield held


def _signed(digest: int) -> int:
    return digest - (1 << 64) if digest >> 63 else digest


def _list_segments(data: bytes, length: int) -> list[tuple]:
    """One tuple per segment, as in ``SEGMENT``."""
    core = length - int(length * PIVOT_SHARE) + 1
    view, found = memoryview(data), []
    for first, last, pivot in cut_segments(data, length):
        key = xxhash.xxh3_64_intdigest(view[pivot:pivot + core])
        whole = xxhash.xxh3_128_intdigest(view[first:last + length])
        found.append((_signed(key), _signed(whole >> 64), _signed(whole & (1 << 64) - 1), first,
                      last - first + 1, pivot - first))
    return found


def segments(texts: DataFrame, length: int = LENGTH) -> DataFrame:
    """All segments of ``texts`` (doc_id, tag, text): doc_id, tag and the columns of ``SEGMENT``."""
    out = StructType([*texts.select("doc_id", "tag").schema, *SEGMENT])
    arrow = to_arrow_schema(out)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, found = [], []
            for row, text in enumerate(batch.column(2)):
                listed = _list_segments(text.as_buffer().to_pybytes() if text.is_valid else b"", length)
                found += listed
                rows += [row] * len(listed)
                if found and (len(found) > 50_000 or row == len(batch) - 1):
                    yield _with_rows(batch, rows, found, arrow)
                    rows, found = [], []
            if found:
                yield _with_rows(batch, rows, found, arrow)

    return texts.select("doc_id", "tag", "text").mapInArrow(run, out)


def _with_rows(batch: pa.RecordBatch, rows: list[int], found: list[tuple],
               schema: pa.Schema) -> pa.RecordBatch:
    """The first two columns of the rows that each of ``found`` came from, and its own values."""
    ids = [c.take(pa.array(rows)) for c in batch.columns[:2]]
    values = [pa.array(c, f.type) for c, f in zip(zip(*found), list(schema)[2:], strict=True)]
    return pa.RecordBatch.from_arrays(ids + values, schema=schema)


def sort_suffixes(texts: list[bytes], firsts: list[int], lasts: list[int],
                  length: int = LENGTH) -> tuple[bytes, np.ndarray, np.ndarray]:
    """Sort the suffixes that start from ``firsts`` to ``lasts`` in each text, by ``length`` bytes.

    Returns the joined texts, the sorted places in them and a mask of the asked-for places. An end
    of text sorts before any byte.
    """
    joined = b"\0".join(texts) + b"\0"
    sizes = np.array([len(t) for t in texts])
    begins = np.cumsum(sizes + 1) - sizes - 1
    ends = begins + sizes
    value = np.frombuffer(joined, np.uint8).astype(np.int16) + 1
    value[ends] = 0
    places = np.arange(len(value))

    # A suffix is smaller than its successor if the next different byte is larger.
    differs = np.append(value[1:] != value[:-1], True)
    after = np.minimum.accumulate(np.where(differs, places, len(value))[::-1])[::-1] + 1
    rises = value[np.minimum(after, len(value) - 1)] > value
    rises[ends] = True

    wanted = np.zeros(len(value) + 1, dtype=np.int64)
    np.add.at(wanted, begins + firsts, 1)
    np.add.at(wanted, begins + lasts + 1, -1)
    starts = np.cumsum(wanted)[:-1] > 0
    # What falls after the last start leads down to one more suffix that is sorted directly.
    next_rise = np.minimum.accumulate(np.where(rises, places, len(value))[::-1])[::-1]
    final = begins + lasts
    np.add.at(wanted, final + 1, 1)
    np.add.at(wanted, np.maximum(next_rise[final], final) + 1, -1)
    needed = np.cumsum(wanted)[:-1] > 0

    # Stage one: compare those directly.
    direct = np.flatnonzero(needed & rises)
    stops = np.minimum(direct + length, np.repeat(ends, sizes + 1)[direct])
    keys = [joined[a:b] for a, b in zip(direct.tolist(), stops.tolist(), strict=True)]
    direct = direct[sorted(range(len(keys)), key=keys.__getitem__)]
    direct = direct[np.argsort(value[direct], kind="stable")]
    bounds = np.searchsorted(value[direct], np.arange(258))

    # Stage two: whoever stands before a sorted suffix, and is larger, joins its bucket in turn.
    induced = needed & ~rises
    waiting: list[list[np.ndarray]] = [[] for _ in range(257)]
    ordered = []
    for bucket in range(257):
        layer = np.concatenate(waiting[bucket]) if waiting[bucket] else places[:0]
        sorted_here = direct[bounds[bucket]:bounds[bucket + 1]]
        while True:
            last = not len(layer)
            done = sorted_here if last else layer
            ordered.append(done)
            before = done[done > 0] - 1
            before = before[induced[before]]
            first = value[before]
            layer = before[first == bucket]
            later = before[first > bucket]
            if len(later):
                later = later[np.argsort(value[later], kind="stable")]
                found, at = np.unique(value[later], return_index=True)
                for b, group in zip(found.tolist(), np.split(later, at[1:]), strict=True):
                    waiting[b].append(group)
            if last:
                break
    return joined, np.concatenate(ordered), starts


def repeated_starts(texts: list[bytes], firsts: list[int], lasts: list[int],
                    length: int = LENGTH) -> list[np.ndarray]:
    """For each text, the starts from ``firsts`` to ``lasts`` whose string occurs again in another
    place among them."""
    joined, ordered, starts = sort_suffixes(texts, firsts, lasts, length)
    ordered = ordered[starts[ordered]]
    strings = [joined[i:i + length] for i in ordered.tolist()]
    common = np.array([a == b for a, b in zip(strings, strings[1:], strict=False)], dtype=bool)
    again = np.append(common, False) | np.insert(common, 0, False)
    hits = np.sort(ordered[again])
    begins = np.cumsum([0, *(len(t) + 1 for t in texts)])
    return [part - begin for part, begin in
            zip(np.split(hits, np.searchsorted(hits, begins[1:-1])), begins, strict=False)]


def _runs(starts: np.ndarray) -> Iterator[tuple[int, int]]:
    """Runs of consecutive numbers as (first, end)."""
    if len(starts):
        cuts = np.flatnonzero(np.diff(starts) != 1) + 1
        for run in np.split(starts, cuts):
            yield int(run[0]), int(run[-1]) + 1


def _fetch_segments(texts: DataFrame, wanted: DataFrame, length: int) -> DataFrame:
    """The columns of ``SEGMENT`` and ``data``, the text of each wanted segment."""
    listed = wanted.groupBy("doc_id", "tag").agg(
        F.collect_list(F.struct(*SEGMENT.names)).alias("cut"))
    schema = StructType([*SEGMENT, StructField("data", BinaryType())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for text, cut in zip(*batch.columns, strict=True):
                data, rows = text.as_buffer().to_pybytes(), cut.values
                spans = zip(rows.field("first").to_pylist(), rows.field("starts").to_pylist(),
                            strict=True)
                parts = pa.array([data[a:a + n - 1 + length] for a, n in spans], pa.binary())
                yield pa.RecordBatch.from_arrays([*rows.flatten(), parts], schema.names)

    joined = texts.join(listed, texts["doc_id"].eqNullSafe(listed["doc_id"])
                        & (texts["tag"] == listed["tag"]))
    return joined.select("text", "cut").mapInArrow(run, schema)


def _sort_groups(length: int):
    """Repeated starts of segments that arrive sorted by key: seg_a, seg_b, start, end."""
    def results(group: list[tuple]) -> Iterator[tuple[int, int, int, int]]:
        # A group is sorted in slices of equal distance to the pivot: only those strings can match.
        total = sum(s[2] for s in group)
        nearest, furthest = min(s[3] - s[2] + 1 for s in group), max(s[3] for s in group)
        slices = -(-total // SORTED_STARTS)
        width = -(-(furthest - nearest + 1) // slices)
        for low in range(nearest, furthest + 1, width):
            part = [(s, max(0, s[3] - low - width + 1), min(s[2] - 1, s[3] - low)) for s in group]
            part = [p for p in part if p[1] <= p[2]]
            if part:
                found = repeated_starts([p[0][4] for p in part], [p[1] for p in part],
                                        [p[2] for p in part], length)
                for (segment, _, _), starts in zip(part, found, strict=True):
                    for start, end in _runs(starts):
                        yield segment[0], segment[1], start, end

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[tuple] = []
        key, seen, starts, out = None, None, 0, []

        def packed() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(zip(*out), (pa.int64(), pa.int64(), pa.int32(), pa.int32()), strict=True)],
                ["seg_a", "seg_b", "start", "end"])

        for batch in batches:
            for row in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                # Whole groups are sorted together until there are enough starts for one go.
                if row[0] != key and starts >= SORTED_STARTS // 4:
                    out += results(held)
                    held, starts = [], 0
                    if len(out) > 10_000:
                        yield packed()
                        out = []
                if row[:3] != seen:
                    held.append(row[1:])
                    starts += row[3]
                key, seen = row[0], row[:3]
        if held:
            out += results(held)
        if out:
            yield packed()

    return run


def _hash_strings(length: int):
    """Every string of a segment as its hash: seg_a, seg_b, start, hash_a, hash_b."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for a, b, starts, data in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                hashes = np.frombuffer(b"".join(
                    xxhash.xxh3_128_digest(data[i:i + length]) for i in range(starts)), "<i8")
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(starts, a)), pa.array(np.full(starts, b)),
                     pa.array(np.arange(starts, dtype=np.int32)), pa.array(hashes[::2].copy()),
                     pa.array(hashes[1::2].copy())], ["seg_a", "seg_b", "start", "hash_a", "hash_b"])
    return run


def repeated_passages(texts: DataFrame, length: int = LENGTH,
                      max_segments: int = MAX_SEGMENTS) -> DataFrame:
    """Where texts (doc_id, tag, text as binary) repeat: doc_id, tag and ``runs``.

    ``runs`` is an array of (start, end): starts of strings of ``length`` bytes that occur elsewhere
    too, end exclusive. Texts without any are left out. ``tag`` tells texts of one doc_id apart; rows
    that agree in both are copies.
    """
    cut = segments(texts, length)
    # Joined as written tables: small ones go to every task, and else Spark splits a common key's rows.
    common = settle(cut.groupBy("key").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("key"),
                    "common-pivots")
    cut = cut_lineage(cut.join(common, "key", "left_semi"))

    names = SEGMENT.names
    distinct = cut.groupBy("key", "seg_a", "seg_b").agg(
        F.count(F.lit(1)).alias("copies"), F.min(F.struct("doc_id", "tag", *names[3:])).alias("s"))
    around = settle(distinct.groupBy("key").agg(F.count(F.lit(1)).alias("n")).where("n > 1"),
                    "contested-pivots")
    contested = distinct.join(around, "key").select(
        "s.doc_id", "s.tag", "key", "seg_a", "seg_b", *[f"s.{c}" for c in names[3:]], "n")

    ordinary = _fetch_segments(texts, contested.where(F.col("n") <= max_segments), length)
    hits = "seg_a long, seg_b long, start int, end int"
    sorted_hits = (ordinary.repartition("key").sortWithinPartitions("key", "seg_a", "seg_b")
                   .select("key", "seg_a", "seg_b", "starts", "pivot", "data")
                   .mapInArrow(_sort_groups(length), hits))
    # A pivot with very many different surroundings would outgrow a task. Its strings are spread by
    # their own hashes.
    crowded = _fetch_segments(texts, contested.where(F.col("n") > max_segments), length)
    strings = crowded.select("seg_a", "seg_b", "starts", "data").mapInArrow(
        _hash_strings(length), "seg_a long, seg_b long, start int, hash_a long, hash_b long").distinct()
    twice = strings.groupBy("hash_a", "hash_b").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    hashed_hits = strings.join(twice, ["hash_a", "hash_b"]).select(
        "seg_a", "seg_b", "start", (F.col("start") + 1).alias("end"))
    copied = distinct.where("copies > 1").select(
        "seg_a", "seg_b", F.lit(0).alias("start"), F.col("s.starts").alias("end"))

    found = settle(sorted_hits.union(hashed_hits).union(copied).groupBy("seg_a", "seg_b")
                   .agg(F.collect_list(F.struct("start", "end")).alias("hits")), "repeats")
    return (cut.join(found, ["seg_a", "seg_b"])
            .select("doc_id", "tag", F.explode(F.transform("hits", lambda h: F.struct(
                (h["start"] + F.col("first")).alias("start"), (h["end"] + F.col("first")).alias("end"))))
                .alias("run"))
            .groupBy("doc_id", "tag").agg(F.sort_array(F.collect_set("run")).alias("runs")))


def remove_repeats(docs: DataFrame, doc_id: str = "doc_id", text: str = "text",
                   length: int = LENGTH) -> DataFrame:
    """Per row of ``docs``: doc_id, n_bytes, n_removed, n_spans and ``kept``, the bytes that stay.

    A null text counts as an empty one. Since texts are cut between bytes, ``kept`` may hold parts of
    a character at a cut.
    """
    body = F.coalesce(F.col(f"`{text}`"), F.lit(""))
    texts = docs.select(F.col(f"`{doc_id}`").alias("doc_id"), F.xxhash64(body).alias("tag"),
                        body.cast("binary").alias("text"))
    runs = repeated_passages(texts, length).withColumnsRenamed({"doc_id": "__id", "tag": "__tag"})
    schema = texts.select("doc_id").schema
    for name in ("n_bytes", "n_removed", "n_spans"):
        schema = schema.add(name, "long")
    schema = schema.add("kept", "binary")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        arrow = to_arrow_schema(schema)
        for batch in batches:
            rows = [_without(t.as_buffer().to_pybytes(), r.as_py() or [], length)
                    for t, r in zip(*batch.columns[1:], strict=True)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), *[pa.array(c, f.type) for c, f in
                                    zip(zip(*rows), list(arrow)[1:], strict=True)]], schema=arrow)

    joined = texts.join(runs, texts["doc_id"].eqNullSafe(F.col("__id"))
                        & (texts["tag"] == F.col("__tag")), "left")
    return joined.select("doc_id", "text", "runs").mapInArrow(run, schema)


def _without(data: bytes, runs: list[dict], length: int) -> tuple[int, int, int, bytes]:
    spans: list[list[int]] = []
    for run in runs:
        end = run["end"] - 1 + length
        if spans and run["start"] <= spans[-1][1]:
            spans[-1][1] = max(spans[-1][1], end)
        else:
            spans.append([run["start"], end])
    edges = [0, *(e for s in spans for e in s), len(data)]
    kept = b"".join(data[a:b] for a, b in zip(edges[::2], edges[1::2], strict=True))
    return len(data), len(data) - len(kept), len(spans), kept


def run_repeat_removal(spark: SparkSession, root: str) -> DataFrame:
    """Remove repeated passages from every document: doc_id, sizes, and a digest of what stays."""
    docs = read_table(spark, root, "documents")
    return remove_repeats(docs).select("doc_id", "n_bytes", "n_removed", "n_spans",
                                       F.sha2("kept", 256).alias("kept_sha256"))
