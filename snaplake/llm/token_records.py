"""Tokenized documents in binary record files, with an index for reading them in any order.

A file is a row of records, each framed as TFRecord readers expect it, all numbers little-endian::

    length of the data        8 bytes
    checksum of the length    4 bytes
    data                      token ids, 2 bytes each, or 4 for vocabularies that need them
    checksum of the data      4 bytes

Checksums are CRC-32C, rotated and shifted by a constant, so that data which holds checksums itself
doesn't weaken them. The index is a table with a row per document: its file and place there. A
training job shuffles the index and fetches records by place; the files never need to be sorted anew.

Every attempt of a task writes files of its own, and the index names those of the attempts that
counted. So a lost executor costs its task alone. A file that isn't in the index belongs to an attempt
that failed.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from snaplake.llm.bpe import WORD_PATTERN, byte_letters, share_tokenizer
from snaplake.session import checkpoint_dir
from snaplake.sources.tables import read_table

END_ID = 2
FILE_BYTES = 256 << 20
# Documents encoded, written or read at a time.
ROWS = 500
# Bytes of the frame before and after the data.
HEAD, TAIL = 12, 4

POLYNOMIAL = 0x82F63B78  # CRC-32C, lowest bit first
ONES = np.uint32(0xFFFFFFFF)
MASK = np.uint32(0xA282EAD8)


def _tables(images: np.ndarray) -> np.ndarray:
    """Look-up tables by byte for the linear map that sends bit i to ``images[i]``."""
    tables = np.zeros((4, 256), dtype=np.uint32)
    for bit, image in enumerate(images):
        tables[bit // 8, (np.arange(256) >> bit % 8 & 1) == 1] ^= image
    return tables


def _advance(tables: np.ndarray, state: np.ndarray) -> np.ndarray:
    return (tables[0][state & 255] ^ tables[1][state >> 8 & 255]
            ^ tables[2][state >> 16 & 255] ^ tables[3][state >> 24])


def _steps() -> list[np.ndarray]:
    """Tables that carry a checksum over 1, 2, 4, 8, ... pairs of zero bytes."""
    images = np.uint32(1) << np.arange(32, dtype=np.uint32)
    for _ in range(16):
        images = (images >> 1) ^ np.where(images & 1, np.uint32(POLYNOMIAL), np.uint32(0))
    steps = [_tables(images)]
    while len(steps) < 40:
        images = _advance(steps[-1], images)
        steps.append(_tables(images))
    return steps


STEPS = _steps()


def checksums(data: bytes, counts: np.ndarray) -> bytes:
    """Masked CRC-32C of many strings at once, 4 bytes each.

    ``data`` holds the strings one after the other, ``counts`` their numbers of byte pairs, at least one
    each. Neighbouring parts are joined pairwise until one is left per string.
    """
    values = np.frombuffer(data, dtype="<u2").astype(np.uint32)
    values[np.cumsum(counts) - counts] ^= ONES
    level = 0
    while len(counts) and counts.max() > 1:
        halves = (counts + 1) // 2
        # An odd number of parts gets a zero in front, which changes nothing.
        pairs = np.zeros(2 * halves.sum(), dtype=np.uint32)
        pairs[np.arange(len(values)) + np.repeat(np.cumsum(2 * halves - counts), counts)] = values
        values = _advance(STEPS[level], pairs[::2]) ^ pairs[1::2]
        counts, level = halves, level + 1
    crc = _advance(STEPS[0], values) ^ ONES
    return ((crc >> np.uint32(15) | crc << np.uint32(17)) + MASK).astype("<u4").tobytes()


def frames(records: list[bytes]) -> list[bytes]:
    """Each record in its frame. Records have an even number of bytes, at least two."""
    lengths = np.array([len(r) for r in records], dtype="<u8")
    heads = lengths.tobytes()
    of_lengths = checksums(heads, np.full(len(records), 4))
    of_data = checksums(b"".join(records), lengths.astype(np.int64) // 2)
    return [heads[8 * i:8 * i + 8] + of_lengths[4 * i:4 * i + 4] + r + of_data[4 * i:4 * i + 4]
            for i, r in enumerate(records)]


def open_encoder(file: bytes):
    """A fast encoder with the vocabulary, merges and added tokens of a byte-level BPE tokenizer file.

    tiktoken joins neighbours if their union is a token, the file's own library if it lists that merge.
    Their ids differ only for a vocabulary where the two rules do.
    """
    import tiktoken

    settings = json.loads(file)
    byte_of = {c: b for b, c in enumerate(byte_letters())}
    added = {t["content"]: t["id"] for t in settings["added_tokens"]}
    ranks = {bytes(byte_of[c] for c in token): i for token, i in settings["model"]["vocab"].items()
             if token not in added}
    return tiktoken.Encoding("file", pat_str=WORD_PATTERN, mergeable_ranks=ranks, special_tokens=added)


def encoder(shared: Broadcast):
    """The worker process's encoder, kept for later tasks."""
    held = shared.value
    if "encoder" not in held:
        held["encoder"] = open_encoder(held["file"])
    return held["encoder"]


def id_type(largest: int) -> str:
    """How ids up to ``largest`` are stored."""
    return "<u2" if largest < 1 << 16 else "<u4"


def write_records(docs: DataFrame, shared: Broadcast, folder: str, doc_id: str = "doc_id",
                  text: str = "text", end_id: int = END_ID, file_bytes: int = FILE_BYTES) -> DataFrame:
    """Tokenize ``docs`` into record files under ``folder`` and return their index.

    Documents follow each other by ``doc_id``, nulls first, also from file to file. Each has one
    record: the ids of its text and then ``end_id``, which is all there is of a null or empty text.
    Rows that repeat a ``doc_id`` all count. ``folder`` is new, and all tasks reach it through
    pyarrow's file systems (a shared volume, hdfs://, s3://, gs://).

    The index, also stored as ``<folder>/index``, has doc_id, file, place (of the record in its file,
    in bytes), n_bytes (of its frame), n_tokens and start (tokens of all documents before).
    """
    index = StructType([docs.select(F.col(f"`{doc_id}`").alias("doc_id")).schema[0]]).add(
        "file", "string").add("place", "long").add("n_bytes", "long").add("n_tokens", "long").add("before", "long")
    FileSystem.from_uri(folder)[0].create_dir(FileSystem.from_uri(folder)[1], recursive=True)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = encoder(shared)
        kind = id_type(max(coder.max_token_value, end_id))
        end = np.array([end_id], dtype=kind).tobytes()
        system, base = FileSystem.from_uri(folder)
        # Names sort as the files follow each other.
        attempt, number = f"{TaskContext.get().partitionId():07d}", 0
        unique = uuid.uuid4().hex
        out, place, before = None, 0, 0
        try:
            for batch in batches:
                for first in range(0, len(batch), ROWS):
                    part = batch.slice(first, ROWS)
                    records = [coder.encode_to_numpy(text or "", allowed_special="all").astype(
                        kind).tobytes() + end for text in part.column(1).to_pylist()]
                    if out is not None and place >= file_bytes:
                        out.close()
                        out = None
                    if out is None:
                        name = f"{attempt}-{number:05d}-{unique}.tfrecord"
                        out, place, before, number = system.open_output_stream(
                            f"{base}/{name}"), 0, 0, number + 1
                    framed = frames(records)
                    out.write(b"".join(framed))
                    sizes = np.array([len(f) for f in framed])
                    tokens = np.array([len(r) // len(end) for r in records])
                    yield pa.RecordBatch.from_arrays(
                        [part.column(0), pa.array([name] * len(part)),
                         pa.array(place + np.cumsum(sizes) - sizes), pa.array(sizes), pa.array(tokens),
                         pa.array(before + np.cumsum(tokens) - tokens)], schema=to_arrow_schema(index))
                    place, before = place + int(sizes.sum()), before + int(tokens.sum())
        finally:
            if out is not None:
                out.close()

    ordered = docs.select(F.col(f"`{doc_id}`").alias("doc_id"), F.col(f"`{text}`").alias("text"),
                          F.xxhash64(F.col(f"`{text}`")).alias("tie")).orderBy("doc_id", "tie")
    ordered.select("doc_id", "text").mapInArrow(run, index).write.parquet(f"{folder}/index")
    return read_index(docs.sparkSession, folder)


def read_index(spark: SparkSession, folder: str) -> DataFrame:
    """The index of the record files in ``folder``, see ``write_records``."""
    index = spark.read.parquet(f"{folder}/index")
    # One row per file; their order is that of the documents.
    files = index.groupBy("file").agg(F.sum("n_tokens").alias("all"))
    earlier = Window.orderBy("file").rowsBetween(Window.unboundedPreceding, -1)
    starts = files.select("file", F.coalesce(F.sum("all").over(earlier), F.lit(0)).alias("earlier"))
    return index.join(starts, "file").select(
        "doc_id", "file", "place", "n_bytes", "n_tokens", (F.col("earlier") + F.col("before")).alias("start"))


def read_records(index: DataFrame, folder: str) -> DataFrame:
    """``index``, or any rows of it in any order, with the token ids of each record as ``ids``.

    These are little-endian unsigned 32-bit integers, however the file holds them. Rows that stand
    together in their file are fetched together. A record that fails its checksums stops the job.
    """
    schema = StructType([*index.schema.fields]).add("ids", "binary")
    file, at, length, count = map(index.columns.index, ["file", "place", "n_bytes", "n_tokens"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, base = FileSystem.from_uri(folder)
        name, source = None, None
        for batch in batches:
            for first in range(0, len(batch), ROWS):
                part = batch.slice(first, ROWS)
                names = part.column(file).to_pylist()
                places = part.column(at).to_numpy()
                ends = places + part.column(length).to_numpy()
                framed, start = [], 0
                for row in range(1, len(part) + 1):
                    if row < len(part) and names[row] == names[start] and places[row] == ends[row - 1]:
                        continue
                    if names[start] != name:
                        name = names[start]
                        source = system.open_input_file(f"{base}/{name}")
                    origin = int(places[start])
                    span = source.read_at(int(ends[row - 1]) - origin, origin)
                    framed += [span[places[i] - origin:ends[i] - origin] for i in range(start, row)]
                    start = row
                data = [f[HEAD:-TAIL] for f in framed]
                if frames(data) != framed:
                    raise ValueError(f"damaged record in {name}")
                ids = [np.frombuffer(d, f"<u{len(d) // n}").astype("<u4").tobytes()
                       for d, n in zip(data, part.column(count).to_pylist(), strict=True)]
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(ids, pa.binary())],
                                                 schema=to_arrow_schema(schema))

    return index.mapInArrow(run, schema)


def in_file_order(index: DataFrame) -> DataFrame:
    """The index dealt so that each task reads whole files from front to back."""
    files = max(1, index.select("file").distinct().count())
    return index.repartition(files, "file").sortWithinPartitions("file", "place")


def run_token_files(spark: SparkSession, root: str) -> DataFrame:
    """Write all documents as token records and read them back, to check a corpus before training.

    Returns doc_id, start, n_tokens and a checksum of the ids, all from the files.
    """
    folder = f"{checkpoint_dir(spark)}/token-records-{uuid.uuid4().hex}"
    index = write_records(read_table(spark, root, "documents"), share_tokenizer(spark), folder)
    return read_records(in_file_order(index), folder).select(
        "doc_id", "start", (F.length("ids") / 4).cast("long").alias("n_tokens"),
        F.crc32("ids").alias("ids_crc32"))
