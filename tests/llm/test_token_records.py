"""Record files: framing, order, the index and reading back."""

from __future__ import annotations

import os
import random
import struct
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from snaplake.llm import token_records as R
from snaplake.llm.bpe import TOKENIZER_FILE, share_tokenizer


def slow_checksum(data: bytes) -> int:
    crc = 0xFFFFFFFF
    for byte in data:
        crc ^= byte
        for _ in range(8):
            crc = crc >> 1 ^ (0x82F63B78 if crc & 1 else 0)
    crc ^= 0xFFFFFFFF
    return ((crc >> 15 | crc << 17) + 0xA282EAD8) & 0xFFFFFFFF


def test_frames_hold_length_data_and_masked_checksums():
    rng = random.Random(1)
    records = [rng.randbytes(2 * n) for n in [1, 2, 3, 1, 7, 64, 65, 200]]
    for record, framed in zip(records, R.frames(records), strict=True):
        head = struct.pack("<Q", len(record))
        assert framed == (head + struct.pack("<I", slow_checksum(head)) + record
                          + struct.pack("<I", slow_checksum(record)))
    assert R.frames([]) == []
    # The known check value of CRC-32C, for the digits 1 to 9 with three more to fill a word.
    assert slow_checksum(b"123456789") == ((0xE3069283 >> 15 | 0xE3069283 << 17) + 0xA282EAD8) & 0xFFFFFFFF


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE))


def test_files_hold_all_documents_in_order(spark, scratch, library):
    rng = random.Random(2)
    texts = [None, "", " ", "a  b\n\n c ", "x<|endoftext|>  y", "word " * 5000, "é中🙂 " * 30, "same", "same"]
    texts += ["".join(rng.choice("ab  \n'sé.0") for _ in range(rng.randint(1, 80))) for _ in range(1500)]
    rows = [(i * 7 % 2003, t, "other") for i, t in enumerate(texts)]
    rows += [rows[5], (None, "no id", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, file string").repartition(5)
    folder = f"{scratch}/records"
    R.write_records(docs, share_tokenizer(spark), folder, file_bytes=4000)
    index = R.read_index(spark, folder)
    assert index.select("file").distinct().count() >= 3

    expected, start = [], 0
    for doc_id, text, _ in sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0)):
        ids = [*library.encode(text or "", add_special_tokens=False).ids, R.END_ID]
        expected.append((doc_id, start, ids))
        start += len(ids)
    in_order = R.read_records(R.in_file_order(index), folder).collect()
    got = sorted(((r.doc_id, r.start, np.frombuffer(r.ids, "<u4").tolist()) for r in in_order),
                 key=lambda r: r[1])
    assert got == expected
    shuffled = R.read_records(index.orderBy("n_tokens", "place"), folder).collect()
    assert {(r.start, zlib.crc32(r.ids)) for r in shuffled} == {
        (s, zlib.crc32(np.array(ids, "<u4").tobytes())) for _, s, ids in expected}


def test_the_encoder_gives_the_library_s_ids(library):
    with open(os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE), "rb") as f:
        encoder = R.open_encoder(f.read())
    rng = random.Random(4)
    for letters in ("etaoin shrdlu", "abc  \n\t'sé.0", "<|endoftext|> x", "中文é²½🙂 \x85\x1c", "#$=-_/\\ A1"):
        for _ in range(300):
            text = "".join(rng.choice(letters) for _ in range(rng.randint(0, 60))) + "<|endoftext|>" * rng.randint(0, 1)
            assert (encoder.encode(text, allowed_special="all")
                    == library.encode(text, add_special_tokens=False).ids)
    long = "a" * 100_000 + " " * 100_000
    assert encoder.encode(long) == library.encode(long, add_special_tokens=False).ids


def test_large_ids_take_four_bytes(spark, scratch):
    docs = spark.createDataFrame([(1, "some text"), (2, None)], "doc_id long, text string")
    index = R.write_records(docs, share_tokenizer(spark), f"{scratch}/records", end_id=70_000)
    got = {r.doc_id: np.frombuffer(r.ids, "<u4").tolist() for r in R.read_records(index, f"{scratch}/records").collect()}
    assert got[2] == [70_000] and len(got[1]) == 3
    assert {r.n_bytes for r in index.collect()} == {16 + 4, 16 + 12}


def test_damage_stops_the_reader(spark, scratch):
    folder = f"{scratch}/records"
    docs = spark.createDataFrame([(1, "some text")], "doc_id long, text string")
    index = R.write_records(docs, share_tokenizer(spark), folder)
    path = f"{folder}/{index.first().file}"
    with open(path, "r+b") as f:
        f.seek(14)
        f.write(b"\xff")
    with pytest.raises(Exception, match="damaged record"):
        R.read_records(index, folder).collect()


def test_an_empty_table_gives_an_empty_index(spark, scratch):
    docs = spark.createDataFrame([], "doc_id long, text string")
    index = R.write_records(docs, share_tokenizer(spark), f"{scratch}/records")
    assert R.read_records(R.in_file_order(index), f"{scratch}/records").count() == 0
