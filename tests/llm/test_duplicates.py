"""Near duplicates, repeated passages and components against brute force on small rows."""

from __future__ import annotations

import random
from collections import Counter

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from snaplake.llm import simhash as N
from snaplake.llm import suffix_dedup as D
from snaplake.llm.components import connected_components


def groups(items: list, linked) -> dict:
    """Smallest member of each item's component."""
    found = {i: i for i in items}
    changed = True
    while changed:
        changed = False
        for a in items:
            for b in items:
                if linked(a, b) and found[a] > found[b]:
                    found[a], changed = found[b], True
    return found


def test_components_of_paths_stars_and_cycles(spark):
    links = ([(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 140)]
             + [(200, 201), (201, 202), (202, 200), (202, 200)] + [(300, 300), (None, 5), (7, None)])
    got = {r.node: r.component for r in connected_components(
        spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == ({i: 0 for i in range(1, 41)} | {i: 100 for i in range(101, 140)}
                   | {201: 200, 202: 200})


def test_fingerprints_follow_the_majority_of_shingle_bits():
    text = "The  quick brown\tfox jumps ÉTÉ over\nthe lazy dog"
    words = ["the", "quick", "brown", "fox", "jumps", "ÉtÉ", "over", "the", "lazy", "dog"]
    hashes = [xxhash.xxh64_intdigest(" ".join(words[i:i + 4]), 42) for i in range(7)]
    expected = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > 7)
    assert N.fingerprint(text) % 2 ** 64 == expected
    assert N.fingerprint(None) == N.fingerprint(" \n") == 0
    assert N.fingerprint("One two") % 2 ** 64 == xxhash.xxh64_intdigest("one two", 42)


@pytest.mark.parametrize("distance", [1, 4])
def test_every_close_pair_of_fingerprints_is_found(spark, distance):
    rng = random.Random(distance)
    prints = [rng.getrandbits(64) for _ in range(30)]
    for p in prints[:20]:
        for bits in range(1, 7):
            prints.append(p ^ sum(1 << b for b in rng.sample(range(64), bits)))
    signed = [p - 2 ** 64 if p >> 63 else p for p in set(prints)]
    got = N.similar_fingerprints(spark.createDataFrame([(p,) for p in signed], "simhash long"),
                                 distance).collect()
    values = np.array(signed, dtype=np.int64).view(np.uint64)
    close = np.argwhere(np.bitwise_count(values[:, None] ^ values[None, :]) <= distance)
    assert {frozenset(r) for r in got} == {
        frozenset((signed[a], signed[b])) for a, b in close if a != b}


def test_components_follow_links_between_fingerprints(spark):
    rng = random.Random(6)
    base = [[f"w{rng.randint(0, 999)}" for _ in range(150)] for _ in range(6)]
    texts = [None, "", " \n", "one", "One"]
    for words in base:
        for _ in range(7):
            words = list(words)
            for _ in range(rng.choice([0, 1, 2])):
                words[rng.randrange(len(words))] = "changed"
            texts.append(" ".join(words))
    ids = rng.sample(range(1000), len(texts))
    docs = spark.createDataFrame(list(zip(ids, texts, strict=True)), "doc_id long, text string")
    prints = {i: N.fingerprint(t) % 2 ** 64 for i, t in zip(ids, texts, strict=True)}
    expected = groups(ids, lambda a, b: (prints[a] ^ prints[b]).bit_count() <= N.MAX_DISTANCE)
    assert {r.doc_id: r.component_id for r in N.near_duplicates(docs).collect()} == expected
    assert len(set(expected.values())) < len(texts) - 10


def test_one_document_of_each_group_stays(spark):
    base = " ".join(f"word{i}" for i in range(300))
    rows = [(3, base, "x"), (1, base + " end", "x"), (9, "another text altogether", None), (None, base, "y"),
            (5, None, "z"), (6, "", "z"), (9, "another text altogether", None), (None, "no id", "n")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, component_id string")
    kept = N.drop_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert Counter((r.doc_id, r.text) for r in kept.collect()) == Counter([
        (1, base + " end"), (9, "another text altogether"), (5, None), (None, "no id")])
    assert N.drop_near_duplicates(docs.limit(0)).count() == 0


def removed(texts: dict[int, bytes], length: int) -> dict[int, tuple]:
    counts = Counter(t[i:i + length] for t in texts.values() for i in range(len(t) - length + 1))
    out = {}
    for key, t in texts.items():
        gone = set()
        for i in range(len(t) - length + 1):
            if counts[t[i:i + length]] > 1:
                gone.update(range(i, i + length))
        spans = sum(1 for i in gone if i - 1 not in gone)
        out[key] = (len(t), len(gone), spans, bytes(b for i, b in enumerate(t) if i not in gone))
    return out


def passages() -> list[str | None]:
    rng = random.Random(5)

    def text(n: int) -> str:
        return "".join(rng.choice("abcdefgh é中 ") for _ in range(n))

    shared, copy = text(150), text(300)
    return [None, "", "short", copy, copy, text(200) + shared + text(90), shared + text(100),
            text(50) + shared[:70] + text(50) + shared[60:], "a" * 500, "ab" * 200 + shared[-64:],
            text(500)]


@pytest.mark.parametrize("max_segments", [D.MAX_SEGMENTS, 1])
def test_repeats_go_to_the_byte(spark, max_segments, monkeypatch):
    monkeypatch.setattr(D.repeated_passages, "__defaults__", (D.LENGTH, max_segments))
    texts = passages()
    docs = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "doc_id long, text string")
    got = D.remove_repeats(docs, length=60).collect()
    assert {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in got} == removed(
        {i: (t or "").encode() for i, t in enumerate(texts)}, 60)


def test_two_stage_sorting_finds_what_counting_finds():
    rng = random.Random(3)
    for _ in range(300):
        length, letters = rng.choice([3, 5, 12]), rng.choice([b"ab", b"abc\0", b"a", bytes(range(256))])
        base = [bytes(rng.choice(letters) for _ in range(rng.randint(length, 40))) for _ in range(3)]
        texts = [b"".join(rng.choice(base)[rng.randint(0, 5):] for _ in range(3)) for _ in range(4)]
        texts = [t for t in texts if len(t) >= length] or [b"x" * length]
        firsts = [rng.randint(0, len(t) - length) for t in texts]
        lasts = [rng.randint(a, len(t) - length) for a, t in zip(firsts, texts, strict=True)]
        asked = list(zip(texts, firsts, lasts, strict=True))
        counts = Counter(t[i:i + length] for t, a, b in asked for i in range(a, b + 1))
        assert [g.tolist() for g in D.repeated_starts(texts, firsts, lasts, length)] == [
            [i for i in range(a, b + 1) if counts[t[i:i + length]] > 1] for t, a, b in asked]


def test_no_documents(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    assert D.remove_repeats(none).count() == 0
    assert N.near_duplicates(none).select(F.count("doc_id")).first()[0] == 0
