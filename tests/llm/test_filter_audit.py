"""Filter interactions against running every order of the filters one after the other."""

from __future__ import annotations

import random
import re
from itertools import permutations

from snaplake.llm import filter_audit as A


def test_merged_lists_count_every_id_once():
    rng = random.Random(1)
    for _ in range(300):
        lists = [sorted(rng.sample(range(rng.choice([5, 60, 400])), rng.randint(0, 5))) for _ in range(rng.randint(0, 5))]
        lists.append(list(range(rng.randint(0, 50), 50)))
        assert A.union_size(lists) == len(set().union(*lists))
    ids = list(range(0, 1000, 3))
    assert all(A.gallop(ids, s, b) == max(s, -(-b // 3)) for s in (0, 7, 300) for b in range(21, 998, 7) if b > 3 * s)


def failing(rows: list[tuple], labels: dict) -> dict[str, dict[int, set[str]]]:
    """Failed filters by part and document, worked out one document at a time."""
    first: dict[str, int] = {}
    for doc_id, text, *_ in rows:
        if doc_id is not None:
            first[text or ""] = min(first.get(text or "", doc_id), doc_id)
    parts: dict[str, dict[int, set[str]]] = {}
    for doc_id, text, source, _ in rows:
        if doc_id is None:
            continue
        text = text or ""
        words = [w for w in re.split("[ \t-\r]+", text) if w]
        fails = {f for f, failed in {
            "A": len(words) < 200, "B": 100 * len(set(words)) < 50 * len(words),
            "C": 100 * len(re.findall("[A-Z]", text)) > 2 * len(text),
            "D": bool(re.search(r"[#$%&*|]", text)), "E": first[text] < doc_id}.items() if failed}
        parts.setdefault(source or "", {}).setdefault(doc_id, set()).update(fails)
    return parts


def test_the_audit_equals_running_all_orders(spark):
    rng = random.Random(3)
    rows = []
    for i in range(160):
        words = [rng.choice(["one", "two", "Three", "#", "x" + str(rng.randint(0, 400)), "fö"])
                 if rng.random() < rng.choice([0.02, 0.9]) else "w" + str(rng.randint(0, 500))
                 for _ in range(rng.choice([0, 5, 199, 200, 260]))]
        rows.append((i * 5003, rng.choice([" ", "\n", " \t "]).join(words), rng.choice(["a", "a", "b", None]), i))
    rows += [(i * 5003 + 1, rows[i % 7][1], rng.choice(["a", "c"]), i) for i in range(60)]
    rows += [rows[3], (None, "no id", "a", 1), (7, None, None, 1), (8, "", "", 1), (9, "clean " * 3, "d", None)]
    labels = {r[0]: (rng.choice([0, 1, None]), rng.choice([0, 1])) for r in rows[::2] if r[0] is not None}

    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, part long").repartition(4)
    marks = spark.createDataFrame([(i, *v) for i, v in labels.items()] * 2, "doc_id long, quality int, toxic int")
    got = A.audit(A.failing_ids(A.document_failures(docs, marks)))
    expected = {}
    for part, documents in failing(rows, labels).items():
        taken = dict.fromkeys("ABCDE", 0)
        for order in map("".join, permutations("ABCDE")):
            left = set(documents)
            for step, f in enumerate(order, 1):
                hit = {d for d in left if f in documents[d]}
                left -= hit
                taken[f] += len(hit)
                expected[part, order, step] = [
                    len(left), len(hit), sum(f in fails for fails in documents.values()) - len(hit),
                    sum(fails == {f} for fails in documents.values()),
                    sum(labels.get(d, (0, 0))[0] == 1 for d in hit), sum(labels.get(d, (0, 0))[1] == 1 for d in hit)]
        for (name, order, step), counts in expected.items():
            if name == part:
                counts.append(taken[order[step - 1]])
    assert got.columns == ["part", "filter_order", "step", "kept", "removed", "redundant", "unique_fails",
                           "good_lost", "toxic_lost", "shapley"]
    rows = got.collect()
    assert len(rows) == len(expected)
    assert {tuple(r[:3]): list(r[3:]) for r in rows} == expected


def test_an_empty_corpus_has_no_parts(spark):
    docs = spark.createDataFrame([], "doc_id long, text string, source string")
    marks = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    assert A.audit(A.failing_ids(A.document_failures(docs, marks))).collect() == []
