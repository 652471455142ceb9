"""Encoding, decoding and prefix counts against the tokenizers library."""

from __future__ import annotations

import os
import random

import pytest
from tokenizers import Tokenizer

from snaplake.llm import bpe as B
from snaplake.llm import token_counts as C

ODD = ["", "  ", " a", "a  b \n c", "\n\n x", "it's we'll I'D <|endoftext|> x<|endoftext|>", "a" * 3000,
       "²½ ٣ 中文字符 🙂🙂 é", " x　 y", "\x00\x01 \x7f", "a \x85b \x1cb \x1c b", "aaaa bbbb  " * 3]


@pytest.fixture(scope="module")
def path():
    return os.path.join(os.environ["TOKENIZER_DIR"], B.TOKENIZER_FILE)


@pytest.fixture(scope="module")
def library(path):
    return Tokenizer.from_file(path)


@pytest.fixture(scope="module")
def coder(path):
    with open(path, "rb") as f:
        return B.BytePairCoder(f.read())


def texts(n: int) -> list[str]:
    rng = random.Random(1)
    letters = "ab  \n\t'sreting.0123é中 \x1c\x85-_/<>AZ"
    return ODD + ["".join(rng.choice(letters) for _ in range(rng.randint(1, 60))) for _ in range(n)]


def test_ids_and_decoded_text_are_the_library_s(coder, library):
    for text in texts(600):
        ids = library.encode(text, add_special_tokens=False).ids
        assert coder.encode(text) == ids
        assert coder.decode(ids) == library.decode(ids, skip_special_tokens=False)


def test_plain_words_are_encoded_without_the_split_pattern(coder, library, monkeypatch):
    text = "plain wörter ænd слова 中文字符"
    monkeypatch.setattr(coder, "words", None)
    assert coder.encode(text) == library.encode(text, add_special_tokens=False).ids


def test_counts_of_every_prefix(coder, library):
    counter = C.TokenCounter(coder)
    for text in [t for t in texts(80) if len(t) < 100]:
        exact = [len(library.encode(text[:i], add_special_tokens=False).ids)
                 for i in range(len(text) + 1)]
        prefixes = C.PrefixCounts(counter, text)
        assert [prefixes.upto(i) for i in range(len(text) + 1)] == exact
        for budget in (0, 1, 3, 10):
            assert prefixes.fit(budget) == max(i for i, n in enumerate(exact) if n <= budget)


def test_one_endless_word_is_cut_in_linear_time(coder, library):
    counter = C.TokenCounter(coder)
    for text in ("abcde" * 40_000, "x " + "é" * 60_000 + "!", "=" * 90_000):
        prefixes = C.PrefixCounts(counter, text)
        for budget in (2, 500, 9_000):
            cut = prefixes.fit(budget)
            assert len(library.encode(text[:cut], add_special_tokens=False).ids) <= budget
            assert cut == len(text) or len(
                library.encode(text[:cut + 1], add_special_tokens=False).ids) > budget


def test_columns_are_replaced_and_others_carried(spark, library):
    rows = [(i, t, "kept") for i, t in enumerate([None, *texts(20)])]
    docs = spark.createDataFrame(rows, "n_tokens long, text string, other string")
    shared = B.share_tokenizer(spark)
    encoded = B.encode_texts(docs, shared)
    assert encoded.columns == ["n_tokens", "other", "token_ids"]
    assert {r.n_tokens: r.text for r in B.decode_texts(encoded, shared).collect()} == {
        i: t or "" for i, t, _ in rows}
    counted = C.with_token_counts(docs.withColumnRenamed("n_tokens", "id"), shared, limit=20).collect()
    for r in counted:
        text = rows[r.id][1] or ""
        n = len(library.encode(text, add_special_tokens=False).ids)
        assert (r.n_bytes, r.n_tokens, r.over_limit) == (len(text.encode()), n, n > 20)
    cut = C.truncate_texts(docs, shared, 5).collect()
    assert all(r.text is None or len(library.encode(r.text, add_special_tokens=False).ids) <= 5
               for r in cut)
