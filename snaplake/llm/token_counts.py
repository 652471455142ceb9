"""Token counts of texts and of all their prefixes.

The prefix table of the BPE coder holds the exact number of tokens at every prefix of a word. With
the running sum over words it answers how many tokens any prefix of a text takes, and how much of
a text fits a budget, without encoding again.
"""

from __future__ import annotations

from bisect import bisect_right
from itertools import accumulate

import regex
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession

from snaplake.llm.bpe import (BytePairCoder, PieceMemory, coder, map_rows, pieces,
                                share_tokenizer)
from snaplake.sources.tables import read_table

TOKEN_LIMIT = 1024
# Words of one kind of character, apart from a space in front.
UNIFORM = regex.compile(r" ?(?:\p{L}+|\p{N}+|[^\s\p{L}\p{N}]+)")


class TokenCounter:
    """Counts tokens of whole texts, remembering words and pieces as the coder does."""

    def __init__(self, tokenizer: BytePairCoder):
        self.tokenizer = tokenizer
        self.by_word = PieceMemory(lambda word: tokenizer.prefixes(word)[2][-1])
        self.by_piece = PieceMemory(
            lambda piece: sum(map(self.by_word.__getitem__, tokenizer.words(piece))))

    def count(self, text: str) -> int:
        sections = self.tokenizer.sections(text)
        return len(sections) // 2 + sum(
            [sum(map(self.by_piece.__getitem__, pieces(s))) for s in sections[::2]])


class PrefixCounts:
    """Exact token counts of the prefixes of one text, in characters."""

    def __init__(self, counter: TokenCounter, text: str):
        self.counter, self.text = counter, text
        parts = []
        for i, section in enumerate(counter.tokenizer.sections(text)):
            parts += [(section, 1)] if i % 2 else [
                (p, counter.by_piece[p]) for p in pieces(section)]
        self.starts = [0, *accumulate(len(p) for p, _ in parts)]
        self.counts = [0, *accumulate(n for _, n in parts)]

    def upto(self, chars: int) -> int:
        """Tokens of the first ``chars`` characters; all of them if there are fewer.

        Whole pieces are summed; a piece that the end cuts, and blanks before it, are looked up in
        the prefix table of their own words.
        """
        chars = max(0, min(chars, len(self.text)))
        i = bisect_right(self.starts, chars) - 1
        if self.starts[i] == chars and not self.text[chars - 1:chars].isspace():
            return self.counts[i]
        while i and self.text[self.starts[i] - 1].isspace():
            i -= 1
        tail = self.text[self.starts[i]:chars]
        return self.counts[i] + self.counter.count(tail)

    def fit(self, budget: int) -> int:
        """The most characters that take no more than ``budget`` tokens."""
        i = bisect_right(self.counts, budget) - 1
        if i == len(self.counts) - 1:
            return len(self.text)
        tokenizer, start, count = self.counter.tokenizer, self.starts[i], self.counts[i]
        piece = self.text[start:self.starts[i + 1]]
        words = [piece] if piece in tokenizer.added else tokenizer.words(piece)
        ends = [start + n for n in accumulate(map(len, words))]
        before = accumulate(map(self.counter.count, words), initial=count)
        for word, end, held in reversed(list(zip(words, ends, before, strict=False))):
            whole = UNIFORM.fullmatch(word)
            # Cut anywhere after its first letter, such a word stays one word: its own table tells.
            table = tokenizer.prefixes(word)[2] if whole else []
            size = len(word.encode())
            for chars in range(end, end - len(word), -1):
                place = chars - end + len(word)
                inside = whole and place > word.startswith(" ")
                if (held + table[size] if inside else self.upto(chars)) <= budget:
                    return chars
                size -= len(word[place - 1].encode())
        return start


def counter(shared: Broadcast) -> TokenCounter:
    """The worker process's counter, kept for later tasks."""
    held = shared.value
    if "counter" not in held:
        held["counter"] = TokenCounter(coder(shared))
    return held["counter"]


def with_token_counts(docs: DataFrame, shared: Broadcast, text: str = "text",
                      limit: int = TOKEN_LIMIT) -> DataFrame:
    """``docs`` with the text replaced by n_bytes (UTF-8), n_tokens and over_limit.

    A null text counts as an empty one.
    """
    return map_rows(docs, shared, text, "n_bytes long, n_tokens long, over_limit boolean",
                    lambda _, t: _counts(counter(shared), t or "", limit))


def _counts(tokens: TokenCounter, text: str, limit: int) -> tuple[int, int, bool]:
    n = tokens.count(text)
    return len(text.encode()), n, n > limit


def truncate_texts(docs: DataFrame, shared: Broadcast, budget: int, text: str = "text") -> DataFrame:
    """``docs`` with each text cut to the longest beginning of at most ``budget`` tokens.

    Null texts stay null.
    """
    return map_rows(docs, shared, text, f"`{text}` string",
                    lambda _, t: (t and t[:PrefixCounts(counter(shared), t).fit(budget)],))


def run_token_counts(spark: SparkSession, root: str) -> DataFrame:
    """Length of every document in bytes and tokens, and whether it exceeds a training window."""
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    return with_token_counts(docs, share_tokenizer(spark))
