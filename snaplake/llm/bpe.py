"""Byte-level BPE by dynamic programming over prefixes.

Every prefix of a text has exactly one BPE encoding, and its last token fixes the rest: take that
token off and what remains is again the encoding of a prefix. So one pass stores, for every prefix,
its last token and its number of tokens. A token that ends at a position qualifies if the last token
before it may stand next to it; an automaton over the vocabulary lists the tokens that end there.
Following the stored tokens back from the end gives the exact ids, and any prefix is answered
without encoding it again.

Whether two tokens may be neighbours depends on them alone: merging their joined text must never
cross the boundary. Time grows with the length of a text, also for one endless word.

Texts are split as the tokenizer file asks before merging. Words recur, so each worker process
keeps a bounded memory of pieces it has met.
"""

from __future__ import annotations

import json
import os
from collections.abc import Callable, Iterator
from hashlib import sha256
from itertools import chain

import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from snaplake.sources.tables import read_table

# How byte-level tokenizers split text into words before merging.
WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
TOKENIZER_FILE = "byte_bpe_50k.json"
# Results a worker remembers for each use, by word or piece; twice as many where one memory serves both.
# Some 150 MB in all.
REMEMBERED = 300_000
NEVER = 1 << 60
# Rows computed before their results are handed on.
ROWS = 1_000


def byte_letters() -> list[str]:
    """The printable character that stands for each byte in the vocabulary file.

    Visible Latin-1 characters stand for themselves, the other bytes for characters from 256 on.
    """
    visible = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = [b for b in range(256) if b not in visible]
    return [chr(b if b in visible else 256 + hidden.index(b)) for b in range(256)]


class BytePairCoder:
    """Encodes, counts and decodes with a tokenizer file's vocabulary, merges and added tokens."""

    def __init__(self, file: bytes):
        import ahocorasick
        import regex

        settings = json.loads(file)
        model = settings["model"]
        letters = byte_letters()
        self.to_letters = {b: letters[b] for b in range(256)}
        byte_of = {c: b for b, c in enumerate(letters)}
        merges = [m.split(" ") if isinstance(m, str) else m for m in model["merges"]]
        ids = model["vocab"]
        self.merged = {(ids[a], ids[b]): rank for rank, (a, b) in enumerate(merges)}
        # How each token comes about: its left and right part, and when they merge.
        self.parts = {}
        for rank, (a, b) in enumerate(merges):
            self.parts.setdefault(ids[a + b], (ids[a], ids[b], rank))
        self.automaton = ahocorasick.Automaton()
        for token, i in ids.items():
            # A longer token that no merge makes never comes out of an encoding.
            if len(token) == 1 or i in self.parts:
                self.automaton.add_word(token, (i, len(token)))
        self.automaton.make_automaton()
        self.words = regex.compile(WORD_PATTERN).findall
        self.added = added = {t["content"]: t["id"] for t in settings["added_tokens"]}
        token_bytes = {i: bytes(byte_of[c] for c in t) for t, i in ids.items()}
        token_bytes |= {i: t.encode() for t, i in added.items()}
        self.token_bytes = [token_bytes.get(i, b"") for i in range(max(token_bytes) + 1)]
        self.sizes = list(map(len, self.token_bytes))
        self.decimals = list(map(str, range(len(self.token_bytes))))
        self.specials = regex.compile("(" + "|".join(
            regex.escape(t) for t in sorted(added, key=len, reverse=True)) + ")") if added else None
        # Holds words too, each being a piece of its own.
        self.ids_by_piece = PieceMemory(self.encode_piece, 2 * REMEMBERED)
        self.edges: dict[tuple[int, bool], list[tuple[int, int]]] = {}
        self.neighbours: dict[tuple[int, int], bool] = {}

    def edge(self, token: int, right: bool) -> list[tuple[int, int]]:
        """The pieces at one edge of a token while it forms: (piece, rank of the merge ending it)."""
        found = self.edges.get((token, right))
        if found is None:
            found, end = [], NEVER
            piece = token
            while True:
                found.append((piece, end))
                if piece not in self.parts:
                    break
                left_part, right_part, end = self.parts[piece]
                piece = right_part if right else left_part
            found.reverse()
            self.edges[token, right] = found
        return found

    def may_follow(self, first: int, second: int) -> bool:
        """Whether an encoding can hold ``first`` and then ``second``.

        Both form on their own unless, at some moment, the pieces facing each other merge before
        either joins its own token. Equal merges happen from left to right.
        """
        left, right = self.edge(first, True), self.edge(second, False)
        i = j = 0
        apart = True
        while True:
            (a, a_ends), (b, b_ends) = left[i], right[j]
            rank = self.merged.get((a, b), NEVER)
            if rank < a_ends and rank <= b_ends and rank != NEVER:
                apart = False
                break
            if a_ends == b_ends == NEVER:
                break
            if a_ends <= b_ends:
                i += 1
            else:
                j += 1
        if len(self.neighbours) > 4 * REMEMBERED:
            self.neighbours.clear()
        self.neighbours[first, second] = apart
        return apart

    def prefixes(self, word: str) -> tuple[list[int], list[int], list[int]]:
        """Last token, its length and the token count of every prefix of one pre-split word.

        Prefixes are of the word's bytes; entry 0 stands for the empty one.
        """
        text = word.encode("utf-8").decode("latin-1").translate(self.to_letters)
        size = len(text) + 1
        last, length, count = [-1] * size, [0] * size, [0] * size
        neighbours = self.neighbours
        for end, (token, n) in self.automaton.iter(text):
            end += 1
            if last[end] >= 0:
                continue
            start = end - n
            if start:
                fits = neighbours.get((last[start], token))
                if fits is None:
                    fits = self.may_follow(last[start], token)
                if not fits:
                    continue
            last[end], length[end], count[end] = token, n, count[start] + 1
        return last, length, count

    def encode_word(self, word: str) -> tuple[int, ...]:
        """Ids of one pre-split word, from the last tokens of its prefixes as in ``prefixes``."""
        text = word.encode("utf-8").decode("latin-1").translate(self.to_letters)
        last = [-1] * len(text)
        neighbours = self.neighbours
        for end, (token, n) in self.automaton.iter(text):
            if last[end] >= 0:
                continue
            if n <= end:
                before = last[end - n]
                fits = neighbours.get((before, token))
                if fits is None:
                    fits = self.may_follow(before, token)
                if not fits:
                    continue
            last[end] = token
        ids, end, sizes = [], len(text) - 1, self.sizes
        while end >= 0:
            token = last[end]
            ids.append(token)
            end -= sizes[token]
        ids.reverse()
        return tuple(ids)

    def encode_piece(self, piece: str) -> tuple[int, ...]:
        """Ids of a piece as ``pieces`` cuts them."""
        # Letters, with or without a space in front, are one word. Most pieces are.
        if piece.removeprefix(" ").isalpha():
            return self.encode_word(piece)
        words = self.words(piece)
        if len(words) == 1:
            return self.encode_word(piece)
        return tuple(chain.from_iterable(map(self.ids_by_piece.__getitem__, words)))

    def sections(self, text: str) -> list[str]:
        """The text cut at added tokens, which stand at the odd places."""
        return self.specials.split(text) if self.specials else [text]

    def encode(self, text: str) -> list[int]:
        """Ids of a whole text; the added tokens' own strings give their ids."""
        ids = []
        for i, section in enumerate(self.sections(text)):
            if i % 2:
                ids.append(self.added[section])
            else:
                ids += chain.from_iterable(map(self.ids_by_piece.__getitem__, pieces(section)))
        return ids

    def decode(self, ids: list[int]) -> str:
        """The text of some ids; bytes that are no UTF-8 give the replacement character."""
        return b"".join(map(self.token_bytes.__getitem__, ids)).decode("utf-8", "replace")


def pieces(text: str) -> list[str]:
    """Cut a text before every space that a visible character follows.

    No word of the split pattern reaches across such a place, so pieces can be encoded apart. Most
    texts have single spaces only, where a plain split does.
    """
    parts = text.split(" ")
    first = parts[0]
    if "" not in parts and not any(map(str.isspace, {p[0] for p in parts})):
        return [first, *[" " + p for p in parts[1:]]]
    cut, held = [], first
    for part in parts[1:]:
        if part and not part[0].isspace():
            cut.append(held)
            held = " " + part
        else:
            held += " " + part
    return [*cut, held]


class PieceMemory(dict):
    """Results by piece of text. When full, forgets what was not asked for lately."""

    def __init__(self, compute: Callable[[str], object], room: int = REMEMBERED):
        super().__init__()
        self.compute = compute
        self.room = room
        self.older: dict[str, object] = {}

    def __missing__(self, piece: str) -> object:
        result = self.older.get(piece)
        if result is None:
            result = self.compute(piece)
        if len(self) >= self.room // 2:
            self.older = dict(self)
            self.clear()
        if len(piece) < 200:
            self[piece] = result
        return result


def share_tokenizer(spark: SparkSession, path: str | None = None) -> Broadcast:
    """Send a tokenizer file (a few MB, whatever the data) to the executors.

    ``path`` defaults to the byte-level BPE file in the folder ``TOKENIZER_DIR``.
    """
    path = path or os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    with open(path, "rb") as f:
        return spark.sparkContext.broadcast({"file": f.read()})


def coder(shared: Broadcast) -> BytePairCoder:
    """The worker process's coder, built when first asked for and kept for later tasks."""
    held = shared.value
    if "coder" not in held:
        held["coder"] = BytePairCoder(held["file"])
    return held["coder"]


def map_rows(docs: DataFrame, shared: Broadcast, column: str, schema: str,
             compute: Callable[[BytePairCoder, object], tuple]) -> DataFrame:
    """``docs`` with ``column`` replaced by the fields of ``schema``, computed row by row.

    Other columns are carried along unless the new fields have their names.
    """
    new = StructType.fromDDL(schema)
    carried = [c for c in docs.columns if c != column and c not in new.names]
    out = StructType([docs.schema[c] for c in carried] + new.fields)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = coder(shared)
        fields = to_arrow_schema(new)
        for batch in batches:
            values = batch.column(len(carried))
            for start in range(0, len(values), ROWS):
                rows = [compute(tokenizer, v) for v in values.slice(start, ROWS).to_pylist()]
                made = [pa.array(c, f.type) for c, f in zip(zip(*rows), fields, strict=True)]
                kept = [c.slice(start, ROWS) for c in batch.columns[:len(carried)]]
                yield pa.RecordBatch.from_arrays(kept + made, carried + new.names)

    return docs.select(*[F.col(f"`{c}`") for c in carried], F.col(f"`{column}`")).mapInArrow(run, out)


def encode_texts(docs: DataFrame, shared: Broadcast, text: str = "text") -> DataFrame:
    """``docs`` with the text replaced by its ``token_ids``; none for a null or empty text."""
    return map_rows(docs, shared, text, "token_ids array<int>",
                    lambda tokenizer, t: (tokenizer.encode(t or ""),))


def decode_texts(encoded: DataFrame, shared: Broadcast, text: str = "text") -> DataFrame:
    """``encoded`` with ``token_ids`` turned back into a text column named ``text``."""
    return map_rows(encoded, shared, "token_ids", f"`{text}` string",
                    lambda tokenizer, ids: (tokenizer.decode(ids or []),))


def _digests(tokenizer: BytePairCoder, text: str | None) -> tuple[int, str, str]:
    ids = tokenizer.encode(text or "")
    back = tokenizer.decode(ids)
    return (len(ids), sha256(",".join(map(tokenizer.decimals.__getitem__, ids)).encode()).hexdigest(),
            sha256(back.encode()).hexdigest())


def run_token_digests(spark: SparkSession, root: str) -> DataFrame:
    """Encode and decode every document: doc_id, n_tokens, and digests of ids and decoded text.

    Equal digests tell that two tokenized copies of a corpus agree without comparing the copies.
    """
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    return map_rows(docs, share_tokenizer(spark), "text",
                    "n_tokens long, ids_sha256 string, decoded_sha256 string", _digests)
