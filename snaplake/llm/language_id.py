"""Language identification by prediction by partial matching.

Each language has a tree of byte contexts of up to three bytes with counts of what followed. The
cost of a byte is its code length in bits after the longest context known; if the byte never
followed it, an escape is paid and the next shorter context is asked, down to a uniform guess. A
text has the language that codes it shortest.

The statistics are frozen after training, so all costs are worked out once into a table. Scoring a
text takes two look-ups per byte, whatever the number of languages.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from snaplake.sources.tables import read_table

ORDER = 3
# The models are fitted to so many texts per language, of so many characters at most.
SAMPLE_TEXTS = 400
SAMPLE_CHARS = 20_000
# Contexts met less often than this tell too little to keep.
MIN_CONTEXT = 4
UNKNOWN = "und"
FOLDS = 5
# What stands before the first byte of a text.
START = b"\n" * ORDER
CHUNK = 1_000_000


class LanguageModel:
    """Code lengths of every known byte after every known context, for all languages at once."""

    def __init__(self, samples: dict[str, list[str]]):
        self.languages = sorted(samples)
        corpora = [b"".join(START + t.encode("utf-8", "replace") for t in samples[name])
                   for name in self.languages]
        seen = np.unique(np.frombuffer(b"".join(corpora) + START, dtype=np.uint8))
        # Bytes never met in training share the last class.
        self.size = size = len(seen) + 1
        self.classes = np.full(256, size - 1, dtype=np.int32)
        self.classes[seen] = np.arange(len(seen))
        texts = [self.classes[np.frombuffer(c, dtype=np.uint8)].astype(np.int64) for c in corpora]

        # costs[state, byte class, language]; state 0 is the empty context before any statistics.
        costs = np.full((1, size, len(texts)), 8.0, dtype=np.float32)
        states = np.zeros(1, dtype=np.int32)
        for order in range(ORDER + 1 if texts else 0):
            costs, states = self._deepen(texts, order, costs, states)
        self.costs, self.states = costs, states

    def _deepen(self, texts: list[np.ndarray], order: int, costs: np.ndarray,
                states: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Add the contexts of one more byte.

        ``states`` maps every context of the order below, as a number in base ``size``, to its row in
        ``costs``; the result does so for this order. Unknown contexts keep the row of their end.
        """
        size, followers = self.size, []
        for text in texts:
            codes = np.zeros(len(text) - order, dtype=np.int64)
            for i in range(order + 1):
                codes = codes * size + text[i:len(text) - order + i]
            followers.append(np.unique(codes, return_counts=True))
        known = []
        for codes, counts in followers:
            contexts, at = np.unique(codes // size, return_inverse=True)
            known.append(contexts[np.bincount(at, counts) >= MIN_CONTEXT])
        contexts = np.unique(np.concatenate(known))
        deeper = np.tile(states, size) if order else states.copy()
        added = costs[deeper[contexts]].copy()
        for language, (codes, counts) in enumerate(followers):
            at = np.searchsorted(contexts, codes // size)
            held = (at < len(contexts)) & (contexts[np.minimum(at, len(contexts) - 1)] == codes // size)
            at, following, n = at[held], codes[held] % size, counts[held]
            total = np.bincount(at, n, len(contexts)) + np.bincount(at, minlength=len(contexts))
            distinct = np.bincount(at, minlength=len(contexts))
            met = distinct > 0
            added[met, :, language] += np.log2(total[met] / distinct[met])[:, None]
            added[at, following, language] = np.log2(total[at] / n)
        deeper[contexts] = len(costs) + np.arange(len(contexts), dtype=np.int32)
        return np.concatenate([costs, added]), deeper

    def code_lengths(self, text: str) -> np.ndarray:
        """Bits that each language takes to code a text."""
        data, size = START + text.encode("utf-8", "replace"), self.size
        bits = np.zeros(len(self.languages))
        for start in range(0, len(data) - ORDER, CHUNK):
            part = self.classes[np.frombuffer(data[start:start + CHUNK + ORDER], dtype=np.uint8)]
            context = (part[:-3] * size + part[1:-2]) * size + part[2:-1]
            bits += self.costs[self.states[context], part[3:]].sum(axis=0, dtype=np.float64)
        return bits

    def identify(self, text: str | None) -> tuple[str, float]:
        """Language and its share of the probability, all languages being equally likely before.

        A text that is null or has no letter has the language ``und`` and score 0.
        """
        if not text or not self.languages or not any(map(str.isalpha, text)):
            return UNKNOWN, 0.0
        bits = self.code_lengths(text)
        best = int(bits.argmin())
        return self.languages[best], float(1 / np.exp2(np.maximum(bits[best] - bits, -1000)).sum())


def fit(labelled: DataFrame, doc_id: str = "doc_id", text: str = "text",
        lang: str = "lang") -> LanguageModel:
    """Fit a model to a bounded sample of labelled texts, the same in every run.

    Up to ``SAMPLE_TEXTS`` texts per language take part; of one longer than ``SAMPLE_CHARS``, so many
    characters from its middle do.
    """
    usable = labelled.where(F.col(lang).isNotNull() & F.col(text).isNotNull()).select(
        F.col(doc_id).alias("__id"), F.col(lang).alias("__lang"), F.xxhash64(doc_id).alias("__order"))
    order = Window.partitionBy("__lang").orderBy("__order", "__id")
    picked = usable.withColumn("__n", F.row_number().over(order)).where(
        F.col("__n") <= SAMPLE_TEXTS).select("__id").distinct()
    middle = F.greatest(F.lit(1), F.floor((F.char_length(text) - SAMPLE_CHARS) / 2)).cast("int")
    rows = (labelled.join(F.broadcast(picked), F.col(doc_id) == F.col("__id"))
            .where(F.col(lang).isNotNull() & F.col(text).isNotNull())
            .select(F.col(lang).alias("lang"),
                    F.substring(F.col(text), middle, F.lit(SAMPLE_CHARS)).alias("text")).collect())
    samples: dict[str, list[str]] = {}
    for row in sorted(rows):
        samples.setdefault(row.lang, []).append(row.text)
    return LanguageModel(samples)


def identify_languages(docs: DataFrame, model: LanguageModel, text: str = "text") -> DataFrame:
    """``docs`` with the text replaced by lang_pred and score; other columns are carried along."""
    carried = [c for c in docs.columns if c not in (text, "lang_pred", "score")]
    # The model's size depends on its sample alone.
    shared = docs.sparkSession.sparkContext.broadcast(
        {"languages": model.languages, "size": model.size, "classes": model.classes,
         "states": model.states, "costs": model.costs})

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fitted = LanguageModel.__new__(LanguageModel)
        fitted.__dict__.update(shared.value)
        for batch in batches:
            found = [fitted.identify(t.as_py()) for t in batch.column(0)]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[1:], pa.array([f[0] for f in found], pa.string()),
                 pa.array([f[1] for f in found], pa.float64())], [*carried, "lang_pred", "score"])

    schema = docs.select(*[F.col(f"`{c}`") for c in carried], F.lit("").alias("lang_pred"),
                         F.lit(0.0).alias("score")).schema
    return docs.select(F.col(f"`{text}`"), *[F.col(f"`{c}`") for c in carried]).mapInArrow(run, schema)


def run_language_id(spark: SparkSession, root: str) -> DataFrame:
    """Predicted language of every document; a fifth is held out from training to measure by.

    A document without doc_id isn't held out.
    """
    docs = read_table(spark, root, "documents")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % FOLDS == 0, F.lit(False))
    model = fit(docs.where(~held_out))
    return identify_languages(docs.select("doc_id", held_out.alias("held_out"), "text"), model)
