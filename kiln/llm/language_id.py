"""Language identification by prediction by partial matching.

Each language has a tree of byte contexts of up to two bytes with the counts
of the bytes that followed. A byte that its context has never seen escapes to
the next shorter context, without the bytes already ruled out, and at last to
all unseen bytes alike. So every tree is a proper distribution and gives a
text an exact code length in bits; the language with the shortest code wins.
The statistics are frozen after training and expanded into one table of code
lengths, which tasks read by array lookup.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kiln.llm.tables import read_table

#: At most about this many texts of each language are learned from.
TEXTS_PER_LANGUAGE = 10_000

#: Bytes scored at once.
SLICE = 1 << 20

UNDETERMINED = "und"


def grams(symbols: np.ndarray, width: int) -> np.ndarray:
    """Each symbol with its two predecessors as one number; a text starts after two zero symbols."""
    padded = np.concatenate([np.zeros(2, np.int64), symbols])
    return (padded[:-2] * width + padded[1:-1]) * width + padded[2:]


@dataclass
class ContextTrees:
    """Code lengths in bits of every symbol after every two symbols, by language."""

    languages: list[str]
    symbol_of: np.ndarray
    bits: np.ndarray

    @classmethod
    def from_counts(cls, counts: dict[str, dict[int, int]]) -> ContextTrees:
        """Build from counts of three-byte numbers (base 256) by language. Symbol 0 stands for all unseen bytes."""
        languages = sorted(counts)
        seen = np.unique([g & 255 for by_gram in counts.values() for g in by_gram]).astype(np.int64)
        symbol_of = np.zeros(256, np.int64)
        symbol_of[seen] = np.arange(1, len(seen) + 1)
        width, unseen = len(seen) + 1, max(1, 256 - len(seen))
        bits = np.empty((len(languages), width**3), np.float32)
        for k, language in enumerate(languages):
            number = np.fromiter(counts[language], np.int64)
            n = np.zeros((width, width, width))
            np.add.at(n, (symbol_of[number >> 16], symbol_of[number >> 8 & 255], symbol_of[number & 255]), np.fromiter(counts[language].values(), float))
            chance = np.full(width, 1 / 256)
            chance[0] = unseen / 256
            for table in (n.sum((0, 1)), n.sum(0), n):
                chance = refine(table, chance)
            chance[..., 0] /= unseen
            bits[k] = -np.log2(chance).ravel()
        return cls(languages, symbol_of, bits)

    def code_lengths(self, text: bytes) -> np.ndarray:
        """Bits that each language needs for the text."""
        total = np.zeros(len(self.languages))
        width = int(self.symbol_of.max()) + 1
        for start in range(0, len(text), SLICE):
            before = min(start, 2)
            at = grams(self.symbol_of[np.frombuffer(text[start - before : start + SLICE], np.uint8)], width)[before:]
            total += [b[at].sum(dtype=float) for b in self.bits]
        return total


def refine(counts: np.ndarray, shorter: np.ndarray) -> np.ndarray:
    """Chances after a longer context, from its counts and the chances after the context without its first symbol."""
    shorter = np.broadcast_to(shorter, counts.shape)
    met = counts > 0
    total, kinds = counts.sum(-1, keepdims=True), met.sum(-1, keepdims=True)
    left = np.where(met, 0, shorter)
    open_mass = left.sum(-1, keepdims=True)
    escape = np.where(open_mass > 0, kinds, 0)
    out = (counts + escape * left / np.where(open_mass > 0, open_mass, 1)) / np.maximum(total + escape, 1)
    return np.where(total > 0, out, shorter)


def count_grams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        by_language: dict[str, list[bytes]] = {}
        for language, text in zip(batch["language"].to_pylist(), batch["text"]):
            by_language.setdefault(language, []).append(text.as_py())
        for language, texts in by_language.items():
            found = [np.unique(grams(np.frombuffer(t, np.uint8).astype(np.int64), 256), return_counts=True) for t in texts]
            number, place = np.unique(np.concatenate([f[0] for f in found]), return_inverse=True)
            n = np.bincount(place, np.concatenate([f[1] for f in found])).astype(np.int64)
            yield pa.RecordBatch.from_arrays([pa.array([language] * len(number)), pa.array(number), pa.array(n)], names=["language", "gram", "n"])


def train(df: DataFrame, text: str = "text", language: str = "lang", per_language: int = TEXTS_PER_LANGUAGE) -> ContextTrees:
    """Learn context trees from the rows that have a text and a language.

    At most about ``per_language`` texts of each language, chosen by a hash of
    the text, are read. Only sums by language and three bytes reach the driver.
    """
    rows = df.select(F.col(language).cast("string").alias("language"), F.col(text).alias("text")).dropna()
    sizes = {r["language"]: r["count"] for r in rows.groupBy("language").count().collect()}
    if not sizes:
        return ContextTrees([], np.zeros(256, np.int64), np.empty((0, 1), np.float32))
    share = F.coalesce(*[F.when(F.col("language") == k, F.lit(min(1.0, per_language / n))) for k, n in sizes.items()])
    chosen = rows.filter(F.pmod(F.xxhash64("text"), F.lit(1_000_000)) < share * 1_000_000)
    counted = (
        chosen.select("language", F.col("text").cast("binary").alias("text"))
        .mapInArrow(count_grams, "language string, gram long, n long")
        .groupBy("language", "gram")
        .agg(F.sum("n").alias("n"))
        .toArrow()
    )
    counts: dict[str, dict[int, int]] = {}
    for name, gram, n in zip(*(counted[c].to_pylist() for c in ("language", "gram", "n"))):
        counts.setdefault(name, {})[gram] = n
    return ContextTrees.from_counts(counts)


def identify(df: DataFrame, trees: ContextTrees, text: str = "text") -> DataFrame:
    """Add ``lang_pred``, ``score`` and ``bits_per_byte``, replacing columns of these names.

    A text that is NULL or has no letter, and any text when no language was
    learned, is ``und`` with score 0. The score is the chance of the predicted
    language when all are equally likely beforehand; the first in the alphabet
    wins a tie. ``bits_per_byte`` is the code length in that language, NULL for
    ``und``; from 8 on, the language describes the text no better than chance.
    """
    shared = df.sparkSession.sparkContext.broadcast(trees)

    @F.arrow_udf("struct<language: string, score: double, bits: double>")
    def predicted(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        model = shared.value
        for texts in batches:
            names, scores, rates = [], [], []
            for t in texts:
                body = t.as_py() or b""
                bits = model.code_lengths(body)
                best = int(bits.argmin())
                names.append(model.languages[best])
                scores.append(float(1 / np.exp2(np.maximum(bits[best] - bits, -1000)).sum()))
                rates.append(float(bits[best]) / max(1, len(body)))
            yield pa.StructArray.from_arrays([pa.array(names, pa.string()), pa.array(scores, pa.float64()), pa.array(rates, pa.float64())], ["language", "score", "bits"])

    if not trees.languages:
        return df.withColumns({"lang_pred": F.lit(UNDETERMINED), "score": F.lit(0.0), "bits_per_byte": F.lit(None).cast("double")})
    has_letter = F.coalesce(F.col(text).rlike(r"\p{L}"), F.lit(False))
    guess = "_guess_" + "_".join(df.columns)
    return (
        df.withColumn(guess, predicted(F.col(text).cast("binary")))
        .withColumns({
            "lang_pred": F.when(has_letter, F.col(guess)["language"]).otherwise(UNDETERMINED),
            "score": F.when(has_letter, F.col(guess)["score"]).otherwise(0.0),
            "bits_per_byte": F.when(has_letter, F.col(guess)["bits"]),
        })
        .drop(guess)
    )


def third(key: Column) -> Column:
    """0, 1 or 2 by the CRC-32 of a key written as text; NULL for NULL."""
    return F.crc32(key.cast("string").cast("binary")) % 3


def language_predictions(spark: SparkSession, folder: str) -> DataFrame:
    """Predict the language of every text of ``documents``.

    The trees learn from labelled documents outside the held-out third (CRC-32
    of doc_id mod 3 is 1). One row per document: doc_id, held_out, lang_pred,
    score. A document without an id is neither learned from nor held out.
    """
    documents = read_table(spark, folder, "documents")
    trees = train(documents.filter(third(F.col("doc_id")) != 1))
    rows = documents.select("doc_id", F.coalesce(third(F.col("doc_id")) == 1, F.lit(False)).alias("held_out"), "text")
    return identify(rows, trees).select("doc_id", "held_out", "lang_pred", "score")
