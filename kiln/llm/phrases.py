"""Collocations: phrases whose words occur together more often than apart.

Counting and scoring work on streams of phrase counts. Tasks cut texts into
words, number the words they meet and count the runs of up to ``LONGEST`` words
by sorting; equal phrases of different tasks are then added up. The frequent
ones are read in two orders: in prefix order a phrase meets its first words, in
suffix order its last words. Merge joins that run through both streams in step
give each phrase the counts of its left and right parts, and each part the
count of its most frequent extension. No table of phrases is held in memory.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kiln.llm.tables import read_table

LONGEST = 3
LEAST_COUNT = 10
SCALE = 1_000_000
#: A phrase is left out when a longer one has at least this percentage of its occurrences.
COVERED = 50
BEST = 2000

#: Characters that end a piece of text; no phrase runs across them.
BREAKS = r"[.,;:!?\n\x0B\x0C\r]+"

#: Texts that a task cuts at once, words that it counts at once, and phrases that it returns at once.
TEXTS = 64
HELD = 1 << 20
RETURNED = 1 << 14


def words_of(texts: pa.Array) -> pa.Array:
    """All words of the texts in a row, lower-cased; a line feed stands at the end of every piece."""
    lowered = pc.ascii_lower(texts.cast(pa.large_string()).fill_null(""))
    marked = pc.replace_substring_regex(lowered, BREAKS, " \n ")
    ended = pc.binary_join_element_wise(pc.replace_substring(marked, "\t", " "), pa.scalar("\n", pa.large_string()), pa.scalar(" ", pa.large_string()))
    words = pc.split_pattern(ended, " ").flatten()
    return words.filter(pc.not_equal(words, ""))


def counted_runs(codes: np.ndarray, longest: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Distinct runs of 1 to ``longest`` codes, shortest first, and how often each occurs; negative codes break runs.

    A run of n codes is numbered by its first n - 1 codes, numbered before,
    and its last code, so every length takes one sort of whole numbers.
    """
    number, span = codes.astype(np.int64), int(codes.max(initial=0)) + 1
    for n in range(1, longest + 1):
        if n > 1:
            number = np.where((number[:-1] < 0) | (codes[n - 1 :] < 0), -1, number[:-1] * span + codes[n - 1 :])
        at = np.flatnonzero(number >= 0)
        if not len(at):
            return
        order = at[np.argsort(number[at], kind="stable")]
        starts = np.flatnonzero(np.diff(number[order], prepend=-1))
        counts = np.diff(starts, append=len(order))
        number[order] = np.repeat(np.arange(len(starts)), counts)
        yield codes[order[starts][:, None] + np.arange(n)], counts


def phrase_counts(df: DataFrame, text: str, group: str, longest: int) -> DataFrame:
    """How often each phrase of up to ``longest`` words occurs in each group: group, size (its words), phrase, count.

    The row of size 0 with an empty phrase counts all words of the group.
    """
    names = ["group", "size", "phrase", "count"]

    def rows(group: str, size: int, phrases: pa.Array, counts: np.ndarray) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.repeat(group, len(counts)), pa.repeat(pa.scalar(size, pa.int32()), len(counts)), phrases.cast(pa.string()), pa.array(counts)], names=names)

    def counted(group: str, held: list[pa.Array]) -> Iterator[pa.RecordBatch]:
        coded = pa.chunked_array(held).combine_chunks().dictionary_encode()
        words, codes = coded.dictionary, coded.indices.to_numpy()
        codes = np.where(codes == words.index("\n").as_py(), -1, codes)
        yield rows(group, 0, pa.array([""]), np.array([(codes >= 0).sum()]))
        for runs, counts in counted_runs(codes, longest):
            for a in range(0, len(runs), RETURNED):
                part = runs[a : a + RETURNED]
                phrases = pc.binary_join_element_wise(*(words.take(pa.array(c)) for c in part.T), pa.scalar(" ", pa.large_string()))
                yield rows(group, part.shape[1], phrases, counts[a : a + RETURNED])
        pa.default_memory_pool().release_unused()

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[str, list[pa.Array]] = {}
        for batch in batches:
            for group in pc.unique(batch["group"]).to_pylist():
                texts = batch.filter(pc.equal(batch["group"], group))["text"]
                for a in range(0, len(texts), TEXTS):
                    held.setdefault(group, []).append(words_of(texts.slice(a, TEXTS)))
                    if sum(map(len, held[group])) > HELD:
                        yield from counted(group, held.pop(group))
        for group in held:
            yield from counted(group, held[group])

    texts = df.select(F.coalesce(F.col(group).cast("string"), F.lit("und")).alias("group"), F.col(text).alias("text"))
    counts = texts.mapInArrow(count, "group string, size int, phrase string, count long")
    return counts.groupBy("group", "size", "phrase").agg(F.sum("count").alias("count"))


def collocations(df: DataFrame, text: str = "text", group: str = "lang", longest: int = LONGEST, least: int = LEAST_COUNT, covered: int = COVERED, best: int = BEST) -> DataFrame:
    """The ``best`` phrases of 2 to ``longest`` words in each group of texts, by how firmly their words hold together.

    Columns: ``group``, ``rank`` (from 1), ``phrase``, ``count``,
    ``left_count``, ``right_count``, ``group_words`` (all words of the group)
    and ``score``. A phrase is cut into two parts where its score, ``SCALE`` *
    count² / (left_count * right_count) rounded down, is lowest. Phrases that
    occur fewer than ``least`` times are left out, and those of which a longer
    one has at least ``covered`` percent of the occurrences.

    Texts are used whole, however long; NULL and empty texts have no words.
    Rows whose group is NULL form the group ``und``. Repeated rows count each
    time. An empty table has no phrases.
    """
    frequent = phrase_counts(df, text, group, longest).filter((F.col("count") >= least) | (F.col("size") == 0)).checkpoint()
    phrases = frequent.filter("size > 1").drop("size")
    left = F.call_function("substring_index", F.col("phrase"), F.lit(" "), F.col("cut"))
    cuts = (
        frequent.filter("size > 1").withColumn("cut", F.explode(F.sequence(F.lit(1), F.col("size") - 1)))
        .withColumn("left", left).withColumn("right", F.call_function("substring", F.col("phrase"), F.length("left") + 2))
    )
    by_prefix = frequent.select("group", F.col("phrase").alias("left"), F.col("count").alias("left_count")).hint("merge")
    by_suffix = frequent.select("group", F.col("phrase").alias("right"), F.col("count").alias("right_count")).hint("merge")
    whole = lambda name: F.col(name).cast("decimal(15,0)")
    score = F.call_function("div", F.lit(SCALE).cast("decimal(7,0)") * (whole("count") * whole("count")), whole("left_count") * whole("right_count"))
    scored = cuts.join(by_prefix, ["group", "left"]).join(by_suffix, ["group", "right"]).withColumn("score", score)
    lowest = scored.groupBy("group", "phrase", "count").agg(F.min(F.struct("score", "cut", "left_count", "right_count")).alias("low"))

    # the most frequent longer phrase is one word longer
    extended = cuts.filter("cut = size - 1").select("group", F.col("left").alias("phrase"), "count").union(
        cuts.filter("cut = 1").select("group", F.col("right").alias("phrase"), "count")
    )
    extensions = extended.groupBy("group", "phrase").agg(F.max("count").alias("longer")).hint("merge")
    free = lowest.join(extensions, ["group", "phrase"], "left").filter(F.coalesce(100 * F.col("longer") < covered * F.col("count"), F.lit(True)))
    order = [F.desc("low.score"), F.desc("count"), F.asc("phrase")]
    ranked = free.withColumn("rank", F.row_number().over(Window.partitionBy("group").orderBy(order))).filter(F.col("rank") <= best)
    totals = frequent.filter("size = 0").select("group", F.col("count").alias("group_words"))
    return ranked.join(totals, "group").select("group", "rank", "phrase", "count", "low.left_count", "low.right_count", "group_words", "low.score")


def document_collocations(spark: SparkSession, folder: str) -> DataFrame:
    """The 2,000 firmest phrases of two or three words in each language of ``documents``.

    One row per language and rank: lang, rank, phrase, a (occurrences), l and r
    (those of its two parts), n (all words of the language) and score.
    """
    found = collocations(read_table(spark, folder, "documents").select("text", "lang"))
    return found.select(
        F.col("group").alias("lang"), F.col("rank").cast("long").alias("rank"), "phrase", F.col("count").alias("a"),
        F.col("left_count").alias("l"), F.col("right_count").alias("r"), F.col("group_words").alias("n"), "score",
    )
