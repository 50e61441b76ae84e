"""Removal of passages that an earlier document already has.

A passage is a run of at least WINDOW words. Of every repeated window the
document with the smallest key keeps its words; all later ones lose them.

Suffix automata find the repeats. The reference is the corpus itself, which no
task can hold, so it is cut into small shards and texts go only to the shards
that can match them: the smallest ten-word fingerprint inside a window, its
anchor, is the same wherever the window occurs. Windows in a row with one
anchor form a stretch, and stretches whose anchor occurs in two documents go to
that anchor's shard, equal ones as one row. There they are streamed through the
automaton in order of first appearance. It yields their matching statistics,
the longest match ending at each word, and then takes up what was new.

Where an anchor has very many different stretches, such as around a line that
a third of all documents carry, no shard is built: single windows are then
matched by their hash in a join, which Spark can spread.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kiln.llm.tables import read_table
from kiln.session import new_work_dir

WINDOW = 50
ANCHOR = 10

#: Most windows in one stretch (bits of a long), and most stretches in one automaton.
STRETCH = 63
SHARD = 1_000

STRETCHES = "array<struct<anchor: bigint, stretch: bigint, start: int, windows: int>>"

MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def word_hashes(text: bytes) -> np.ndarray:
    return np.fromiter(map(xxhash.xxh3_64_intdigest, text.split()), np.uint64)


def run_hashes(words: np.ndarray, n: int) -> np.ndarray:
    """A hash of every run of ``n`` words."""
    count = len(words) - n + 1
    out = np.zeros(count, np.uint64)
    for k in range(n):
        out = (out ^ words[k : k + count]) * MULTIPLIER
        out ^= out >> np.uint64(32)
    return out


def stretches(text: bytes) -> list[tuple[int, int, int, int]]:
    """(anchor, stretch hash, first word, windows) of all stretches of a text."""
    words = word_hashes(text)
    windows = len(words) - WINDOW + 1
    if windows < 1:
        return []
    least, span, wanted = run_hashes(words, ANCHOR), 1, WINDOW - ANCHOR + 1
    while 2 * span <= wanted:
        least, span = np.minimum(least[:-span], least[span:]), 2 * span
    least = np.minimum(least[:windows], least[wanted - span : wanted - span + windows])
    edges = [0, *(np.flatnonzero(least[1:] != least[:-1]) + 1).tolist(), windows]
    out = []
    for a, b in zip(edges[:-1], edges[1:]):
        for start in range(a, b, STRETCH):
            n = min(STRETCH, b - start)
            out.append((int(least[a].view(np.int64)), xxhash.xxh3_64_intdigest(words[start : start + n + WINDOW - 1].tobytes()) - (1 << 63), start, n))
    return out


class SuffixAutomaton:
    """All substrings of the word sequences added so far."""

    def __init__(self) -> None:
        self.steps: list[dict[int, int]] = [{}]
        self.link = [-1]
        self.length = [0]

    def extend(self, last: int, word: int) -> int:
        steps, link, length = self.steps, self.link, self.length
        known = steps[last].get(word)
        if known is not None and length[known] == length[last] + 1:
            return known
        if known is None:
            new = len(steps)
            steps.append({})
            length.append(length[last] + 1)
            link.append(0)
            at = last
            while at >= 0 and word not in steps[at]:
                steps[at][word] = new
                at = link[at]
            if at < 0:
                return new
            known = steps[at][word]
            if length[known] == length[at] + 1:
                link[new] = known
                return new
        else:
            new, at = -1, last
        twin = len(steps)
        steps.append(dict(steps[known]))
        length.append(length[at] + 1)
        link.append(link[known])
        link[known] = twin
        while at >= 0 and steps[at].get(word) == known:
            steps[at][word] = twin
            at = link[at]
        if new < 0:
            return twin
        link[new] = twin
        return new

    def add(self, words: list[int]) -> None:
        last = 0
        for word in words:
            last = self.extend(last, word)

    def matching_statistics(self, words: list[int]) -> list[int]:
        """Length of the longest known run of words ending at each word."""
        steps, link, length = self.steps, self.link, self.length
        state = matched = 0
        out = []
        for word in words:
            while state and word not in steps[state]:
                state = link[state]
                matched = length[state]
            if word in steps[state]:
                state = steps[state][word]
                matched += 1
            out.append(matched)
        return out


def match_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For stretches sorted by anchor and first document: which of their windows an earlier document has, as bits."""
    anchor = first = None
    automaton, waiting = SuffixAutomaton(), []
    for batch in batches:
        masks = []
        for a, f, data in zip(batch["anchor"].to_pylist(), batch["first"].to_pylist(), batch["words"]):
            if a != anchor:
                automaton, waiting = SuffixAutomaton(), []
            elif f != first:
                for words in waiting:
                    automaton.add(words)
                waiting = []
            anchor, first = a, f
            words = np.frombuffer(data.as_py(), np.uint64).tolist()
            lengths = automaton.matching_statistics(words)[WINDOW - 1 :]
            masks.append(sum(1 << i for i, n in enumerate(lengths) if n >= WINDOW))
            if masks[-1] != (1 << len(lengths)) - 1:
                waiting.append(words)
        yield pa.RecordBatch.from_arrays([batch["anchor"], batch["stretch"], pa.array(masks, pa.int64())], names=["anchor", "stretch", "mask"])


def cut_stretches(texts: pa.Array) -> pa.Array:
    kind = pa.struct([("anchor", pa.int64()), ("stretch", pa.int64()), ("start", pa.int32()), ("windows", pa.int32())])
    rows = [stretches(t.as_py()) for t in texts]
    columns = list(zip(*(s for r in rows for s in r))) or [[], [], [], []]
    flat = pa.StructArray.from_arrays([pa.array(c, f.type) for c, f in zip(columns, kind)], fields=list(kind))
    return pa.ListArray.from_arrays(pa.array(np.cumsum([0, *map(len, rows)]), pa.int32()), flat)


def read_stretches(texts: pa.Array, places: pa.Array) -> pa.Array:
    """The word hashes of the stretches at the given places."""
    out = []
    for t, wanted in zip(texts, places):
        words = word_hashes(t.as_py())
        out.append([words[p["start"] : p["start"] + p["windows"] + WINDOW - 1].tobytes() for p in wanted.as_py()])
    return pa.array(out, pa.list_(pa.binary()))


def window_hashes(stretches: pa.Array) -> pa.Array:
    return pa.array([run_hashes(np.frombuffer(s.as_py(), np.uint64), WINDOW).view(np.int64) for s in stretches], pa.list_(pa.int64()))


def cut_out(texts: pa.Array, spans: pa.Array) -> pa.Array:
    """The words outside all removed windows, joined by single spaces."""
    kept, counts, removed = [], [], []
    for t, found in zip(texts, spans):
        words = (t.as_py() or b"").split()
        starts = np.zeros(len(words) + 1, np.int64)
        for s in found.as_py() or ():
            at = s["start"] + np.flatnonzero([s["mask"] >> i & 1 for i in range(s["windows"])])
            starts[at] += 1
            starts[np.minimum(at + WINDOW, len(words))] -= 1
        gone = np.cumsum(starts[:-1]) > 0
        kept.append(b" ".join([w for w, g in zip(words, gone.tolist()) if not g] if gone.any() else words))
        counts.append(len(words))
        removed.append(int(gone.sum()))
    return pa.StructArray.from_arrays([pa.array(kept, pa.binary()).cast(pa.string()), pa.array(counts, pa.int64()), pa.array(removed, pa.int64())], ["text", "words", "removed"])


def remove_repeats(df: DataFrame, text: str = "text", key: str = "doc_id") -> DataFrame:
    """Texts without the passages that a row with a smaller key has.

    One row per row of ``df``: the key, ``text`` (kept words joined by single
    spaces), ``n_words`` and ``n_removed``. NULL has no words. A NULL key comes
    neither before nor after any other, so its row stays whole. Rows that share
    a key don't remove one another's words.
    """
    spark = df.sparkSession
    folder = new_work_dir(spark, "repeats")
    body = F.col(text).cast("binary")
    rows = df.select(F.col(key).alias("key"), F.xxhash64(text).alias("version"), body.alias("text"))
    readable = rows.filter(F.col("key").isNotNull() & F.col("text").isNotNull())

    readable.select("key", "version", F.inline(F.arrow_udf(cut_stretches, STRETCHES)("text"))).write.parquet(f"{folder}/places")
    places = spark.read.parquet(f"{folder}/places")
    shared = places.groupBy("anchor").agg(F.min("key").alias("low"), F.max("key").alias("high")).filter("low < high").select("anchor")
    places.join(shared, "anchor").write.parquet(f"{folder}/shared")
    places = spark.read.parquet(f"{folder}/shared")

    firsts = places.groupBy("anchor", "stretch").agg(F.min(F.struct("key", "version", "start", "windows")).alias("first"))
    wanted = firsts.groupBy("first.key", "first.version").agg(F.collect_list(F.struct("anchor", "stretch", "first.start", "first.windows")).alias("places"))
    unique = readable.join(wanted, ["key", "version"])
    found = unique.select("key", "places", F.arrow_udf(read_stretches, "array<binary>")("text", "places").alias("words"))
    found.select(F.col("key").alias("first"), F.inline(F.arrays_zip("places", "words"))).select(
        "first", "places.anchor", "places.stretch", "words"
    ).write.parquet(f"{folder}/stretches")
    references = spark.read.parquet(f"{folder}/stretches")

    crowded = references.groupBy("anchor").count().filter(F.col("count") > SHARD).select("anchor")
    shards = references.join(crowded, "anchor", "left_anti").repartition("anchor").sortWithinPartitions("anchor", "first")
    masks = shards.mapInArrow(match_shards, "anchor long, stretch long, mask long")
    windows = references.join(crowded, "anchor").select("anchor", "stretch", "first", F.posexplode(F.arrow_udf(window_hashes, "array<bigint>")("words")).alias("place", "window"))
    earliest = windows.groupBy("window").agg(F.min("first").alias("earliest"), F.max("first").alias("latest")).filter("earliest < latest")
    spread = windows.join(earliest, "window").filter("earliest < first").groupBy("anchor", "stretch").agg(
        F.bit_or(F.call_function("shiftleft", F.lit(1).cast("long"), F.col("place"))).alias("mask")
    )
    # The first document to have a stretch loses the windows that the mask names; all later ones lose the whole stretch.
    owners = firsts.select("anchor", "stretch", F.col("first.key").alias("first"))
    known = owners.join(masks.union(spread).groupBy("anchor", "stretch").agg(F.bit_or("mask").alias("mask")), ["anchor", "stretch"], "left")
    everything = F.lit((1 << 63) - 1)
    lost = places.join(known, ["anchor", "stretch"]).withColumn("mask", F.when(F.col("key") > F.col("first"), everything).otherwise(F.coalesce("mask", F.lit(0))))
    spans = lost.filter("mask != 0").distinct().groupBy("key", "version").agg(F.collect_list(F.struct("start", "windows", "mask")).alias("spans"))
    result = rows.join(spans, ["key", "version"], "left").select("key", F.arrow_udf(cut_out, "struct<text: string, words: bigint, removed: bigint>")("text", "spans").alias("cut"))
    return result.select(F.col("key").alias(key), "cut.text", F.col("cut.words").alias("n_words"), F.col("cut.removed").alias("n_removed"))


def deduplicated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """``documents`` without passages of 50 or more words that a document with a smaller id has.

    One row per document: doc_id, n_words, n_removed and kept_sha256, the
    digest of the kept words joined by single spaces.
    """
    kept = remove_repeats(read_table(spark, folder, "documents"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))
