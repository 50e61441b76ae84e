"""Benchmark decontamination with suffix arrays of the training texts.

Every task builds suffix arrays over shards of its documents' words and
binary-searches every suffix of every benchmark item in them. That gives all
verbatim matches with their places and full lengths. Words that no item uses
are left out of the arrays first, since no match can contain them, so an array
holds only stretches that could match at all.

The documents are never shuffled. The benchmark goes to every task; a large one
goes in parts, one after the other, so that a task never holds two.
"""

from __future__ import annotations

import os
from bisect import bisect_left, bisect_right
from collections.abc import Callable, Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kiln.llm.tables import read_table

#: Consecutive words that make a match.
WINDOW = 10

#: Words in one suffix array, unless a single document has more.
SHARD_WORDS = 200_000

#: Most bytes of benchmark text sent to the tasks at once, unless a single item has more.
BENCHMARK_BYTES = 64 << 20

#: A to Z become lower case; of other ASCII only a to z and 0 to 9 stay; each byte of other characters stays.
WORD_BYTES = bytes(b + 32 if 0x41 <= b <= 0x5A else b if 0x30 <= b <= 0x39 or 0x61 <= b <= 0x7A or b >= 0x80 else 0x20 for b in range(256))

MATCHES = "struct<n_words: int, matches: array<struct<item_id: string, item_start: int, start: int, length: int>>>"


def words(text: str | None) -> list[bytes]:
    return (text or "").encode().translate(WORD_BYTES).split()


class Benchmark:
    """Items as word numbers; 0 is any word that no item uses."""

    def __init__(self, items: list[tuple[str | None, str | None]], window: int = WINDOW):
        self.numbers: dict[bytes, int] = {}
        self.items = []
        for item_id, text in items:
            if found := words(text):
                numbers = [self.numbers.setdefault(w, len(self.numbers) + 1) for w in found]
                self.items.append((item_id, np.array(numbers, ">u4").tobytes(), min(window, len(numbers))))
        self.shortest = min((n for _, _, n in self.items), default=0)
        #: Bytes of a suffix that a search compares; longer matches are read on from there.
        self.deepest = 4 * max((n for _, _, n in self.items), default=0)


class Shard:
    """Stretches of known words from some documents, and their suffix array."""

    def __init__(self, benchmark: Benchmark):
        self.benchmark = benchmark
        self.parts: list[np.ndarray] = []
        self.places: list[np.ndarray] = []
        self.size = 0

    def add(self, row: int, numbers: np.ndarray) -> None:
        """Keep the runs of known words that are as long as the shortest window."""
        edges = np.flatnonzero(np.diff(np.concatenate([[False], numbers > 0, [False]]).astype(np.int8)))
        for start, end in edges.reshape(-1, 2):
            if end - start >= self.benchmark.shortest:
                self.parts += [numbers[start:end], np.zeros(1, np.int64)]
                self.places.append(np.stack([np.full(end - start + 1, row), np.arange(start, end + 1)]))
                self.size += end - start + 1

    def search(self) -> Iterator[tuple[int, tuple]]:
        """(row, match) for each verbatim match that can't be extended to either side."""
        if not self.parts:
            return
        text = np.concatenate(self.parts).astype(">u4").tobytes()
        places = np.concatenate(self.places, axis=1)
        depth = self.benchmark.deepest
        order = sorted(range(self.size), key=lambda i: text[4 * i : 4 * i + depth])
        for item_id, item, window in self.benchmark.items:
            for j in range(0, len(item) - 4 * window + 4, 4):
                wanted = item[j : j + 4 * window]
                key = lambda i: text[4 * i : 4 * i + len(wanted)]
                low = bisect_left(order, wanted, key=key)
                for i in order[low : bisect_right(order, wanted, lo=low, key=key)]:
                    if j and i and text[4 * i - 4 : 4 * i] == item[j - 4 : j]:
                        continue
                    rest = item[j:]
                    length = len(wanted)
                    while length < len(rest) and text[4 * i + length : 4 * i + length + 4] == rest[length : length + 4]:
                        length += 4
                    row, start = places[:, i].tolist()
                    yield row, (item_id, j // 4, start, length // 4)


def benchmark_parts(items: DataFrame) -> Iterator[list[tuple[str | None, str | None]]]:
    """The items (id, text) in order, in parts of at most BENCHMARK_BYTES."""
    if (items.agg(F.sum(F.octet_length("item"))).first()[0] or 0) <= BENCHMARK_BYTES:
        yield [tuple(r) for r in items.collect()]
        return
    part, size = [], 0
    for item_id, text in items.toLocalIterator():
        more = len((text or "").encode())
        if part and size + more > BENCHMARK_BYTES:
            yield part
            part, size = [], 0
        part.append((item_id, text))
        size += more
    yield part


def find_matches(df: DataFrame, benchmark: DataFrame, text: str = "text", item_id: str = "item_id", item_text: str = "text",
                 window: int = WINDOW, out: str = "contamination") -> DataFrame:
    """Add column ``out``: the number of words and all longest verbatim matches with benchmark items.

    A match is at least ``window`` words long, or the whole of a shorter item.
    Positions count words from 0. NULL and wordless texts match nothing; items
    that repeat are each reported. A column already named ``out`` is replaced.
    Between the parts of a large benchmark, ``df`` is checkpointed.
    """
    items = benchmark.select(F.col(item_id).cast("string").alias("id"), F.col(item_text).alias("item"))
    more = "_more_" + "_".join(df.columns)
    found = None
    for part in benchmark_parts(items):
        matched = matcher(df.sparkSession.sparkContext.broadcast(Benchmark(part, window)))
        if found is None:
            found = df.withColumn(out, matched(F.col(text)))
        else:
            both = F.concat(F.col(out)["matches"], F.col(more)["matches"])
            found = found.checkpoint().withColumn(more, matched(F.col(text))).withColumn(out, F.col(out).withField("matches", both)).drop(more)
    return found


def matcher(shared: Broadcast[Benchmark]) -> Callable[[Column], Column]:
    """A function of a text column that gives its matches with the benchmark."""

    @F.arrow_udf(MATCHES)
    def matched(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        known = shared.value
        for texts in batches:
            counts, found = [], [[] for _ in texts]
            shard = Shard(known)
            for row, t in enumerate(texts):
                own = words(t.as_py())
                counts.append(len(own))
                shard.add(row, np.fromiter(map(known.numbers.get, own, repeat(0)), np.int64, len(own)))
                if shard.size > SHARD_WORDS or row == len(texts) - 1:
                    for at, match in shard.search():
                        found[at].append(match)
                    shard = Shard(known)
            rows = [{"n_words": n, "matches": [dict(zip(("item_id", "item_start", "start", "length"), m)) for m in f]} for n, f in zip(counts, found)]
            yield pa.array(rows, matched_type)

    i32 = pa.int32()
    match = pa.struct([("item_id", pa.string()), ("item_start", i32), ("start", i32), ("length", i32)])
    matched_type = pa.struct([("n_words", i32), ("matches", pa.list_(match))])
    return matched


def remove_contaminated(df: DataFrame, benchmark: DataFrame, text: str = "text") -> DataFrame:
    """The rows of ``df`` whose text shares no window with any benchmark item."""
    out = "_contamination_" + "_".join(df.columns)
    return find_matches(df, benchmark, text, out=out).filter(F.size(F.col(out)["matches"]) == 0).drop(out)


def contaminated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents repeat ten or more words of a benchmark item, and which items.

    One row per row of ``documents``: doc_id, n_words, n_hit (words inside any
    match), n_items, items_sha256 (of the sorted ids of these items joined by
    commas), contaminated, and the matches themselves. An item without an id
    marks words but is not listed.
    """
    documents = read_table(spark, folder, "documents").select("doc_id", "text")
    benchmark = spark.read.parquet(os.path.join(folder, "benchmark.parquet"))
    found = find_matches(documents, benchmark).select("doc_id", "contamination.*")
    hit = F.flatten(F.transform("matches", lambda m: F.sequence(m["start"], m["start"] + m["length"] - 1)))
    items = F.array_sort(F.array_distinct(F.filter(F.transform("matches", lambda m: m["item_id"]), lambda i: i.isNotNull())))
    return found.select(
        "doc_id",
        F.col("n_words").cast("long").alias("n_words"),
        F.size(F.array_distinct(hit)).cast("long").alias("n_hit"),
        F.size(items).cast("long").alias("n_items"),
        F.sha2(F.array_join(items, ","), 256).alias("items_sha256"),
        (F.size("matches") > 0).alias("contaminated"),
        "matches",
    )
