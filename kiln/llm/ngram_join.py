"""Set-similarity join on word n-grams by chosen paths.

Texts are sets of word five-grams; two texts are linked when their Jaccard
similarity is at least the threshold. In each run every set follows a path of
sampled tokens: the token that a random order of all tokens puts first. Sets
that share a token land in one bucket; a bucket that is still large is split on
the next sampled token, and small buckets are compared by brute force. A pair
at the threshold stays together with that probability at every split, which
fixes how many runs reach the target recall.

Copies of one text are a single node, so a thousand copies cost as much as
one. Buckets return one link per text, never pairs. A crowded bucket of texts
that are all alike can't be split by tokens; its connections are found block by
block through shared pivots (see ``linked_groups``).

Linked texts are always in one cluster, so the links of each text are counted
there: all pairs of a cluster are compared, block by block. That work grows with
the square of a cluster's size, so it is done only for those who ask for counts.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kiln.llm.components import components
from kiln.llm.linked_groups import connections, first_reached, sorted_groups
from kiln.llm.tables import read_table

WORDS = 5
THRESHOLD = 0.8
RECALL = 0.99

#: Sampled tokens in a path, and the bucket size from which the next one is used.
DEPTH = 3
SPLIT_ABOVE = 256

#: Most texts of a bucket that one task compares, and texts in one block of a cluster.
BLOCK = 1024

#: Tokens in this many texts of a bucket are counted by matrix products, so many tokens at a time.
FREQUENT = 32
COLUMNS = 2048

MULTIPLIERS = np.random.default_rng(7).integers(1, 1 << 63, 64, np.uint64) * np.uint64(2) + np.uint64(1)


def shingles(text: bytes, n: int = WORDS) -> np.ndarray:
    """Distinct hashes of the runs of ``n`` words; a shorter text is one run."""
    words = np.fromiter(map(xxhash.xxh3_64_intdigest, text.split()), np.uint64)
    n = min(n, len(words))
    if not n:
        return words
    count = len(words) - n + 1
    mixed = np.zeros(count, np.uint64)
    for k in range(n):
        mixed = (mixed ^ words[k : k + count]) * MULTIPLIERS[k]
        mixed ^= mixed >> np.uint64(29)
    return np.unique(mixed)


def sampled_tokens(tokens: np.ndarray, count: int) -> np.ndarray:
    """For each of ``count`` random orders of all tokens, the first token of the set."""
    first = np.full(count, np.iinfo(np.uint64).max)
    for start in range(0, len(tokens), 1 << 14):
        part = tokens[start : start + (1 << 14)]
        order = (part ^ MULTIPLIERS[:count, None]) * MULTIPLIERS[1 : count + 1, None]
        order ^= order >> np.uint64(32)
        first = np.minimum(first, (order * MULTIPLIERS[0]).min(axis=1))
    return first.view(np.int64)


def runs_needed(threshold: float, recall: float, depth: int) -> int:
    """Runs after which a pair at the threshold has met with probability ``recall``, when split ``depth`` times in each."""
    return math.ceil(math.log(1 - recall) / math.log(1 - threshold**depth))


def bucket_rows(paths: DataFrame, depth: int) -> DataFrame:
    """The bucket of each text in each run, where it has company: node, run, bucket and the number of texts there."""
    level = paths.withColumn("bucket", F.xxhash64("run", F.col("path")[0]))
    out = None
    for k in range(1, depth + 1):
        sizes = level.groupBy("bucket").agg(F.count("*").alias("texts")).filter("texts > 1")
        sized = level.join(sizes, "bucket")
        done = (sized if k == depth else sized.filter(F.col("texts") <= SPLIT_ABOVE)).select("node", "run", "bucket", "texts")
        out = done if out is None else out.union(done)
        if k < depth:
            level = sized.filter(F.col("texts") > SPLIT_ABOVE).drop("texts").withColumn("bucket", F.xxhash64("bucket", F.col("path")[k]))
    return out


def without_compared(met: DataFrame, runs: int) -> DataFrame:
    """The places of each node without buckets whose texts were all in one bucket of an earlier run, so their texts aren't moved again."""
    each = met.select("node", "buckets", F.explode("places").alias("place")).checkpoint()
    compared = F.lit(False)
    for r in range(runs - 1):
        least, most = F.min(F.col("buckets")[r]), F.max(F.col("buckets")[r])
        compared |= (F.min("place.run") > r) & (least == most) & (least != 0)
    fresh = each.groupBy("place.bucket").agg(compared.alias("compared")).filter("not compared")
    kept = each.join(fresh, F.col("place.bucket") == fresh["bucket"], "left_semi")
    return kept.groupBy("node").agg(F.first("buckets").alias("buckets"), F.collect_list("place").alias("places"))


def common_tokens(sets: list[np.ndarray]) -> np.ndarray:
    """How many tokens the first and the second of any two sets share, as a matrix.

    Tokens of few sets are counted pair by pair, tokens of many sets by matrix
    products over ``COLUMNS`` tokens at a time.
    """
    token = np.concatenate(sets)
    order = np.argsort(token, kind="stable")
    owner = np.repeat(np.arange(len(sets)), [len(s) for s in sets])[order]
    starts = np.flatnonzero(np.concatenate([[True], np.diff(token[order]) != 0]))
    owners = np.diff(np.append(starts, len(token)))
    shared = np.zeros((len(sets), len(sets)), np.float32)
    ends = np.repeat(starts + owners, owners)
    rare = np.flatnonzero(np.repeat((owners > 1) & (owners < FREQUENT), owners))
    for step in range(1, FREQUENT):
        rare = rare[rare + step < ends[rare]]
        np.add.at(shared, (owner[rare], owner[rare + step]), 1)
    shared += shared.T
    frequent = np.flatnonzero(owners >= FREQUENT)
    for start in range(0, len(frequent), COLUMNS):
        marks = np.zeros((len(sets), COLUMNS), np.float32)
        for column, place in enumerate(frequent[start : start + COLUMNS]):
            marks[owner[starts[place] : starts[place] + owners[place]], column] = 1
        shared += marks @ marks.T
    return shared


def connected_sets(sets: list[np.ndarray], threshold: float) -> np.ndarray:
    """For each set, the position of the first set that similar sets connect it to."""
    sizes, shared = np.array([len(s) for s in sets], np.float64), common_tokens(sets)
    return first_reached(len(sets), lambda i, others: shared[i, others] >= threshold * (sizes[i] + sizes[others] - shared[i, others]) - 1e-9)


def similar(sets: list[np.ndarray], threshold: float) -> np.ndarray:
    """Which sets are at or above the threshold, as a matrix."""
    sizes, shared = np.array([len(s) for s in sets], np.float64), common_tokens(sets)
    return shared >= threshold * (sizes[:, None] + sizes - shared) - 1e-9


def compare(group: pa.Table, threshold: float, n: int) -> np.ndarray:
    """For each text of one bucket, the first text that links connect it to.

    Two texts that shared a bucket in an earlier run were compared there.
    """
    run = group["run"][0].as_py()
    fresh = ~np.eye(len(group), dtype=bool)
    for earlier in np.array(group["buckets"].to_pylist(), np.int64)[:, :run].T:
        fresh &= (earlier[:, None] != earlier) | (earlier == 0)
    root = np.arange(len(group))
    if not fresh.any():
        return root
    alike = fresh & similar([shingles(t.as_py(), n) for t in group["text"]], threshold)
    while True:
        least = np.minimum(root, np.where(alike, root, len(root)).min(axis=1))
        if (least == root).all():
            return root
        root = least


def text_clusters(
    df: DataFrame, text: str = "text", key: str = "doc_id", n: int = WORDS, threshold: float = THRESHOLD, recall: float = RECALL, keep_texts: bool = False
) -> tuple[DataFrame, DataFrame]:
    """Clusters of near-duplicate texts, and the texts that they were found from.

    First: one row for each distinct text that has words.

    Columns: ``text_key`` (MD5 of the text), ``first_key`` (its smallest
    ``key``), ``copies`` and ``cluster`` (a text_key shared by all texts
    connected through links). Second: ``node`` (a text_key) and ``text`` in bytes
    of all texts that may have links, stored with ``keep_texts`` to be read again.
    """
    runs = runs_needed(threshold, recall, DEPTH)
    texts = df.select(F.md5(text).alias("text_key"), F.col(key).alias("key"), F.col(text).alias("text")).filter(F.col("text").rlike(r"[^ \t-\r]"))

    @F.arrow_udf("array<bigint>")
    def path_tokens(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for column in batches:
            yield pa.array([sampled_tokens(shingles(t.as_py(), n), runs * DEPTH) for t in column], pa.list_(pa.int64()))

    signed = texts.select("text_key", "key", path_tokens(F.col("text").cast("binary")).alias("tokens"))
    nodes = signed.groupBy("text_key").agg(F.min("key").alias("first_key"), F.count("*").alias("copies"), F.first("tokens").alias("tokens")).checkpoint()
    paths = nodes.select(
        F.col("text_key").alias("node"),
        F.posexplode(F.transform(F.sequence(F.lit(0), F.lit(runs - 1)), lambda r: F.slice("tokens", r * DEPTH + 1, DEPTH))).alias("run", "path"),
    )
    by_run = [F.coalesce(F.max(F.when(F.col("run") == r, F.col("bucket"))), F.lit(0)) for r in range(runs)]
    met = bucket_rows(paths, DEPTH).groupBy("node").agg(
        F.array(*by_run).alias("buckets"), F.collect_list(F.struct("run", "bucket", "texts")).alias("places")
    )
    places = without_compared(met, runs)
    firsts = nodes.select(F.col("text_key").alias("node"), F.col("first_key").alias("key")).join(places, "node").checkpoint()
    same_row = (F.col("t.text_key") == F.col("f.node")) & F.col("t.key").eqNullSafe(F.col("f.key"))
    met_texts = texts.alias("t").join(firsts.alias("f"), same_row).select("node", "buckets", "places", F.col("text").cast("binary").alias("text"))
    if keep_texts:
        met_texts = met_texts.checkpoint()

    def members(crowded: bool) -> DataFrame:
        """The texts to compare, once for each of their buckets of that kind."""
        kind = (lambda place: place["texts"] > BLOCK) if crowded else (lambda place: place["texts"] <= BLOCK)
        return met_texts.select("node", "buckets", "text", F.explode(F.filter("places", kind)).alias("place")).select("node", "buckets", "text", "place.run", "place.bucket")

    def compared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in sorted_groups(batches, "bucket"):
            names = group["node"].to_pylist()
            keep = sorted({name: i for i, name in enumerate(names)}.values())
            if len(keep) < 2:
                continue
            root = compare(group.take(keep), threshold, n)
            names = [names[i] for i in keep]
            linked = np.flatnonzero(root != np.arange(len(root))).tolist()
            if linked:
                yield pa.RecordBatch.from_arrays([pa.array([names[i] for i in linked]), pa.array([names[root[i]] for i in linked])], names=["node", "peer"])

    pairs = members(False).repartition("bucket").sortWithinPartitions("bucket").mapInArrow(compared, "node string, peer string").checkpoint()
    if not firsts.filter(F.exists("places", lambda place: place["texts"] > BLOCK)).isEmpty():
        groups = members(True).select(F.col("bucket").alias("group"), F.col("node").cast("binary").alias("node"), F.col("text").alias("content"))
        through = connections(groups, F.lit(1 / BLOCK), lambda contents: connected_sets([shingles(t, n) for t in contents], threshold))
        pairs = pairs.union(through.select(F.col("node").cast("string"), F.col("peer").cast("string")))
    clusters = components(pairs, "node", "peer").withColumnRenamed("node", "text_key")
    rows = nodes.drop("tokens").join(clusters, "text_key", "left").select("text_key", "first_key", "copies", F.coalesce("root", "text_key").alias("cluster"))
    return rows, met_texts.select("node", "text")


def linked_texts(df: DataFrame, text: str = "text", key: str = "doc_id", n: int = WORDS, threshold: float = THRESHOLD, recall: float = RECALL) -> DataFrame:
    """The rows of ``text_clusters`` with ``links``: the other distinct texts of the cluster at or above the threshold.

    A cluster is dealt to blocks of about ``BLOCK`` texts, and one task compares
    two of them, or one with itself.
    """
    clusters, texts = text_clusters(df, text, key, n, threshold, recall, keep_texts=True)
    clusters = clusters.checkpoint()
    sizes = clusters.groupBy("cluster").agg(F.count("*").alias("texts")).filter("texts > 1")
    blocks = F.ceil(F.col("texts") / BLOCK).cast("int")
    placed = clusters.join(sizes, "cluster").select(
        F.col("text_key").alias("node"), "cluster", blocks.alias("blocks"), F.pmod(F.xxhash64("text_key"), blocks).cast("int").alias("block")
    )
    dealt = placed.join(texts, "node").withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    pair = F.least("block", "other"), F.greatest("block", "other")
    tasks = dealt.select(F.xxhash64("cluster", *pair).alias("task"), "node", "text", "block", "other")

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in sorted_groups(batches, "task"):
            group = group.take(sorted({name: i for i, name in enumerate(group["node"].to_pylist())}.values()))
            block, other = group["block"].to_numpy(), group["other"].to_numpy()
            alike = similar([shingles(t.as_py(), n) for t in group["text"]], threshold)
            if block[0] == other[0]:
                np.fill_diagonal(alike, False)
            else:
                alike &= block[:, None] != block
            yield pa.RecordBatch.from_arrays([group["node"].combine_chunks(), pa.array(alike.sum(axis=1))], names=["text_key", "links"])

    found = tasks.repartition("task").sortWithinPartitions("task").mapInArrow(counted, "text_key string, links long")
    counts = found.groupBy("text_key").agg(F.sum("links").alias("links"))
    return clusters.join(counts, "text_key", "left").withColumn("links", F.coalesce("links", F.lit(0)))


def near_duplicates(df: DataFrame, text: str = "text", key: str = "doc_id") -> DataFrame:
    """One row per row of ``df``: its key, ``class_id`` (the smallest key in its cluster), ``links`` and ``text_key``.

    A text that is NULL or has no words is alone in its class, with its own
    key, no links and no ``text_key``. Rows with equal texts share a class.
    """
    texts = linked_texts(df, text, key).checkpoint()
    classes = texts.groupBy("cluster").agg(F.min("first_key").alias("class_id"))
    by_text = texts.join(classes, "cluster").select("text_key", "cluster", "class_id", "links")
    rows = df.select(F.col(key).alias("key"), F.when(F.col(text).rlike(r"[^ \t-\r]"), F.md5(text)).alias("text_key"))
    return rows.join(by_text, "text_key", "left").select(
        F.col("key").alias(key), F.when(F.col("cluster").isNull(), F.col("key")).otherwise(F.col("class_id")).alias("class_id"),
        F.when(F.col("cluster").isNull(), 0).otherwise(F.col("links")).alias("links"), "text_key", "cluster",
    )


def row_key(text_key: Column, key: Column) -> Column:
    """Text and key as one string, so that copies with different keys don't meet in one task."""
    return F.concat_ws(":", text_key, key.isNull().cast("string"), key.cast("string"))


def keep_one_of_each(df: DataFrame, text: str = "text", key: str = "doc_id") -> DataFrame:
    """The rows of ``df`` without near-duplicates: of each cluster, the row with the smallest key stays.

    Of rows that repeat exactly, one stays. Rows whose text is NULL or has no
    words stay as they are.
    """
    first = text_clusters(df, text, key)[0].groupBy("cluster").agg(F.min(F.struct("first_key", "text_key")).alias("first"))
    mark, place = "_row_" + "_".join(df.columns), "_place_" + "_".join(df.columns)
    chosen = first.select(row_key(F.col("first.text_key"), F.col("first.first_key")).alias(mark))
    has_words = F.coalesce(F.col(text).rlike(r"[^ \t-\r]"), F.lit(False))
    rows = df.filter(has_words).withColumn(mark, row_key(F.md5(text), F.col(key))).join(chosen, mark, "left_semi")
    one = rows.withColumn(place, F.row_number().over(Window.partitionBy(mark).orderBy(mark))).filter(F.col(place) == 1)
    return one.drop(mark, place).union(df.filter(~has_words))


def near_duplicate_classes(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate classes of ``documents``: doc_id, class_id, n_links.

    Texts with a Jaccard similarity of 0.8 or more on five-word runs are
    linked; a class is all documents connected by links or equal texts.
    n_links counts the other distinct texts linked to the document's text.
    """
    return near_duplicates(read_table(spark, folder, "documents")).select("doc_id", "class_id", F.col("links").alias("n_links"))
