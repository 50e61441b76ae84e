"""Compression of vectors to a few bytes each by product quantization in whole numbers.

Components become integers and every vector is cut into equal consecutive
parts. Each part position has a codebook; a vector's code names the nearest
entry of each codebook. Codebooks are fitted by Lloyd's rounds: parts are
assigned to entries, entries move to the mean of their parts.

A round is one pass of Spark tasks with the codebooks broadcast (their size is
fixed). A task keeps one tree over its parts and one over the entries and walks
both at once. Distances between the boxes of two nodes rule out entries for
whole nodes of parts; where one entry is left, the node's saved sum and count go
to it without a look at its parts. Only parts in leaves that stay uncertain are
compared one by one, in exact arithmetic, so the result is that of comparing
everything.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator
from decimal import Decimal

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kiln.llm.tables import read_table

SCALE = 1024
PARTS = 4
ENTRIES = 256
ROUNDS = 4

#: Most parts in a leaf of the tree over parts, and part-entry pairs compared at a time.
LEAF = 16
PAIRS = 1 << 16


def exact(values: np.ndarray) -> np.ndarray:
    """Integers as doubles where all sums of squared differences stay exact, else as Python integers."""
    largest = max((abs(int(v)) for v in (values.min(), values.max())), default=0) if values.size else 0
    return values.astype(np.float64 if 4 * largest * largest * values.shape[-1] < 1 << 53 else object)


class Tree:
    """Balanced tree over the rows of ``points``: on level k, node i holds rows ``order[starts[k][i]:starts[k][i + 1]]``."""

    def __init__(self, points: np.ndarray, leaf: int):
        self.order = np.arange(len(points))
        cuts = [0, len(points)]
        self.starts = [np.array(cuts)]
        while len(points) > leaf * (len(cuts) - 1):
            for a, b in zip(cuts[:-1], cuts[1:]):
                rows = self.order[a:b]
                part = points[rows]
                axis = np.argmax(part.max(axis=0) - part.min(axis=0))
                self.order[a:b] = rows[np.argsort(part[:, axis], kind="stable")]
            cuts = sorted(cuts + [(a + b) // 2 for a, b in zip(cuts[:-1], cuts[1:])])
            self.starts.append(np.array(cuts))
        self.points = points[self.order]
        self.low = [np.minimum.reduceat(self.points, s[:-1]) for s in self.starts]
        self.high = [np.maximum.reduceat(self.points, s[:-1]) for s in self.starts]
        self.sums = [np.add.reduceat(self.points, s[:-1]) for s in self.starts]

    def children(self, level: int) -> int:
        return 2 if level + 1 < len(self.starts) else 1


def entry_tree(book: np.ndarray) -> Tree:
    """A tree with one entry in each leaf; the last entry fills what a full tree lacks."""
    numbers = np.minimum(np.arange(1 << (len(book) - 1).bit_length()), len(book) - 1)
    tree = Tree(book[numbers], 1)
    tree.order = numbers[tree.order]
    return tree


def groups_of(keys: np.ndarray) -> np.ndarray:
    """Where each run of equal keys starts."""
    return np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]]))


def assign(parts: Tree, entries: Tree) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The nearest entry of every part (ties: the smallest), and the sum and count of each entry's parts."""
    chosen = np.empty(len(parts.points), np.int64)
    sums = np.zeros((entries.order.max() + 1, parts.points.shape[1]), parts.points.dtype)
    counts = np.zeros(len(sums), np.int64)
    node, entry, level, depth = np.zeros(1, np.int64), np.zeros(1, np.int64), 0, 0
    while True:
        low, high = parts.low[level][node], parts.high[level][node]
        entry_low, entry_high = entries.low[depth][entry], entries.high[depth][entry]
        gap = np.maximum(np.maximum(entry_low - high, low - entry_high), 0)
        reach = np.maximum(entry_high - low, high - entry_low)
        near, far = (gap * gap).sum(axis=1), (reach * reach).sum(axis=1)
        runs = groups_of(node)
        limit = np.repeat(np.minimum.reduceat(far, runs), np.diff(np.append(runs, len(node))))
        possible = near <= limit
        node, entry = node[possible], entry[possible]
        last_parts, last_entries = parts.children(level) == 1, entries.children(depth) == 1
        if last_entries:
            runs = groups_of(node)
            alone = np.zeros(len(node), bool)
            alone[runs[np.diff(np.append(runs, len(node))) == 1]] = True
            for i, e in zip(node[alone], entries.order[entry[alone]]):
                a, b = parts.starts[level][i], parts.starts[level][i + 1]
                chosen[a:b] = e
                sums[e] += parts.sums[level][i]
                counts[e] += b - a
            node, entry = node[~alone], entry[~alone]
        if not len(node) or last_parts and last_entries:
            break
        down, across = parts.children(level), entries.children(depth)
        node = (node[:, None] * down + np.arange(down)).repeat(across, axis=1).ravel()
        entry = np.tile(entry[:, None] * across + np.arange(across), down).ravel()
        order = np.argsort(node, kind="stable")
        node, entry, level, depth = node[order], entry[order], level + down - 1, depth + across - 1
    compare_leaves(parts, entries, node, entry, level, chosen, sums, counts)
    nearest = np.empty_like(chosen)
    nearest[parts.order] = chosen
    return nearest, sums, counts


def compare_leaves(parts: Tree, entries: Tree, node: np.ndarray, entry: np.ndarray, level: int, chosen: np.ndarray, sums: np.ndarray, counts: np.ndarray) -> None:
    """Settle the parts of uncertain leaves by their distance to every entry still possible."""
    number = entries.order[entry]
    order = np.lexsort((number, node))
    node, entry, number = node[order], entry[order], number[order]
    runs = np.append(groups_of(node), len(node)) if len(node) else np.zeros(1, np.int64)
    for a, b in zip(runs[:-1], runs[1:]):
        start, end = parts.starts[level][node[a]], parts.starts[level][node[a] + 1]
        rows = parts.points[start:end]
        away = rows[:, None] - entries.points[entry[a:b]]
        best = number[a:b][np.argmin((away * away).sum(axis=2), axis=1)]
        chosen[start:end] = best
        np.add.at(sums, best, rows)
        np.add.at(counts, best, 1)


def matrix(column: pa.Array) -> np.ndarray:
    return exact(column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1))


def same_kind(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Both as doubles, or both as Python integers if either needs them."""
    if a.dtype == b.dtype:
        return a, b
    return tuple(x if x.dtype == object else x.astype(np.int64).astype(object) for x in (a, b))


def assigned(column: pa.Array, codebooks: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """For each part position: its parts, its codebook, and what ``assign`` finds."""
    vectors, books = same_kind(matrix(column), exact(codebooks))
    for rows, book in zip(np.split(vectors, len(books), axis=1), books):
        yield rows, book, *assign(Tree(rows, LEAF), entry_tree(book))


def whole_vectors(df: DataFrame, vector: str, parts: int, scale: int, name: str) -> DataFrame:
    """Rows whose vector is complete and finite, with its components as integers in column ``name``."""
    number = lambda x: x.cast("double")
    usable = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(number(x)) != float("inf")))
    scaled = F.transform(vector, lambda x: F.floor(number(x) * scale))
    return df.filter(usable & (F.size(vector) > 0) & (F.size(vector) % parts == 0)).withColumn(name, scaled)


def moved(vectors: DataFrame, codebooks: np.ndarray) -> np.ndarray:
    """The codebooks after one round: each entry at the rounded-down mean of its parts, unused ones unchanged."""
    books = vectors.sparkSession.sparkContext.broadcast(codebooks)
    width = codebooks.shape[2]

    def summed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums, counts = np.zeros(codebooks.shape, object), np.zeros(codebooks.shape[:2], np.int64)
        for batch in batches:
            if not batch.num_rows:
                continue
            for k, (*_, part_sums, part_counts) in enumerate(assigned(batch.column(0), books.value)):
                sums[k] += part_sums if part_sums.dtype == object else part_sums.astype(np.int64)
                counts[k] += part_counts
        used = np.flatnonzero(np.repeat(counts.ravel(), width))
        values = pa.array([Decimal(int(v)) for v in sums.ravel()[used]], pa.decimal128(38, 0))
        yield pa.RecordBatch.from_arrays([pa.array(used), values, pa.array(np.repeat(counts.ravel(), width)[used])], names=["place", "total", "parts"])

    totals = vectors.mapInArrow(summed, "place long, total decimal(38,0), parts long").groupBy("place").agg(F.sum("total"), F.sum("parts"))
    flat = codebooks.ravel().copy()
    for place, total, parts in totals.collect():
        flat[place] = int(total) // parts
    return flat.reshape(codebooks.shape)


def encode_vectors(df: DataFrame, vector: str = "embedding", key: str = "vec_id", parts: int = PARTS, entries: int = ENTRIES, rounds: int = ROUNDS, scale: int = SCALE) -> tuple[DataFrame, np.ndarray]:
    """The rows of ``df`` with columns ``code`` (array of int) and ``error`` (long), and the codebooks.

    The codebooks have the shape (parts, entries, components of a part) and
    start from the vectors with the smallest keys. ``error`` is the squared
    distance between a vector and what its code stands for, in units of
    1 / ``scale``; one beyond 64 bits is given as the largest long.

    Rows are dropped if their vector is NULL, empty, holds a NULL or a
    non-finite component, can't be cut into equal parts, or has another length
    than the vector with the smallest key. Rows with a NULL key are coded but
    start no codebook while others can. Repeated rows count each time.
    Columns named ``code`` or ``error`` are replaced; all others stay. With
    fewer vectors than ``entries`` the codebooks are smaller; an empty table
    gives no rows and empty codebooks.
    """
    name = "_whole_" + "_".join(df.columns)
    whole = whole_vectors(df.drop("code", "error"), vector, parts, scale, name)
    order = [F.col(key).asc_nulls_last(), F.col(name)]
    first = whole.orderBy(order).select(F.size(name)).first()
    length = first[0] if first else parts
    whole = whole.filter(F.size(name) == length).checkpoint()
    seeds = np.array([r[0] for r in whole.orderBy(order).select(name).limit(entries).collect()], np.int64).reshape(-1, parts, length // parts)
    codebooks = np.ascontiguousarray(seeds.swapaxes(0, 1))
    if not codebooks.size:
        return whole.drop(name).withColumns({"code": F.array().cast("array<int>"), "error": F.lit(0).cast("long")}), codebooks
    for _ in range(rounds):
        codebooks = moved(whole.select(name), codebooks)
    books = df.sparkSession.sparkContext.broadcast(codebooks)

    @F.arrow_udf("struct<code: array<int>, error: bigint>")
    def coded(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for column in columns:
            codes, error = np.empty((len(column), parts), np.int32), 0
            for k, (rows, book, nearest, _, _) in enumerate(assigned(column, books.value) if len(column) else ()):
                codes[:, k] = nearest
                error = error + ((rows - book[nearest]) ** 2).sum(axis=1)
            errors = pa.array([min(int(e), (1 << 63) - 1) for e in error] if len(column) else [], pa.int64())
            lists = pa.ListArray.from_arrays(pa.array(np.arange(len(column) + 1, dtype=np.int32) * parts), pa.array(codes.ravel()))
            yield pa.StructArray.from_arrays([lists, errors], names=["code", "error"])

    found = "_found_" + name
    out = whole.withColumn(found, coded(F.col(name))).select(*whole.drop(name).columns, f"{found}.code", f"{found}.error")
    return out, codebooks


def codebook_digest(codebooks: np.ndarray) -> str:
    """SHA-256 of all components, joined by commas, in the order part, entry, position."""
    return hashlib.sha256(",".join(map(str, codebooks.ravel().tolist())).encode()).hexdigest()


def embedding_codes(spark: SparkSession, folder: str) -> DataFrame:
    """Compress every vector of ``embeddings`` to four bytes.

    One row per usable vector: vec_id, code (two hex digits a part), error,
    label_error (the error summed over all vectors with the same label, NULL
    being one) and codebooks_sha256.
    """
    vectors = read_table(spark, folder, "embeddings").select("vec_id", "embedding", "label")
    coded, codebooks = encode_vectors(vectors)
    digits = F.array_join(F.transform("code", lambda c: F.lpad(F.lower(F.hex(c)), 2, "0")), "")
    rows = coded.select("vec_id", digits.alias("code"), "error", "label").checkpoint()
    by_label = rows.groupBy(F.col("label").alias("of")).agg(F.sum("error").alias("label_error"))
    return rows.join(by_label, F.col("label").eqNullSafe(F.col("of"))).select(
        "vec_id", "code", "error", "label_error", F.lit(codebook_digest(codebooks)).alias("codebooks_sha256")
    )
