"""Connections between alike members of groups of any size, without comparing all pairs of large groups.

A group that fits in one block is compared whole in one task. A larger one is
dealt to blocks; every block also gets the same few pivots of the group, so that
members alike across blocks are connected through them. What then lies outside
the largest connected part of its group is compared with every block. Work grows
with a group's size times the number of those outsiders, not with its square,
and no connection is lost.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kiln.llm.components import components

#: Members of a large group that all of its blocks get, on average.
PIVOTS = 64

#: Most links that one task joins up by itself.
LINKS = 500_000

Grouping = Callable[[list], np.ndarray]


def sorted_groups(batches: Iterator[pa.RecordBatch], key: str) -> Iterator[pa.Table]:
    """Groups of rows with equal keys from batches sorted by the key."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        keys = batch[key].to_numpy(zero_copy_only=False)
        cuts = [0, *(np.flatnonzero(keys[1:] != keys[:-1]) + 1).tolist(), batch.num_rows]
        if held and held[-1][key][-1].as_py() != keys[0]:
            yield pa.Table.from_batches(held)
            held = []
        for a, b in zip(cuts[:-1], cuts[1:]):
            held.append(batch.slice(a, b - a))
            if b < batch.num_rows:
                yield pa.Table.from_batches(held)
                held = []
    if held:
        yield pa.Table.from_batches(held)


def first_reached(count: int, alike: Callable[[int, np.ndarray], np.ndarray]) -> np.ndarray:
    """For each of ``count`` items, the first item connected to it; ``alike(i, others)`` marks those alike to item i."""
    first, open_items = np.full(count, -1), np.arange(count)
    while len(open_items):
        start, open_items = open_items[0], open_items[1:]
        first[start] = start
        reached = [start]
        while reached and len(open_items):
            near = alike(reached.pop(), open_items)
            reached += open_items[near].tolist()
            first[open_items[near]] = start
            open_items = open_items[~near]
    return first


def stars(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Join up the links of a task: every node with the root of its connected part."""
    parent: dict[bytes, bytes] = {}

    def root(node: bytes) -> bytes:
        while (above := parent.setdefault(node, node)) != node:
            parent[node] = parent[above]
            node = above
        return node

    for batch in batches:
        for node, peer in zip(batch["node"].to_pylist(), batch["peer"].to_pylist()):
            a, b = root(node), root(peer)
            parent[max(a, b)] = min(a, b)
    nodes = list(parent)
    for start in range(0, len(nodes), 1 << 16):
        part = nodes[start : start + (1 << 16)]
        yield pa.RecordBatch.from_arrays([pa.array(part, pa.binary()), pa.array([root(n) for n in part], pa.binary())], names=["node", "root"])


def connected_parts(links: DataFrame) -> DataFrame:
    """``node`` and ``root`` for each node of the links (node, peer); connected nodes have the same root.

    Tasks join up at most ``LINKS`` links each. With more links than one task
    takes, what the tasks found is joined by distributed contraction.
    """
    tasks = -(-links.count() // LINKS)
    joined = links.coalesce(max(tasks, 1)).mapInArrow(stars, "node binary, root binary").checkpoint()
    if tasks <= 1:
        return joined
    alone = joined.groupBy("node").agg(F.min("root").alias("own"))
    found = components(joined, "node", "root").withColumnRenamed("node", "at")
    return alone.join(found, F.col("node") == F.col("at"), "left").select("node", F.coalesce("root", "own").alias("root"))


def links_in_tasks(rows: DataFrame, grouping: Grouping) -> DataFrame:
    """Compare the members of every task (task, node, content): one link (node, peer) for each that has company."""

    def linked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in sorted_groups(batches, "task"):
            names = group["node"].to_pylist()
            kept = sorted({name: i for i, name in enumerate(names)}.values())
            if len(kept) < 2:
                continue
            first = grouping(group["content"].take(pa.array(kept)).to_pylist())
            away = np.flatnonzero(first != np.arange(len(kept)))
            if len(away):
                yield pa.RecordBatch.from_arrays(
                    [pa.array([names[kept[i]] for i in away], pa.binary()), pa.array([names[kept[i]] for i in first[away]], pa.binary())], names=["node", "peer"]
                )

    return rows.select("task", "node", "content").repartition("task").sortWithinPartitions("task").mapInArrow(linked, "node binary, peer binary")


def connections(members: DataFrame, weight: Column, grouping: Grouping) -> DataFrame:
    """Links (node, peer) that connect all alike members of each group.

    ``members`` has the columns ``group``, ``node`` (binary) and ``content``;
    a node may be in many groups. ``weight`` is a member's share of a block.
    ``grouping`` takes the contents of some members and gives, for each, the
    position of the first member that it is connected to.
    """
    weighed = members.withColumn("weight", weight)
    sizes = weighed.groupBy("group").agg(F.count("*").alias("members"), F.ceil(F.sum("weight")).cast("int").alias("blocks")).filter("members > 1")
    placed = weighed.join(sizes, "group").withColumn("block", F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int")).checkpoint()
    blocks = lambda count: F.sequence(F.lit(0), F.col(count) - 1)
    pivot = F.pmod(F.xxhash64("node", "group"), F.col("members")) < PIVOTS
    dealt = placed.withColumn("to", F.explode(F.when(pivot, blocks("blocks")).otherwise(F.array("block"))))
    found = links_in_tasks(dealt.withColumn("task", F.xxhash64("group", "to")), grouping).checkpoint()
    large = placed.filter("blocks > 1")
    if large.isEmpty():
        return found

    parts = large.join(connected_parts(found), "node", "left").withColumn("part", F.coalesce("root", "node"))
    by_part = parts.groupBy("group", "part").agg(F.count("*").alias("size"))
    largest = by_part.groupBy("group").agg(F.max(F.struct("size", "part"))["part"].alias("main"))
    outside = parts.join(largest, "group").filter("part != main").select("group", "node", "content", "weight", "blocks").checkpoint()
    outsiders = outside.groupBy("group").agg(F.ceil(F.sum("weight")).cast("int").alias("rows"))
    across = outside.join(outsiders, "group").withColumn("row", F.pmod(F.xxhash64("node"), F.col("rows")).cast("int")).withColumn("block", F.explode(blocks("blocks")))
    down = large.join(outsiders, "group").withColumn("row", F.explode(blocks("rows")))
    pairs = across.select("group", "row", "block", "node", "content").union(down.select("group", "row", "block", "node", "content"))
    return found.union(links_in_tasks(pairs.withColumn("task", F.xxhash64("group", "row", "block")), grouping)).checkpoint()
