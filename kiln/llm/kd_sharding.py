"""Shards of nearly equal size by a k-d tree over metadata.

All rows start in one node. A node is split at the weighted median of the
dimension in which its rows spread widest, until a leaf holds no more than the
target bytes. So rows that are alike end up together, and shards are equally
large however skewed the data is.

Medians are found from histograms: sums of weights by node and value range,
refined only around the median. Rows with an equal text stay on one side, and so
in one shard, unless together they are larger than a shard; then they are dealt by
a hash of the row. No task sees all rows of a node.
"""

from __future__ import annotations

import json
import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kiln.llm.tables import read_table

#: A split may miss the median by this share of the node's weight.
NEAR = 0.002

#: A position is 62 bits: 10 of the dimension's value, 32 of the text's CRC, 20 of the row's hash; it is read 10 or 11 bits at a time.
DIGITS = ((52, 10), (41, 11), (30, 11), (20, 10), (10, 10), (0, 10))

#: Rows that agree in all bits above these have an equal text.
ROW_BITS = 20

ROWS_PER_SLOT_GROUP = 1_000_000


def position(value: str, fingerprint: str, row: str) -> Column:
    """Where a row stands along one dimension."""
    left = lambda c, bits: F.shiftleft(F.col(c).cast("long"), bits)
    return left(value, 52).bitwiseOR(left(fingerprint, 20)).bitwiseOR(F.pmod(F.xxhash64(row), F.lit(1 << 20)))


def scaled(df: DataFrame, dimensions: list[str]) -> DataFrame:
    """Every dimension as a whole number from 0 to 1023 over its own range; NULL is 0."""
    ends = df.agg(*[f(d).cast("double").alias(f"{n}_{d}") for d in dimensions for n, f in (("min", F.min), ("max", F.max))]).first()
    out = {}
    for d in dimensions:
        low, high = ends[f"min_{d}"] or 0.0, ends[f"max_{d}"] or 0.0
        out[d] = F.coalesce(F.floor((F.col(d) - low) / ((high - low) or 1.0) * 1023), F.lit(0))
    return df.withColumns(out)


def small_table(spark: SparkSession, rows: list[dict], schema: str) -> DataFrame:
    """A table of one row for each node, made by Spark from a literal."""
    return spark.range(1).select(F.inline(F.from_json(F.lit(json.dumps(rows)), f"array<struct<{schema.replace(' ', ': ').replace(',: ', ', ')}>>")))


def along(dimensions: list[str]) -> Column:
    """A row's position in the dimension that its node is split by."""
    return F.element_at(F.array(*[F.col(f"at_{d}") for d in dimensions]), F.col("dimension") + 1)


def medians(points: DataFrame, dimensions: list[str], share: float) -> DataFrame:
    """For each node its widest dimension and the position at which the upper half of its weight begins.

    Equal texts of up to ``share`` bytes together are not cut apart. The driver sees one row for each node and step, never sums by value.
    """
    spread = [F.struct((F.max(d) - F.min(d)).alias("width"), F.lit(-i).alias("order")) for i, d in enumerate(dimensions)]
    widest = F.greatest(*spread) if len(spread) > 1 else spread[0]
    nodes = {
        r["node"]: {"dimension": -r["widest"]["order"], "cut": 0, "wanted": r["total"] / 2, "near": r["total"] * NEAR}
        for r in points.groupBy("node").agg(widest.alias("widest"), F.sum("weight").alias("total")).collect()
    }
    table = lambda chosen: F.broadcast(small_table(points.sparkSession, [{"node": k, **nodes[k]} for k in chosen], "node int, dimension int, cut long, wanted double"))
    unsettled = list(nodes)
    for shift, bits in DIGITS:
        if not unsettled:
            break
        inside = points.join(table(unsettled).drop("wanted"), "node").withColumn("at", along(dimensions))
        if shift + bits < 62:
            inside = inside.filter(F.shiftright("at", shift + bits) == F.shiftright("cut", shift + bits))
        digit = F.shiftright("at", shift).bitwiseAND(F.lit((1 << bits) - 1))
        sums = inside.groupBy("node", digit.alias("digit")).agg(F.sum("weight").alias("here"))
        upto = F.sum("here").over(Window.partitionBy("node").orderBy("digit"))
        crossing = sums.withColumn("upto", upto).join(table(unsettled), "node").filter("upto - here < wanted and wanted <= upto")
        for r in crossing.collect():
            node = nodes[r["node"]]
            below, above = node["wanted"] - (r["upto"] - r["here"]), r["upto"] - node["wanted"]
            node["wanted"] = below
            node["cut"] += r["digit"] << shift
            if min(below, above) <= node["near"] or (shift == ROW_BITS and r["here"] <= share):
                node["cut"] += (above < below) << shift
                unsettled.remove(r["node"])
    return table(nodes).drop("wanted")


def kd_shards(df: DataFrame, dimensions: list[str], weight: str, fingerprint: str, row: str, shards: int | None = None, target: int = 512 << 20) -> DataFrame:
    """Add columns ``shard`` (from 0) and ``slot`` (from 0 without gaps in each shard).

    ``weight`` is a row's size in bytes and ``fingerprint`` a 32-bit number
    that equal contents share; ``row`` tells rows apart. Leaves are split until
    they hold ``target`` bytes at most, or into ``shards``, a power of two. The
    dimensions may be any numbers, with NULLs. An empty table stays empty.
    """
    total, count = df.agg(F.sum(weight), F.count("*")).first()
    levels = math.ceil(math.log2(max(1, shards or (total or 0) / target)))
    points = scaled(df.select(F.col(row).alias("row"), F.col(weight).alias("weight"), F.col(fingerprint).alias("print"), *dimensions), dimensions)
    points = points.select("row", "weight", *dimensions, F.lit(0).alias("node"), *[position(d, "print", "row").alias(f"at_{d}") for d in dimensions]).checkpoint()
    for _ in range(levels):
        if count:
            side = (along(dimensions) >= F.col("cut")).cast("int")
            points = points.join(medians(points, dimensions, total / 2**levels), "node").withColumn("node", 2 * F.col("node") + side).drop("dimension", "cut")
    groups = max(64, math.ceil((count or 0) / ROWS_PER_SLOT_GROUP))
    placed = points.select("row", F.col("node").alias("shard"), F.pmod(F.xxhash64("row", F.lit(1)), F.lit(groups)).alias("group"))
    before = F.coalesce(F.sum("n").over(Window.partitionBy("shard").orderBy("group").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    starts = placed.groupBy("shard", "group").agg(F.count("*").alias("n")).select("shard", "group", before.alias("start"))
    slot = F.col("start") + F.row_number().over(Window.partitionBy("shard", "group").orderBy("row")) - 1
    slots = placed.join(starts, ["shard", "group"]).select(F.col("row").alias(row), "shard", slot.alias("slot"))
    return df.drop("shard", "slot").join(slots, row)


def document_shards(spark: SparkSession, folder: str, shards: int = 8) -> DataFrame:
    """Put all ``documents`` into shards of nearly equal bytes, alike texts together.

    The tree's dimensions are a text's length, its share of characters beyond
    ASCII and its line length. One row per document: doc_id, size (UTF-8 bytes
    plus 1; a NULL text counts as empty), text_crc32, law (``bytes``: shard
    sizes are nearly equal), shard, slot, grown_shard (always NULL, as a new
    tree is grown when the number of shards changes).
    """
    text = F.coalesce("text", F.lit(""))
    size = F.octet_length(text)
    sized = read_table(spark, folder, "documents").select(
        "doc_id",
        (size + 1).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
        F.log2(size + 1.0).alias("length"),
        ((size - F.length(text)) / (size + 1)).alias("beyond_ascii"),
        F.log2((size + 1) / (1 + size - F.octet_length(F.translate(text, "\n", "")))).alias("line_length"),
        F.monotonically_increasing_id().alias("row"),
    ).checkpoint()
    placed = kd_shards(sized, ["length", "beyond_ascii", "line_length"], "size", "text_crc32", "row", shards)
    return placed.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))
