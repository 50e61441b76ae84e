"""Near-duplicate documents by an inverted join over MinHash coordinates.

A text is its set of two-word shingles, and a set is summed up by ``COORDINATES``
MinHash values. Sets are posted under each coordinate and value. Two sets at the
threshold agree in so many coordinates that ``least_matches`` of them miss fewer
than one pair in a million; values that no other set has are dropped, and each
set skips the longest of its remaining lists as far as that bound allows. Sets
that meet in a list are retained when enough of their coordinates agree.

Retained sets form candidate groups. Their texts are brought together once and
compared by their full sets, so only true near-duplicates are linked.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kiln.llm.linked_groups import Grouping, connected_parts, connections, first_reached
from kiln.llm.ngram_join import connected_sets, row_key, sampled_tokens, shingles
from kiln.llm.tables import read_table

WORDS = 2
#: Percentage of the shingles of two texts that both must have.
THRESHOLD = 80
COORDINATES = 32
#: Accepted share of pairs at the threshold whose coordinates agree too rarely.
MISSED = 1e-6

#: Most signatures, texts and bytes of text that a task compares with as many others.
SIGNATURES = 4096
TEXTS = 1024
BYTES = 32 << 20


def least_matches(coordinates: int, threshold: int, missed: float) -> int:
    """The most agreeing coordinates that all but ``missed`` of the pairs at the threshold have."""
    share, below = threshold / 100, 0.0
    for matches in range(coordinates):
        below += math.comb(coordinates, matches) * share**matches * (1 - share) ** (coordinates - matches)
        if below > missed:
            return max(matches, 1)
    return coordinates


def alike_signatures(matches: int) -> Grouping:
    """Groups signatures that agree in at least ``matches`` coordinates."""

    def grouping(signatures: list[bytes]) -> np.ndarray:
        values = np.frombuffer(b"".join(signatures), np.uint16).reshape(len(signatures), -1)
        return first_reached(len(values), lambda i, others: (values[others] == values[i]).sum(axis=1) >= matches)

    return grouping


def with_sets(df: DataFrame, text: str, key: str, n: int, coordinates: int) -> DataFrame:
    """For each row: key, place (its key and text), size of its set, node (the set's digest), MinHash values and their low bits."""

    @F.arrow_udf("struct<size: bigint, node: binary, values: array<bigint>, marks: binary>")
    def summed_up(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for column in columns:
            out = []
            for text in column:
                found = shingles((text.as_py() or b"").lower(), n)
                values = sampled_tokens(found, coordinates) if len(found) else np.empty(0, np.int64)
                out.append((len(found), xxhash.xxh3_128_digest(found.tobytes()), values, values.astype(np.uint16).tobytes()))
            kinds = (pa.int64(), pa.binary(), pa.list_(pa.int64()), pa.binary())
            yield pa.StructArray.from_arrays([pa.array(c, k) for c, k in zip(zip(*out) if out else [()] * 4, kinds)], names=["size", "node", "values", "marks"])

    rows = df.select(F.col(key).alias("key"), F.col(text).cast("binary").alias("text"))
    return rows.select("key", row_key(F.md5("text"), F.col("key")).alias("place"), summed_up("text").alias("set")).select("key", "place", "set.*")


def candidate_groups(nodes: DataFrame, coordinates: int, threshold: int, missed: float) -> DataFrame:
    """Groups of sets (node, root) outside of which no set has a near-duplicate."""
    matches = least_matches(coordinates, threshold, missed)
    posted = nodes.select("node", F.posexplode("values")).select("node", F.xxhash64("pos", "col").alias("list"))
    lengths = posted.groupBy("list").agg(F.count("*").alias("length")).filter("length > 1")
    shared = posted.join(lengths, "list").groupBy("node").agg(F.sort_array(F.collect_list(F.struct("length", "list"))).alias("lists"))
    short = F.slice("lists", 1, F.size("lists") - (matches - 1))
    members = shared.filter(F.size("lists") >= matches).select("node", F.explode(F.transform(short, lambda x: x["list"])).alias("group")).join(nodes.select("node", F.col("marks").alias("content")), "node")
    return connected_parts(connections(members, F.lit(1 / SIGNATURES), alike_signatures(matches)))


def near_duplicate_sets(df: DataFrame, text: str = "text", key: str = "doc_id", n: int = WORDS, threshold: int = THRESHOLD, coordinates: int = COORDINATES, missed: float = MISSED) -> DataFrame:
    """One row per row of ``df``: its key, ``size`` (distinct shingles) and ``component`` (the smallest key reachable through links).

    Texts are linked when they share at least ``threshold`` percent of all
    their distinct runs of ``n`` words, A-Z in lower case. A text of fewer
    words is one run. A text that is NULL or has no words has the size 0 and is
    linked with nothing. Texts are used whole, however long. Repeated rows are
    linked with each other; NULL keys come after all others. An empty table
    gives no rows.
    """
    rows = with_sets(df, text, key, n, coordinates).checkpoint()
    sets = rows.filter("size > 0")
    nodes = sets.groupBy("node").agg(F.min(F.struct(F.col("key").isNull().alias("last"), "key", "place")).alias("first"), F.first("values").alias("values"), F.first("marks").alias("marks")).checkpoint()
    groups = candidate_groups(nodes, coordinates, threshold, missed)
    wanted = groups.join(nodes.select("node", "first.place"), "node")
    texts = df.select(row_key(F.md5(text), F.col(key)).alias("place"), F.col(text).cast("binary").alias("content"))
    members = texts.join(wanted, "place").groupBy("place", "node", F.col("root").alias("group")).agg(F.first("content").alias("content"))
    weight = F.greatest(F.lit(1 / TEXTS), F.length("content") / BYTES)
    linked = connected_parts(connections(members, weight, lambda texts: connected_sets([shingles(t.lower(), n) for t in texts], threshold / 100)))

    placed = nodes.select("node", "first").join(linked, "node", "left").withColumn("root", F.coalesce("root", "node"))
    smallest = placed.groupBy("root").agg(F.min("first")["key"].alias("component"))
    by_set = placed.join(smallest, "root").select("node", "component")
    return sets.join(by_set, "node").select("key", "size", "component").union(rows.filter("size = 0").select("key", "size", "key")).withColumnRenamed("key", key)


def near_duplicate_components(spark: SparkSession, folder: str) -> DataFrame:
    """Connected near-duplicates of ``documents``: doc_id, n_shingles, component_id and kept, true for one document of each component."""
    found = near_duplicate_sets(read_table(spark, folder, "documents").select("doc_id", "text"))
    return found.select("doc_id", F.col("size").alias("n_shingles"), F.col("component").alias("component_id"), F.col("doc_id").eqNullSafe(F.col("component")).alias("kept"))
