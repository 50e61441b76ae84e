"""Joining texts that differ by a typing error or two."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Characters at the start of a text from which its neighbourhood is made; a longer text has no more neighbours.
START = 20


def without_one(text: Column) -> Column:
    """The text without each of its characters in turn."""
    cut = lambda i: F.concat(F.substr(text, F.lit(1), i - 1), F.substr(text, i + 1))
    return F.when(F.length(text) > 0, F.transform(F.sequence(F.lit(1), F.length(text)), cut)).otherwise(F.array().cast("array<string>"))


def neighbourhood(text: Column) -> Column:
    """Hashes of the text's start with up to two characters deleted.

    Two texts at most two edits apart have one in common: an edit costs each
    side at most one deletion, and so does the shift it causes at the end.
    """
    start = F.substr(text, F.lit(1), F.lit(START))
    one = without_one(start)
    two = F.flatten(F.transform(one, without_one))
    return F.transform(F.array_distinct(F.concat(F.array(start), one, two)), lambda t: F.xxhash64(t))


def within_two_edits(left: DataFrame, right: DataFrame, left_text: str, right_text: str) -> DataFrame:
    """Pairs of distinct texts that at most two insertions, deletions or replacements turn into each other, with their ``edits``.

    Only texts that share a neighbour are compared, never all pairs. NULL
    matches nothing. A side is many times larger with its neighbourhoods than
    Spark estimates, so the join is a merge join, which never broadcasts one.
    """
    tasks = int(left.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    sides = [
        df.select(F.col(name)).dropna().repartition(tasks, name).distinct().withColumn("_near", F.explode(neighbourhood(F.col(name))))
        for df, name in ((left, left_text), (right, right_text))
    ]
    met = sides[0].join(sides[1].hint("merge"), "_near").select(left_text, right_text).distinct()
    return met.withColumn("edits", F.levenshtein(left_text, right_text, 2)).filter("edits >= 0")
