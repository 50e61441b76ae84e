"""Joins the warehouse needs, shaped for skewed keys and large parents.

``lookup_join`` attaches dimension attributes to fact rows by an equi-join that
names no strategy. Adaptive execution knows the measured size of both sides: it
broadcasts a small dimension and otherwise splits the partitions of hot and
NULL keys over several tasks, so the fact is shuffled at most once per
dimension and a customer holding a third of all lines does not end up in one
task.

``not_in`` gives SQL ``NOT IN`` semantics (a NULL in the parent hides every
row, an empty parent keeps every row) with a plain anti join plus two scalar
subqueries, which stays a hash or sort-merge join however large the parent.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def lookup_join(left: DataFrame, right: DataFrame, left_key: Column, right_key: str, how: str = "left") -> DataFrame:
    """Join ``left`` to ``right`` on ``left_key == right[right_key]``; every column of both is kept.

    ``right[right_key]`` must be a column of ``right`` whose name is not in
    ``left``. Rows of ``right`` with a NULL key never match. Matching is
    multiplicative: a key repeated in ``right`` repeats the left row, as in SQL.
    """
    keyed = left.withColumn("_lk", left_key)
    return keyed.join(right.filter(F.col(right_key).isNotNull()), F.col("_lk") == F.col(right_key), how).drop("_lk")


def not_in(child: DataFrame, child_key: Column, parent: DataFrame, parent_key: Column) -> DataFrame:
    """Rows of ``child`` whose key is NOT IN the parent keys, with SQL's three-valued semantics."""
    keys = parent.select(parent_key.alias("_pk"))
    stats = keys.agg(F.count(F.lit(1)).alias("n"), F.count_if(F.col("_pk").isNull()).alias("nulls"))
    parent_rows = stats.select("n").scalar()
    parent_nulls = stats.select("nulls").scalar()
    distinct_keys = keys.filter(F.col("_pk").isNotNull()).distinct()
    candidates = child.withColumn("_ck", child_key).join(distinct_keys, F.col("_ck") == F.col("_pk"), "left_anti")
    keep = (parent_nulls == F.lit(0)) & (F.col("_ck").isNotNull() | (parent_rows == F.lit(0)))
    return candidates.filter(keep).drop("_ck")


def unmatched(child: DataFrame, child_key: Column, parent: DataFrame, parent_key: Column) -> DataFrame:
    """Rows of ``child`` with no equal key in ``parent`` (NULL keys never match, so they are kept)."""
    keys = parent.select(parent_key.alias("_pk")).filter(F.col("_pk").isNotNull()).distinct()
    return child.withColumn("_ck", child_key).join(keys, F.col("_ck") == F.col("_pk"), "left_anti").drop("_ck")
