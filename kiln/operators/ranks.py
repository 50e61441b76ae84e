"""Ranks of values among all rows, without sorting the rows in one task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def share_thresholds(df: DataFrame, measure: Column, parts: int) -> list:
    """For k = 1 to ``parts - 1``, the smallest value that at least k/``parts`` of all rows are strictly below.

    NULL is below every value. A share that no value reaches has no entry, so
    there are at most ``parts - 1`` values. Equal values are counted first;
    their counts are then added up range by range, and only one row per range
    meets in a single window.
    """
    values = df.groupBy(measure.alias("value")).agg(F.count("*").alias("n"))
    # The ranges are sampled, so they are stored: every later step then sees the same ones.
    ranged = values.repartitionByRange(F.col("value").asc_nulls_first()).withColumn("range", F.spark_partition_id()).checkpoint()
    ranges = ranged.groupBy("range").agg(F.sum("n").alias("total"))
    so_far = Window.orderBy("range").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    starts = ranges.select("range", (F.sum("total").over(so_far) - F.col("total")).alias("start"))
    within = Window.partitionBy("range").orderBy(F.col("value").asc_nulls_first()).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    below = ranged.withColumn("inside", F.sum("n").over(within) - F.col("n")).join(F.broadcast(starts), "range").withColumn("below", F.col("start") + F.col("inside"))
    rows = df.count()
    found = below.filter(F.col("value").isNotNull()).agg(*[F.min(F.when(F.col("below") * parts >= k * rows, F.col("value"))) for k in range(1, parts)]).first()
    return [v for v in found if v is not None]
