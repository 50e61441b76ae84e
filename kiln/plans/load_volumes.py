"""Days on which a store sent unusually few or many order lines."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kiln.functions import dates as D
from kiln.sources.extract_lines import HEADER_LINE

WEEKS = 8
LEAST_DAYS = 28
TOLERANCE = 5


def median(values: Column) -> Column:
    """The middle of an array of numbers, the mean of the middle two for an even count; NULL if it is empty."""
    ordered, count = F.sort_array(values), F.size(values)
    at = lambda place: F.element_at(ordered, F.floor(place).cast("int"))
    return F.when(count > 0, (at((count + 1) / 2) + at(count / 2 + 1)) / 2)


def store_of(file_name: str) -> Column:
    """The store in a landed file's name: what follows the last ``_st``."""
    name = F.col(file_name)
    return F.when(name.contains("_st"), F.regexp_extract(name, r"(?s)^.*_st([^_.]*)", 1))


def volume_alerts(lines: DataFrame) -> DataFrame:
    """Per store and calendar day: landed lines, what its weekday had lately, how far days stray from that, and whether this one does too much.

    Lines are counted per store and day first, so that each store's series
    holds one row a day.
    """
    landed = lines.groupBy(store_of("file_name").alias("store"), D.utc_date("landed_at").alias("day")).agg(F.count_if(F.col("line_no") != HEADER_LINE).alias("lines")).checkpoint()
    last = landed.agg(F.max("day")).scalar()
    calendar = landed.groupBy("store").agg(F.min("day").alias("first")).select("store", F.explode(F.sequence("first", last)).alias("day"))
    same = calendar["store"].eqNullSafe(landed["store"]) & (calendar["day"] == landed["day"])
    days = calendar.join(landed, same, "left").select(calendar["store"], calendar["day"], F.coalesce("lines", F.lit(0)).alias("lines"))
    series = Window.partitionBy("store").orderBy("day")
    weekday = F.array_compact(F.array(*[F.lag("lines", 7 * week).over(series) for week in range(1, WEEKS + 1)]))
    expected = days.withColumn("expected", median(weekday)).withColumn("away", F.abs(F.col("lines") - F.col("expected")))
    before = F.collect_list("away").over(series.rowsBetween(-7 * WEEKS, -1))
    spread = expected.withColumn("before", before).withColumn("spread", F.when(F.size("before") >= LEAST_DAYS, median(F.col("before"))))
    return spread.select("store", "day", "lines", "expected", "spread", (F.col("away") > TOLERANCE * F.col("spread")).alias("unusual"))
