"""Quarantined order lines that can be mended without loss rejoin the load.

Some stores export lines in another dialect: with semicolons, or with the whole
line in quotes. Such a line is rewritten, parsed again and, if its order is new or
came with the same landed file, added to the cleansed table and the sales fact as
a batch of its own. Each run looks only at lines that no run has judged before, and
records its verdicts last; a run that stopped halfway is done again under the same
batch number, so nothing is added twice.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kiln.functions import cleanse as C
from kiln.plans.keymap import KeyMaps
from kiln.sources.extract_lines import try_parse_lines
from kiln.sources.schemas import SALES_FIELDS
from kiln.sources.storage import path_exists
from kiln.streaming.order_append import FULL_EXTRACT, ORIGIN, QUARANTINE_SCHEMA, STORED_SCHEMA, Follower, IntakeLayout, add_lines, write_partition

FIELDS = [name for name, _ in SALES_FIELDS]
REPAIRS_SCHEMA = "file_name STRING, line_no INT, repaired BOOLEAN, appended BOOLEAN, " + ", ".join(f"{n} {t}" for n, t in SALES_FIELDS) + ", batch_id BIGINT"


def mended(line: Column) -> Column:
    """The line without one trailing carriage return and without quotes around it, its semicolons as commas."""
    text = F.regexp_replace(line, r"\r\z", "")
    quoted = (F.length(text) > 1) & text.startswith('"') & text.endswith('"')
    return F.translate(F.when(quoted, F.substr(text, F.lit(2), F.length(text) - 2)).otherwise(text), ";", ",")


def repairs(spark: SparkSession, layout: IntakeLayout) -> DataFrame:
    """Every judged line: whether it was repaired and whether it was appended, with its raw fields if repaired."""
    if not path_exists(spark, layout.repairs):
        return spark.createDataFrame([], REPAIRS_SCHEMA)
    return spark.read.schema(REPAIRS_SCHEMA).parquet(layout.repairs)


def quarantined(spark: SparkSession, layout: IntakeLayout) -> DataFrame:
    """The lines still in quarantine: those beyond repair and those not yet judged."""
    lines = spark.read.schema(QUARANTINE_SCHEMA).parquet(layout.quarantine)
    return lines.join(repairs(spark, layout).filter("repaired"), [*ORIGIN], "left_anti").drop("batch_id")


def with_first_file(lines: DataFrame, stored: DataFrame) -> DataFrame:
    """Add ``appended``: whether no stored row of the order, and no other given line, is from an earlier file.

    Rows of the full extract are from no file and count as earlier than all.
    """
    place = F.struct("landed_at", "file_name")
    keyed = lines.withColumn("_order", C.match_key("sls_ord_num")).withColumn("_place", place)
    wanted = keyed.select("_order", "_place").filter(F.col("_order").isNotNull())
    owners = stored.select(C.match_key("sls_ord_num").alias("_order"), place.alias("_place")).join(wanted.select("_order").distinct(), "_order", "left_semi")
    first = owners.union(wanted).groupBy("_order").agg(F.min("_place").alias("_first"))
    appended = F.coalesce(F.col("_place") == F.col("_first"), F.lit(False))
    return keyed.join(first, "_order", "left").withColumn("appended", appended).drop("_order", "_place", "_first")


def repair_quarantine(spark: SparkSession, layout: IntakeLayout, as_of: str, keys: KeyMaps | None = None, follower: Follower | None = None) -> None:
    """Judge every quarantined line not judged before, and append the mended lines of new orders.

    ``keys`` and ``follower`` are those of the order load. Run it between loads,
    not beside one.
    """
    judged = repairs(spark, layout)
    batch_id = (judged.agg(F.min("batch_id")).first()[0] or FULL_EXTRACT) - 1
    waiting = spark.read.schema(QUARANTINE_SCHEMA).parquet(layout.quarantine).join(judged, [*ORIGIN], "left_anti")
    parsed = try_parse_lines(waiting.withColumn("line", mended(F.col("line"))), keep=("landed_at",)).withColumnRenamed("accepted", "repaired")
    stored = spark.read.schema(STORED_SCHEMA).parquet(layout.sales).filter(F.col("batch_id") != batch_id)
    verdicts = with_first_file(parsed, stored).checkpoint()
    add_lines(spark, layout, as_of, keys, follower, verdicts.filter("appended"), batch_id)
    write_partition(verdicts.select(*ORIGIN, "repaired", "appended", *FIELDS), layout.repairs, batch_id)
