"""One alert for each landed order that has not shipped by its due date.

The stream follows the lines that the order load appends, and keeps the overdue
ones. An order's alert day is the day after its earliest due date, or the day its
file landed if that is later. The clock is the latest landing of any file, also of
files that brought nothing new, so it comes from the intake report. Each batch
raises the alerts whose day has come since the batch before, and those of orders
that got lines. Nothing is ever taken for late, in whatever order files arrive.

An order's lines are told apart by their line numbers, so lines read again after a
replayed write change nothing. Kept lines and alerts are stored by batch; a batch
written again replaces its own rows. An order's latest alert counts.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kiln.functions import cleanse as C
from kiln.functions import dates as D
from kiln.sources.storage import path_exists
from kiln.streaming.order_append import APPENDED_SCHEMA, INTAKE_SCHEMA, IntakeLayout, write_partition

# An overdue line, or a landing, which has only a clock. Days are counted from 1970-01-01.
SEEN = "order_number STRING, due INT, landed INT, line_no INT, clock INT, batch_id BIGINT"
LOG = "order_number STRING, due INT, alert INT, lines BIGINT, batch_id BIGINT"


def alerts_path(layout: IntakeLayout) -> str:
    return f"{layout.root}/gold/overdue_order_alerts_log"


def seen_path(layout: IntakeLayout) -> str:
    return f"{layout.root}/state/overdue_lines"


def raise_batch(spark: SparkSession, layout: IntakeLayout, news: DataFrame, batch_id: int) -> None:
    """Keep the overdue lines and landings of a batch, and raise the alerts that are due with it."""
    write_partition(news, seen_path(layout), batch_id)
    seen = spark.read.schema(SEEN).parquet(seen_path(layout)).filter(F.col("batch_id") <= batch_id)
    clock = seen.agg(F.max("clock").alias("now"), F.coalesce(F.max(F.when(F.col("batch_id") < batch_id, F.col("clock"))), F.lit(0)).alias("before")).first()
    by_due = seen.filter("order_number IS NOT NULL").groupBy("order_number", "due").agg(
        F.min("landed").alias("landed"), F.size(F.collect_set("line_no")).cast("long").alias("lines"), F.max("batch_id").alias("latest")
    )
    orders = by_due.groupBy("order_number").agg(F.min(F.struct("due", "lines")).alias("first"), F.min("landed").alias("landed"), F.max("latest").alias("latest"))
    alerts = orders.select("order_number", "first.due", F.greatest(F.col("first.due") + 1, "landed").alias("alert"), "first.lines", "latest")
    news_of = (F.col("latest") == batch_id) | (F.col("alert") > F.lit(clock["before"]))
    write_partition(alerts.filter((F.col("alert") <= F.lit(clock["now"])) & news_of).drop("latest"), alerts_path(layout), batch_id)


def raise_alerts(spark: SparkSession, layout: IntakeLayout) -> None:
    """Follow all lines and landings not yet seen, raise the alerts whose day has come, then stop."""
    stream = lambda schema, path: spark.readStream.schema(schema).option("recursiveFileLookup", "true").parquet(path).filter("landed_at IS NOT NULL")
    overdue = stream(APPENDED_SCHEMA, layout.sales).filter("promised_dt IS NOT NULL AND (sls_ship_dt IS NULL OR sls_ship_dt > promised_dt)")
    landed = F.unix_date(D.utc_date("landed_at"))
    lines = overdue.select(C.match_key("sls_ord_num").alias("order_number"), F.unix_date("promised_dt").alias("due"), landed.alias("landed"), "line_no")
    landings = stream(INTAKE_SCHEMA, layout.intake).select(landed.alias("clock"))
    query = (
        lines.unionByName(landings, allowMissingColumns=True)
        .writeStream.foreachBatch(partial(raise_batch, spark, layout))
        .option("checkpointLocation", f"{layout.root}/state/checkpoints/overdue_alerts")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def overdue_orders(spark: SparkSession, layout: IntakeLayout) -> DataFrame:
    """One row per order with an alert: its earliest missed due date, the day of the alert and the lines due then."""
    log = spark.read.schema(LOG).parquet(alerts_path(layout)) if path_exists(spark, alerts_path(layout)) else spark.createDataFrame([], LOG)
    latest = log.groupBy("order_number").agg(F.max_by(F.struct("due", "alert", "lines"), "batch_id").alias("a"))
    return latest.select("order_number", F.date_from_unix_date("a.due").alias("due_date"), F.date_from_unix_date("a.alert").alias("alert_date"), "a.lines")
