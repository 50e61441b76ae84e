"""Event-time daily totals of newly appended order lines, as a stateful stream.

The stream reads the lines appended to the cleansed sales table as they are written. A line
counts when its order date is known and its file landed at most
``max_late_days`` days (UTC calendar days) after that date; later lines are
dropped by that rule, not by arrival accident.

State is kept per (order date, event time, order number) under a watermark
one day longer than ``max_late_days`` on the event time, so it is evicted once no
counting line can still arrive. The event time is the earlier of the order
day and the landing day: a counting line is never older than its landing
day minus ``max_late_days``, and each run reads all new files at once, so
the watermark never drops a line that the rule keeps, while an order date
in the future cannot push the watermark ahead. Lines re-read after a
replayed write are removed by ``dropDuplicatesWithinWatermark`` on
(file, line).

The aggregate runs in update mode; each micro-batch's changed groups are
written to a log partitioned by batch id (replay-safe), and the report takes
each group's latest values and sums them per order date. Distinct orders are
exact: every group is one order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kiln.functions import dates as D
from kiln.sources.storage import path_exists
from kiln.streaming.order_append import APPENDED_SCHEMA, IntakeLayout

#: The folders of all batches but ``FULL_EXTRACT`` (-1). Repairs are numbered downwards from -2.
LANDED_BATCHES = "batch_id={[0-9],-[2-9],-1[0-9]}*"


def _log_path(layout: IntakeLayout) -> str:
    return f"{layout.root}/gold/daily_order_totals_log"


def _checkpoint(layout: IntakeLayout) -> str:
    return f"{layout.root}/state/checkpoints/daily_order_totals"


def _write_log(path: str, df: DataFrame, batch_id: int) -> None:
    (
        df.withColumn("batch_id", F.lit(batch_id).cast("long"))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("batch_id")
        .parquet(path)
    )


def run_daily_totals(spark: SparkSession, layout: IntakeLayout, max_late_days: int = 30) -> None:
    """Fold every appended file not yet seen into the daily totals, then stop.

    The full extract has no landing time, so none of it counts and it isn't read.
    A run reads all new files in one micro-batch. An append spreads its landing
    days over all its part files, so a watermark that moved between them would
    drop lines that count.
    """
    lines = (
        spark.readStream.schema(APPENDED_SCHEMA)
        .option("recursiveFileLookup", "true")
        .parquet(f"{layout.sales}/{LANDED_BATCHES}")
        .filter(F.col("landed_at").isNotNull())
    )
    landed_day = D.utc_date("landed_at")
    counted = lines.filter(
        F.col("sls_order_dt").isNotNull() & (F.datediff(landed_day, F.col("sls_order_dt")) <= max_late_days)
    )
    event_day = F.least(F.col("sls_order_dt"), landed_day)
    # Spark also drops what is exactly as old as the watermark, so the state is kept a day longer than lines count
    timed = counted.withColumn("event_time", F.to_timestamp(event_day)).withWatermark(
        "event_time", f"{max_late_days + 1} days"
    )
    unique = timed.dropDuplicatesWithinWatermark(["file_name", "line_no"])
    groups = unique.groupBy(F.col("sls_order_dt").alias("order_date"), "event_time", "sls_ord_num").agg(
        F.count(F.lit(1)).alias("lines"), F.sum(F.col("sls_sales").cast("long")).alias("sales_amount")
    )
    path = _log_path(layout)
    query = (
        groups.writeStream.outputMode("update")
        .foreachBatch(lambda df, batch_id: _write_log(path, df, batch_id))
        .option("checkpointLocation", _checkpoint(layout))
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def daily_totals(spark: SparkSession, layout: IntakeLayout) -> DataFrame:
    """Per order date: counted lines, distinct orders and summed cleansed amount."""
    schema = (
        "order_date DATE, event_time TIMESTAMP, sls_ord_num STRING, lines BIGINT, sales_amount BIGINT, batch_id BIGINT"
    )
    if path_exists(spark, _log_path(layout)):
        log = spark.read.schema(schema).parquet(_log_path(layout))
    else:
        log = spark.createDataFrame([], schema)
    latest = log.groupBy("order_date", "event_time", "sls_ord_num").agg(
        F.max_by(F.struct("lines", "sales_amount"), "batch_id").alias("_v")
    )
    return latest.groupBy("order_date").agg(
        F.sum("_v.lines").cast("long").alias("lines"),
        F.count_distinct("sls_ord_num").alias("orders"),
        F.sum("_v.sales_amount").cast("long").alias("sales_amount"),
    )
