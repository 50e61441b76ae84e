"""Monthly sales totals that grow with every batch of landed lines.

Each batch leaves one row per order month: sums, and sketches from which
distinct customers and orders are estimated. Sums and sketches of different
batches and months can be put together, so months, quarters and years are all
answered from these few rows, without a look at the lines. A batch written again
replaces its own rows, so nothing counts twice after a restart.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kiln.streaming.order_append import Follower, IntakeLayout

GRAINS = ("month", "quarter", "year")

#: The sketches keep 2 ** SKETCH registers: the estimates' standard error is 0.8%.
SKETCH = 14

STORED = "month DATE, lines BIGINT, sales_amount BIGINT, quantity BIGINT, customers BINARY, orders BINARY, batch_id BIGINT"


def totals_path(layout: IntakeLayout) -> str:
    return f"{layout.root}/gold/monthly_totals"


def month_rows(lines: DataFrame) -> DataFrame:
    """One row per order month of cleansed lines; lines without an order date share the NULL month."""
    return lines.groupBy(F.trunc("sls_order_dt", "month").alias("month")).agg(
        F.count("*").alias("lines"),
        F.sum(F.col("sls_sales").cast("long")).alias("sales_amount"),
        F.sum(F.col("sls_quantity").cast("long")).alias("quantity"),
        F.hll_sketch_agg("sls_cust_id", SKETCH).alias("customers"),
        F.hll_sketch_agg("sls_ord_num", SKETCH).alias("orders"),
    )


def keep_totals(layout: IntakeLayout) -> Follower:
    """A follower of the order load that stores the totals of each batch."""

    def store(lines: DataFrame, batch_id: int) -> None:
        rows = month_rows(lines).withColumn("batch_id", F.lit(batch_id).cast("long"))
        rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("batch_id").parquet(totals_path(layout))

    return store


def period_totals(spark: SparkSession, layout: IntakeLayout) -> DataFrame:
    """Lines, estimated orders and customers, amount and quantity per month, quarter and year."""
    stored = spark.read.schema(STORED).parquet(totals_path(layout))
    periods = F.array(*[F.struct(F.lit(g).alias("grain"), F.trunc("month", g).alias("period_start")) for g in GRAINS])
    estimate = lambda c: F.hll_sketch_estimate(F.hll_union_agg(c)).alias(c)
    return stored.select("*", F.inline(periods)).groupBy("grain", "period_start").agg(
        F.sum("lines").alias("lines"), estimate("orders"), estimate("customers"), F.sum("sales_amount").alias("sales_amount"), F.sum("quantity").alias("quantity")
    )
