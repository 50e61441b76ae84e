"""What changed in the customer master from one daily extract to the next.

Every load brings all customers known that day. ``load_changes`` counts what
each load added, changed and removed. ``apply_load`` keeps the type-2 history:
it compares one load with the versions that held before it and stores only the
outcome, under the load's own date, so a load applied again changes nothing.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kiln.operators.windows import keep_latest
from kiln.plans.silver import customer_columns, silver_customers
from kiln.sources.storage import path_exists

ATTRIBUTES = ["cst_key", "cst_firstname", "cst_lastname", "cst_marital_status", "cst_gndr", "cst_create_date"]

VERSIONS = (
    "cst_id STRING, cst_key STRING, cst_firstname STRING, cst_lastname STRING, cst_marital_status STRING, "
    "cst_gndr STRING, cst_create_date DATE, valid_from DATE, valid_to DATE, is_current BOOLEAN"
)


def _folder(root: str, load_date: dt.date) -> str:
    return f"{root}/load_date={load_date.isoformat()}"


def apply_load(spark: SparkSession, root: str, load: DataFrame, load_date: dt.date, previous: dt.date | None, as_of: str) -> None:
    """Store the versions that hold in a load, and those that end with it, in its own folder under ``root``.

    ``load`` holds the raw customer rows of ``load_date``; ``previous`` is the
    date of the load applied before it, if any. A finished load is left alone.
    """
    target = _folder(root, load_date)
    if path_exists(spark, f"{target}/_SUCCESS"):
        return
    now = silver_customers(load, as_of).select("cst_id", F.struct(*ATTRIBUTES).alias("new"))
    if previous is None:
        held = spark.createDataFrame([], VERSIONS)
    else:
        held = spark.read.schema(VERSIONS).parquet(_folder(root, previous)).filter("is_current")
    old = held.select("cst_id", F.struct(*ATTRIBUTES).alias("old"), "valid_from")
    both = old.join(now, "cst_id", "full").withColumn("same", F.col("old").isNotNull() & F.col("new").isNotNull() & F.col("old").eqNullSafe(F.col("new")))
    today = F.lit(load_date)
    ended = F.struct(F.col("old").alias("row"), "valid_from", F.date_sub(today, 1).alias("valid_to"))
    holds = F.struct(F.col("new").alias("row"), F.when(F.col("same"), F.col("valid_from")).otherwise(today).alias("valid_from"), F.lit(None).cast("date").alias("valid_to"))
    outcome = F.array_compact(F.array(F.when(F.col("old").isNotNull() & ~F.col("same"), ended), F.when(F.col("new").isNotNull(), holds)))
    versions = both.select("cst_id", F.explode(outcome).alias("v")).select(
        "cst_id", "v.row.*", "v.valid_from", "v.valid_to", F.col("v.valid_to").isNull().alias("is_current")
    )
    versions.write.mode("overwrite").parquet(target)


def extend_history(spark: SparkSession, root: str, loads: DataFrame, as_of: str) -> DataFrame:
    """Apply every load of ``loads`` that the history under ``root`` lacks, in date order, and return all versions.

    ``loads`` holds raw customer rows with their ``load_date``, at least all
    loads applied before. The dates (one per day) are all that reaches the driver.
    """
    dates = [r[0] for r in loads.select("load_date").distinct().orderBy("load_date").collect()]
    for previous, day in zip([None, *dates], dates):
        apply_load(spark, root, loads.filter(F.col("load_date") == day).drop("load_date"), day, previous, as_of)
    if not dates:
        return spark.createDataFrame([], VERSIONS)
    stored = spark.read.schema(f"{VERSIONS}, load_date DATE").parquet(root)
    return stored.filter(~F.col("is_current") | (F.col("load_date") == dates[-1])).drop("load_date")


def load_changes(loads: DataFrame, as_of: str) -> DataFrame:
    """Per load: customers, and how many were added, changed, unchanged and removed since the load before it.

    A customer has one row per load after cleansing, so comparing neighbouring
    loads within a customer touches as many rows as there are loads.
    """
    days = loads.select("load_date").distinct().withColumn("number", F.row_number().over(Window.orderBy("load_date")))
    raw = loads.filter(F.col("cst_id").isNotNull())
    latest = keep_latest(raw, ["load_date", "cst_id"], "cst_create_date", ["cst_key", "cst_firstname", "cst_lastname", "cst_marital_status", "cst_gndr"])
    rows = customer_columns(latest, as_of, keep=("load_date",)).join(days, "load_date").select("cst_id", "number", F.struct(*ATTRIBUTES).alias("row"))
    loads_of_customer = Window.partitionBy("cst_id").orderBy("number")
    before, number = F.lag("number").over(loads_of_customer), F.col("number")
    seen = rows.select(
        "number",
        F.when(before.isNull() | (before < number - 1), "added").when(F.lag("row").over(loads_of_customer).eqNullSafe(F.col("row")), "unchanged").otherwise("changed").alias("kind"),
        F.coalesce(F.lead("number").over(loads_of_customer) > number + 1, F.lit(True)).alias("leaves"),
    )
    events = F.array_compact(F.array(F.struct("number", "kind"), F.when(F.col("leaves"), F.struct((number + 1).alias("number"), F.lit("removed").alias("kind")))))
    kinds = ("added", "changed", "unchanged", "removed")
    counts = seen.select(F.inline(events)).groupBy("number").agg(*[F.count_if(F.col("kind") == k).alias(k) for k in kinds])
    found = days.join(counts, "number", "left").select("load_date", *[F.coalesce(k, F.lit(0)).cast("long").alias(k) for k in kinds])
    return found.select("load_date", (F.col("added") + F.col("changed") + F.col("unchanged")).alias("customers"), *kinds)
