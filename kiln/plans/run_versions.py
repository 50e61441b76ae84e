"""The star schema as one version per daily run, and reports as each run showed them."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kiln.plans import gold as G
from kiln.plans import silver as S
from kiln.session import shared_dir
from kiln.sources.schemas import GOLD
from kiln.sources.versions import VersionedTables

#: Order lines as stored: the fact with the id of the customer in place of the key.
LINES = GOLD["fact_sales"].replace("customer_key BIGINT", "customer_id STRING")


def publish_runs(store: VersionedTables, raw: dict[str, DataFrame], loads: DataFrame, as_of: str) -> None:
    """Publish the star schema once for each ``load_date`` of ``loads``, in date order.

    That day's rows of ``loads`` stand for the customer master. Runs already
    published are left as they are, so a stopped job goes on where it ended.
    Products and order lines don't depend on the day, so they are written once
    and named by every run; ERP attributes are cleansed once for all runs. Only the surrogate keys of customers shift from run
    to run; ``fact_of_run`` gives a run's lines the keys of its own customers.
    """
    dates = [str(r[0]) for r in loads.select("load_date").distinct().orderBy("load_date").collect()]
    published = set(store.versions())
    waiting = [d for d in dates if d not in published]
    if not waiting:
        return
    shared_dir(store.spark)
    demographics = S.silver_demographics(raw["erp_cust_az12"], as_of).checkpoint()
    locations = S.silver_locations(raw["erp_loc_a101"]).checkpoint()
    products = G.dim_products(S.silver_products(raw["crm_prd_info"], as_of), S.silver_categories(raw["erp_px_cat_g1v2"], as_of))
    lines = G.lines_with_product_keys(S.silver_sales(raw["crm_sales_details"], as_of), products)
    shared = {"dim_products": store.write("dim_products", products), "fact_sales": store.write("fact_sales", lines)}
    for day in waiting:
        master = loads.filter(F.col("load_date") == F.lit(day).cast("date")).drop("load_date")
        customers = G.dim_customers(S.silver_customers(master, as_of), demographics, locations)
        store.publish(day, shared | {"dim_customers": store.write("dim_customers", customers)})


def fact_of_run(store: VersionedTables, day: str | None = None, lines: DataFrame | None = None) -> DataFrame:
    """The sales fact as the run of ``day`` published it, by default the latest.

    ``lines`` are rows to use in place of that run's order lines, such as their sums by ``customer_id``.
    """
    day = day or store.versions()[-1]
    lines = store.read("fact_sales", LINES, day) if lines is None else lines
    return G.with_customer_keys(lines, store.read("dim_customers", GOLD["dim_customers"], day))


def sales_by_customer(lines: DataFrame) -> DataFrame:
    """Number of lines and sales amount per ``customer_id``; lines without one count under NULL."""
    return lines.groupBy("customer_id").agg(F.count("*").alias("lines"), F.sum("sales_amount").alias("sales_amount"))


def sales_by_country(customers: DataFrame, fact: DataFrame) -> DataFrame:
    """Customers, lines and sales amount per customer country; lines without a customer count under NULL.

    A row of ``fact`` is one line, or as many as its column ``lines`` says.
    """
    lines = F.sum("lines") if "lines" in fact.columns else F.count("*")
    bought = fact.groupBy("customer_key").agg(lines.alias("lines"), F.sum("sales_amount").alias("sales_amount"))
    sold = bought.join(customers.select("customer_key", "country"), "customer_key", "left")
    rows = customers.select("country", F.lit(1).alias("customers"), F.lit(0).alias("lines"), F.lit(None).cast("long").alias("sales_amount")).union(
        sold.select("country", F.lit(0), "lines", "sales_amount")
    )
    return rows.groupBy("country").agg(*[F.sum(c).alias(c) for c in ("customers", "lines", "sales_amount")])


def sales_by_country_of_runs(store: VersionedTables) -> DataFrame:
    """``sales_by_country`` of every published run, with its ``load_date``.

    Order lines that several runs share are summed by customer once, so each run
    joins its customers to those sums and not to all lines again.
    """
    shared_dir(store.spark)
    sums: dict[str, DataFrame] = {}
    reports = []
    for day in store.versions():
        stored = str(store.folders(day).get("fact_sales"))
        if stored not in sums:
            sums[stored] = sales_by_customer(store.read("fact_sales", LINES, day)).checkpoint()
        report = sales_by_country(store.read("dim_customers", GOLD["dim_customers"], day), fact_of_run(store, day, sums[stored]))
        reports.append(report.select(F.lit(day).cast("date").alias("load_date"), "*"))
    nothing = store.spark.createDataFrame([], "load_date DATE, country STRING, customers BIGINT, lines BIGINT, sales_amount BIGINT")
    return reduce(DataFrame.union, reports, nothing)
