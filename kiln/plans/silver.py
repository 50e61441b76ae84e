"""Cleansed (silver) tables, one function per raw table.

Each function maps a raw DataFrame to its cleansed form in one projection, so
every repair reads raw values. Only customers (latest row per id) and
products (validity ranges per raw key) shuffle; the other four are narrow
scans that Spark runs without an exchange.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kiln.functions import cleanse as C
from kiln.functions import dates as D
from kiln.operators.windows import close_ranges, keep_latest


def load_time(as_of: str) -> Column:
    """The run's load time as a TIMESTAMP_NTZ literal."""
    return F.lit(as_of).cast("timestamp_ntz")


def as_of_date(as_of: str) -> Column:
    return F.lit(as_of).cast("timestamp_ntz").cast("date")


def silver_customers(raw: DataFrame, as_of: str) -> DataFrame:
    """Latest row per non-NULL customer id, trimmed names, decoded status and gender.

    The newest ``cst_create_date`` wins and a NULL date loses to any date;
    ties go to the smallest remaining values in binary order, NULL first.
    """
    tie = ["cst_key", "cst_firstname", "cst_lastname", "cst_marital_status", "cst_gndr"]
    return customer_columns(keep_latest(raw.filter(F.col("cst_id").isNotNull()), ["cst_id"], "cst_create_date", tie), as_of)


def customer_columns(latest: DataFrame, as_of: str, keep: tuple[str, ...] = ()) -> DataFrame:
    """Trimmed names and decoded codes of customer rows; ``keep`` names input columns carried through."""
    return latest.select(
        F.col("cst_id").cast("string").alias("cst_id"),
        "cst_key",
        C.trim_spaces("cst_firstname").alias("cst_firstname"),
        C.trim_spaces("cst_lastname").alias("cst_lastname"),
        C.decode("cst_marital_status", C.MARITAL_STATUS).alias("cst_marital_status"),
        C.decode("cst_gndr", C.CRM_GENDER).alias("cst_gndr"),
        "cst_create_date",
        load_time(as_of).alias("dwh_create_date"),
        *keep,
    )


def silver_products(raw: DataFrame, as_of: str) -> DataFrame:
    """Every product version with split key, default cost, decoded line and rebuilt end date.

    Versions are grouped by the raw key (case and trailing spaces ignored)
    before it is split, so a product that moves to another category prefix
    keeps two open versions. Source end dates are ignored.
    """
    order = [
        F.col("prd_start_dt").asc_nulls_first(),
        F.col("prd_id").asc_nulls_first(),
        F.col("prd_key").asc_nulls_first(),
        F.col("prd_nm").asc_nulls_first(),
        F.col("prd_cost").asc_nulls_first(),
        F.col("prd_line").asc_nulls_first(),
        F.col("prd_end_dt").asc_nulls_first(),
    ]
    ranged = close_ranges(raw, C.match_key("prd_key"), "prd_start_dt", order, "_end")
    return ranged.select(
        F.col("prd_id").cast("string").alias("prd_id"),
        C.product_category_id("prd_key").alias("cat_id"),
        C.product_number("prd_key").alias("prd_key"),
        "prd_nm",
        C.fill_default("prd_cost", 0).alias("prd_cost"),
        C.decode("prd_line", C.PRODUCT_LINE).alias("prd_line"),
        F.col("prd_start_dt").cast("date").alias("prd_start_dt"),
        F.col("_end").alias("prd_end_dt"),
        load_time(as_of).alias("dwh_create_date"),
    )


def silver_sales(
    raw: DataFrame, as_of: str, due_from: str = "sls_ship_dt", keep: tuple[str, ...] = ()
) -> DataFrame:
    """Every order line with aligned product key, parsed dates and repaired measures.

    By default the due date is parsed from the raw ship date, as the
    warehouse has always done; ``due_from="sls_due_dt"`` uses the raw due date.
    ``keep`` names input columns carried through unchanged (lineage such as
    the landed file and line number).
    """
    s, q, p = F.col("sls_sales"), F.col("sls_quantity"), F.col("sls_price")
    return raw.select(
        "sls_ord_num",
        C.replace_separator("sls_prd_key", "-", "_").alias("sls_prd_key"),
        F.col("sls_cust_id").cast("string").alias("sls_cust_id"),
        D.parse_int_date("sls_order_dt").alias("sls_order_dt"),
        D.parse_int_date("sls_ship_dt").alias("sls_ship_dt"),
        D.parse_int_date(due_from).alias("sls_due_dt"),
        C.repaired_amount(s, q, p).alias("sls_sales"),
        q.alias("sls_quantity"),
        C.repaired_price(s, q, p).alias("sls_price"),
        load_time(as_of).alias("dwh_create_date"),
        *keep,
    )


def silver_demographics(raw: DataFrame, as_of: str) -> DataFrame:
    """Customer number without its NAS prefix, no future birth dates, decoded gender."""
    return raw.select(
        C.strip_prefix("cid", "NAS").alias("cid"),
        C.null_if_after("bdate", as_of_date(as_of)).alias("bdate"),
        C.decode("gen", C.ERP_GENDER).alias("gen"),
        load_time(as_of).alias("dwh_create_date"),
    )


def silver_locations(raw: DataFrame) -> DataFrame:
    """Customer number without dashes and a standard country name; no load-time column."""
    return raw.select(
        C.replace_separator("cid", "-", "").alias("cid"),
        C.standard_country("cntry").alias("cntry"),
    )


def silver_categories(raw: DataFrame, as_of: str) -> DataFrame:
    """An unchanged copy of the category lookup with the load time."""
    return raw.select("id", "cat", "subcat", "maintenance", load_time(as_of).alias("dwh_create_date"))


def cleanse_all(raw: dict[str, DataFrame], as_of: str) -> dict[str, DataFrame]:
    """All six cleansed tables from the six raw tables, keyed by table name."""
    return {
        "crm_cust_info": silver_customers(raw["crm_cust_info"], as_of),
        "crm_prd_info": silver_products(raw["crm_prd_info"], as_of),
        "crm_sales_details": silver_sales(raw["crm_sales_details"], as_of),
        "erp_cust_az12": silver_demographics(raw["erp_cust_az12"], as_of),
        "erp_loc_a101": silver_locations(raw["erp_loc_a101"]),
        "erp_px_cat_g1v2": silver_categories(raw["erp_px_cat_g1v2"], as_of),
    }
