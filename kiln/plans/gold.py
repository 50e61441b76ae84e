"""Star schema (gold): customer and product dimensions, the sales fact and its wide form.

Business keys are matched across systems ignoring case and trailing spaces.
Every join is a ``lookup_join``, whose strategy adaptive execution picks from
measured sizes. Dimension rows are numbered only where a result carries their
surrogate keys; ``wide_sales`` joins them unnumbered.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kiln.functions import cleanse as C
from kiln.operators.joins import lookup_join
from kiln.operators.keys import assign_keys
from kiln.plans import silver as S

CUSTOMER_COLUMNS = [
    "customer_id",
    "customer_number",
    "first_name",
    "last_name",
    "country",
    "marital_status",
    "gender",
    "birthdate",
    "create_date",
]

PRODUCT_COLUMNS = [
    "product_id",
    "product_number",
    "category_id",
    "product_name",
    "category",
    "sub_category",
    "maintenance",
    "product_line",
    "product_cost",
    "start_date",
]

FACT_COLUMNS = [
    "order_number",
    "customer_key",
    "product_key",
    "order_date",
    "shipping_date",
    "due_date",
    "sales_amount",
    "quantity",
    "price",
]

# Cleansed order-line columns and their names in the star schema.
BUSINESS_NAMES = {
    "sls_ord_num": "order_number",
    "sls_order_dt": "order_date",
    "sls_ship_dt": "shipping_date",
    "sls_due_dt": "due_date",
    "sls_sales": "sales_amount",
    "sls_quantity": "quantity",
    "sls_price": "price",
}

FLAT_CUSTOMER = ["customer_number", "country", "gender", "marital_status", "birthdate"]
FLAT_PRODUCT = ["product_number", "product_name", "category", "sub_category", "product_line", "product_cost"]


def customer_attributes(customers: DataFrame, demographics: DataFrame, locations: DataFrame) -> DataFrame:
    """Cleansed customers with ERP birth date, gender and country; a repeated ERP number repeats the customer."""
    demo = demographics.select(C.match_key("cid").alias("_demo_key"), "bdate", "gen")
    loc = locations.select(C.match_key("cid").alias("_loc_key"), "cntry")
    joined = lookup_join(customers, demo, C.match_key("cst_key"), "_demo_key")
    joined = lookup_join(joined, loc, C.match_key("cst_key"), "_loc_key")
    return joined.select(
        F.col("cst_id").alias("customer_id"),
        F.col("cst_key").alias("customer_number"),
        F.col("cst_firstname").alias("first_name"),
        F.col("cst_lastname").alias("last_name"),
        F.col("cntry").alias("country"),
        F.col("cst_marital_status").alias("marital_status"),
        C.prefer_source("cst_gndr", "gen").alias("gender"),
        F.col("bdate").alias("birthdate"),
        F.col("cst_create_date").alias("create_date"),
    )


def dim_customers(customers: DataFrame, demographics: DataFrame, locations: DataFrame) -> DataFrame:
    """Customer dimension, numbered by id in text order (10 before 9), then by the other columns, binary, NULL first."""
    rows = customer_attributes(customers, demographics, locations)
    return assign_keys(rows, [F.col(c).asc_nulls_first() for c in CUSTOMER_COLUMNS], "customer_key")


def current_products(products: DataFrame) -> DataFrame:
    """Product versions with an open validity range."""
    return products.filter(F.col("prd_end_dt").isNull())


def product_attributes(products: DataFrame, categories: DataFrame) -> DataFrame:
    """Current product versions with category attributes."""
    cats = categories.select(C.match_key("id").alias("_cat_key"), "cat", "subcat", "maintenance")
    joined = lookup_join(current_products(products), cats, C.match_key("cat_id"), "_cat_key")
    return joined.select(
        F.col("prd_id").alias("product_id"),
        F.col("prd_key").alias("product_number"),
        F.col("cat_id").alias("category_id"),
        F.col("prd_nm").alias("product_name"),
        F.col("cat").alias("category"),
        F.col("subcat").alias("sub_category"),
        "maintenance",
        F.col("prd_line").alias("product_line"),
        F.col("prd_cost").alias("product_cost"),
        F.col("prd_start_dt").alias("start_date"),
    )


def dim_products(products: DataFrame, categories: DataFrame) -> DataFrame:
    """Product dimension, numbered by start date, then product number."""
    rows = product_attributes(products, categories)
    order = ["start_date", "product_number", "product_id"] + [
        c for c in PRODUCT_COLUMNS if c not in ("start_date", "product_number", "product_id")
    ]
    keyed = assign_keys(rows, [F.col(c).asc_nulls_first() for c in order], "product_key")
    return keyed.select("product_key", *PRODUCT_COLUMNS)


def _attach_dimensions(sales: DataFrame, customers: DataFrame, products: DataFrame, cust_cols, prod_cols) -> DataFrame:
    """Order lines under their business names with the wanted dimension columns; unmatched lines keep NULLs."""
    cust = customers.select(C.match_key("customer_id").alias("_cust_key"), *cust_cols)
    prod = products.select(C.match_key("product_number").alias("_prod_key"), *prod_cols)
    joined = lookup_join(sales, cust, C.match_key("sls_cust_id"), "_cust_key")
    return lookup_join(joined, prod, C.match_key("sls_prd_key"), "_prod_key").withColumnsRenamed(BUSINESS_NAMES)


def fact_sales(sales: DataFrame, customers: DataFrame, products: DataFrame) -> DataFrame:
    """Cleansed order lines with customer and product surrogate keys; unmatched lines keep NULL keys."""
    return _attach_dimensions(sales, customers, products, ["customer_key"], ["product_key"]).select(*FACT_COLUMNS)


def lines_with_product_keys(sales: DataFrame, products: DataFrame) -> DataFrame:
    """``fact_sales`` with the id of each line's customer, as ``customer_id``, in place of the surrogate key."""
    prod = products.select(C.match_key("product_number").alias("_prod_key"), "product_key")
    named = lookup_join(sales, prod, C.match_key("sls_prd_key"), "_prod_key").withColumnsRenamed(BUSINESS_NAMES)
    return named.withColumnRenamed("sls_cust_id", "customer_id").select(*["customer_id" if c == "customer_key" else c for c in FACT_COLUMNS])


def with_customer_keys(lines: DataFrame, customers: DataFrame) -> DataFrame:
    """Rows with the surrogate key of their customer in place of ``customer_id``; unmatched rows keep NULL keys.

    Given ``lines_with_product_keys``, the result is ``fact_sales``.
    """
    cust = customers.select(C.match_key("customer_id").alias("_cust_key"), "customer_key")
    return lookup_join(lines, cust, C.match_key("customer_id"), "_cust_key").select(*["customer_key" if c == "customer_id" else c for c in lines.columns])


def flat_sales(sales: DataFrame, customers: DataFrame, products: DataFrame) -> DataFrame:
    """One wide row per fact line with customer and product attributes.

    Equal to joining the fact back to both dimensions on their surrogate keys
    (which are unique), but done in the same two joins that resolve the keys,
    so the fact is shuffled or streamed past each dimension once.
    """
    joined = _attach_dimensions(sales, customers, products, ["customer_key", *FLAT_CUSTOMER], ["product_key", *FLAT_PRODUCT])
    return joined.select(*FACT_COLUMNS, *FLAT_CUSTOMER, *FLAT_PRODUCT)


def wide_sales(sales: DataFrame, customers: DataFrame, products: DataFrame) -> DataFrame:
    """``flat_sales`` without surrogate keys, for reports that need none: the dimension rows are not numbered."""
    measures = [c for c in FACT_COLUMNS if not c.endswith("_key")]
    return _attach_dimensions(sales, customers, products, FLAT_CUSTOMER, FLAT_PRODUCT).select(*measures, *FLAT_CUSTOMER, *FLAT_PRODUCT)


def sales_with_product_versions(sales: DataFrame, products: DataFrame) -> DataFrame:
    """Cleansed order lines with the product version valid on the order date, and the margin at its cost.

    Both ends of a version's range count and an open end never closes. Where
    ranges overlap, the latest start wins, then the greatest category, id, name
    and cost. Versions are chosen once per product and order date, so a line is
    never multiplied and a best-selling product is spread over its dates.
    """
    version = F.struct("prd_start_dt", "cat_id", "prd_id", "prd_nm", "prd_cost")
    versions = products.select(C.match_key("prd_key").alias("_product"), version.alias("_version"), "prd_end_dt")
    lines = sales.withColumn("_product", C.match_key("sls_prd_key"))
    days = lines.select("_product", "sls_order_dt").dropna().distinct()
    holds = (F.col("_version.prd_start_dt") <= F.col("sls_order_dt")) & (F.col("prd_end_dt").isNull() | (F.col("sls_order_dt") <= F.col("prd_end_dt")))
    valid = days.join(versions, "_product").filter(holds).groupBy("_product", "sls_order_dt").agg(F.max("_version").alias("_version"))
    cost = F.col("_version.prd_cost")
    return lines.join(valid, ["_product", "sls_order_dt"], "left").select(
        F.col("sls_ord_num").alias("order_number"),
        F.col("sls_prd_key").alias("product_number"),
        F.col("sls_order_dt").alias("order_date"),
        F.col("sls_sales").alias("sales_amount"),
        F.col("sls_quantity").alias("quantity"),
        F.col("_version.prd_id").alias("product_id"),
        F.col("_version.cat_id").alias("category_id"),
        F.col("_version.prd_nm").alias("product_name"),
        cost.alias("product_cost"),
        (F.col("sls_sales").cast("long") - F.col("sls_quantity").cast("long") * cost).alias("margin"),
    )


class Warehouse:
    """The silver and gold layers of one run, built lazily from the six raw tables.

    Each layer is computed once per instance; dimensions are materialised by
    their key assignment, so reports that reuse them do not renumber rows.
    """

    def __init__(self, raw: dict[str, DataFrame], as_of: str):
        self.raw = raw
        self.as_of = as_of

    @cached_property
    def silver(self) -> dict[str, DataFrame]:
        return S.cleanse_all(self.raw, self.as_of)

    @cached_property
    def dim_customers(self) -> DataFrame:
        s = self.silver
        return dim_customers(s["crm_cust_info"], s["erp_cust_az12"], s["erp_loc_a101"])

    @cached_property
    def dim_products(self) -> DataFrame:
        s = self.silver
        return dim_products(s["crm_prd_info"], s["erp_px_cat_g1v2"])

    @cached_property
    def fact_sales(self) -> DataFrame:
        return fact_sales(self.silver["crm_sales_details"], self.dim_customers, self.dim_products)

    def store_fact(self, path: str) -> None:
        """Write the sales fact to a new folder and read it from there, so that several uses share its joins."""
        self.fact_sales.write.parquet(path)
        self.__dict__["fact_sales"] = self.fact_sales.sparkSession.read.parquet(path)

    @cached_property
    def flat_sales(self) -> DataFrame:
        return flat_sales(self.silver["crm_sales_details"], self.dim_customers, self.dim_products)

    @cached_property
    def wide_sales(self) -> DataFrame:
        s = self.silver
        customers = customer_attributes(s["crm_cust_info"], s["erp_cust_az12"], s["erp_loc_a101"])
        return wide_sales(s["crm_sales_details"], customers, product_attributes(s["crm_prd_info"], s["erp_px_cat_g1v2"]))
