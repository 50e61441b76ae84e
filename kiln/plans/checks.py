"""The warehouse's data-quality checks, over raw, cleansed and star-schema tables.

Every check is a function of DataFrames returning the offending rows (or a
profile). The two suites run all of them in one job, store each check's rows
under its own name and return a summary; ``contract_violations`` folds the
catalog's row rules into one aggregate per table.
"""

from __future__ import annotations

import os
import time
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kiln.functions import cleanse as C
from kiln.functions import dates as D
from kiln.operators import quality as Q
from kiln.operators.joins import not_in, unmatched
from kiln.plans.gold import FACT_COLUMNS, Warehouse, current_products
from kiln.sources.schemas import column_names, RAW

RAW_SALES_COLUMNS = column_names(RAW["crm_sales_details"])
SILVER_SALES_COLUMNS = RAW_SALES_COLUMNS  # same names; the load time is dropped in checks
BIRTH_LOW = "1925-01-01"
ORDER_DATE_LOW = 19000101
ORDER_DATE_HIGH = 20300101
SUITE_CONCURRENCY = 8


# ---- raw and cleansed checks -------------------------------------------------


def customer_id_issues(raw_customers: DataFrame) -> DataFrame:
    return Q.bad_keys(raw_customers, ["cst_id"])


def product_id_issues(silver_products: DataFrame) -> DataFrame:
    return Q.bad_keys(silver_products, ["prd_id"])


def untrimmed_customer_text(raw_customers: DataFrame) -> DataFrame:
    cols = ["cst_firstname", "cst_lastname", "cst_marital_status", "cst_gndr"]
    return Q.flagged_values(raw_customers, cols, Q.has_leading_space)


def untrimmed_sales_keys(raw_sales: DataFrame) -> DataFrame:
    return raw_sales.filter(Q.has_leading_space("sls_ord_num") | Q.has_leading_space("sls_prd_key"))


def untrimmed_erp_keys(raw_demographics: DataFrame, raw_locations: DataFrame) -> DataFrame:
    demo = raw_demographics.filter(Q.has_leading_space("cid")).select(F.lit("demographics").alias("source"), "cid")
    loc = raw_locations.filter(Q.has_leading_space("cid")).select(F.lit("locations").alias("source"), "cid")
    return demo.unionByName(loc)


def untrimmed_category_text(raw_categories: DataFrame) -> DataFrame:
    return Q.flagged_values(raw_categories, ["id", "cat", "subcat", "maintenance"], Q.has_leading_space).distinct()


def untrimmed_product_names(silver_products: DataFrame) -> DataFrame:
    return silver_products.filter(Q.has_leading_space("prd_nm")).select("prd_id", "prd_nm")


def bad_product_costs(silver_products: DataFrame) -> DataFrame:
    return silver_products.filter(F.col("prd_cost").isNull() | (F.col("prd_cost") < 0)).select("prd_id", "prd_cost")


def inverted_product_ranges(silver_products: DataFrame) -> DataFrame:
    return silver_products.filter(F.col("prd_end_dt") < F.col("prd_start_dt")).select(
        "prd_id", "prd_key", "prd_start_dt", "prd_end_dt"
    )


def bad_order_dates(raw_sales: DataFrame) -> DataFrame:
    return raw_sales.filter(D.int_date_out_of_range("sls_order_dt", ORDER_DATE_LOW, ORDER_DATE_HIGH)).select(
        "sls_order_dt"
    )


def impossible_calendar_dates(raw_sales: DataFrame) -> DataFrame:
    return Q.flagged_values(
        raw_sales, ["sls_order_dt", "sls_ship_dt", "sls_due_dt"], lambda v: D.is_impossible_int_date(v.cast("int"))
    ).select("column_name", F.col("value").cast("int").alias("value"))


def out_of_sequence(sales: DataFrame) -> DataFrame:
    """Lines ordered after their ship or due date; NULL dates never qualify."""
    cond = (F.col("sls_order_dt") > F.col("sls_ship_dt")) | (F.col("sls_order_dt") > F.col("sls_due_dt"))
    return sales.filter(F.coalesce(cond, F.lit(False))).select(*SILVER_SALES_COLUMNS)


def bad_measures(sales: DataFrame, absolute_price: bool) -> DataFrame:
    """Distinct (amount, quantity, price) triples that are missing, non-positive or inconsistent."""
    s, q, p = F.col("sls_sales"), F.col("sls_quantity"), F.col("sls_price")
    price = F.abs(p.cast("long")) if absolute_price else p.cast("long")
    cond = (
        (s.cast("long") != q.cast("long") * price)
        | (s <= 0)
        | (q <= 0)
        | (p <= 0)
        | s.isNull()
        | q.isNull()
        | p.isNull()
    )
    return sales.filter(cond).select("sls_sales", "sls_quantity", "sls_price").distinct()


def implausible_birthdates(raw_demographics: DataFrame, as_of: str) -> DataFrame:
    run_day = F.lit(as_of).cast("timestamp_ntz").cast("date")
    bdate = F.col("bdate")
    return raw_demographics.filter((bdate < F.lit(BIRTH_LOW).cast("date")) | (bdate > run_day)).select("bdate")


def unaligned_demographic_keys(raw_demographics: DataFrame, silver_customers: DataFrame) -> DataFrame:
    key = C.match_key(C.strip_prefix("cid", "NAS"))
    return not_in(raw_demographics, key, silver_customers, C.match_key("cst_key")).select("cid")


def unaligned_location_keys(raw_locations: DataFrame, silver_customers: DataFrame) -> DataFrame:
    cleaned = raw_locations.select(C.replace_separator("cid", "-", "").alias("cleaned_cid"))
    return not_in(cleaned, C.match_key("cleaned_cid"), silver_customers, C.match_key("cst_key"))


def erp_duplicate_keys(silver_demographics: DataFrame, silver_locations: DataFrame) -> DataFrame:
    def per(source: str, df: DataFrame) -> DataFrame:
        dup = Q.duplicate_normalised(df, "cid", C.match_key("cid"), "cid")
        return dup.select(F.lit(source).alias("source"), "cid", "row_count")

    return per("demographics", silver_demographics).unionByName(per("locations", silver_locations))


def order_line_duplicates(raw_sales: DataFrame) -> DataFrame:
    """Raw order lines that repeat exactly (NULL equal to NULL), with the number of copies."""
    return Q.duplicate_keys(raw_sales, RAW_SALES_COLUMNS, "copies")


def product_start_ties(raw_products: DataFrame) -> DataFrame:
    counted = raw_products.groupBy(C.match_key("prd_key").alias("_k"), "prd_start_dt").agg(
        F.min("prd_key").alias("prd_key"), F.count(F.lit(1)).alias("versions")
    )
    return counted.filter(F.col("versions") > 1).select("prd_key", "prd_start_dt", "versions")


def product_number_conflicts(silver_products: DataFrame) -> DataFrame:
    current = current_products(silver_products)
    dup = Q.duplicate_normalised(current, "prd_key", C.match_key("prd_key"), "product_number", "current_rows")
    return dup


def domain_profile(raw_customers: DataFrame, silver: dict[str, DataFrame], dim_customers: DataFrame) -> DataFrame:
    sources = [
        ("raw.cst_gndr", raw_customers, "cst_gndr"),
        ("raw.cst_marital_status", raw_customers, "cst_marital_status"),
        ("silver.cst_gndr", silver["crm_cust_info"], "cst_gndr"),
        ("silver.cst_marital_status", silver["crm_cust_info"], "cst_marital_status"),
        ("silver.prd_line", silver["crm_prd_info"], "prd_line"),
        ("silver.cntry", silver["erp_loc_a101"], "cntry"),
        ("gold.gender", dim_customers, "gender"),
    ]
    out = None
    for name, df, col in sources:
        part = df.select(F.lit(name).alias("profile"), F.col(col).alias("value")).distinct()
        out = part if out is None else out.unionByName(part)
    return out


# ---- star-schema checks ------------------------------------------------------


def dim_customer_duplicate_ids(dim_customers: DataFrame) -> DataFrame:
    return Q.duplicate_keys(dim_customers, ["customer_id"])


def dim_product_duplicate_ids(dim_products: DataFrame) -> DataFrame:
    return Q.duplicate_keys(dim_products, ["product_id"])


def dim_customer_null_keys(dim_customers: DataFrame) -> DataFrame:
    return Q.null_rows(dim_customers, ["customer_key", "customer_id"])


def dim_product_null_keys(dim_products: DataFrame) -> DataFrame:
    return Q.null_rows(dim_products, ["product_key", "start_date"])


def orphan_sales(fact: DataFrame, key: str) -> DataFrame:
    """Fact lines whose surrogate key found no dimension row (left join, so the key is NULL)."""
    return fact.filter(F.col(key).isNull()).select(*FACT_COLUMNS)


def product_category_orphans(silver_products: DataFrame, silver_categories: DataFrame) -> DataFrame:
    current = current_products(silver_products)
    missing = unmatched(current, C.match_key("cat_id"), silver_categories, C.match_key("id"))
    return missing.groupBy(F.col("cat_id").alias("category_id")).agg(F.count(F.lit(1)).alias("products"))


def fact_grain_violations(fact: DataFrame) -> DataFrame:
    return Q.duplicate_keys(fact, ["order_number", "product_key"], "lines")


# ---- suites --------------------------------------------------------------------


def silver_checks(wh: Warehouse) -> dict[str, DataFrame]:
    """The forty raw and cleansed-layer checks, by name."""
    raw, s = wh.raw, wh.silver
    cust, prd, sales = s["crm_cust_info"], s["crm_prd_info"], s["crm_sales_details"]
    loc, cat = s["erp_loc_a101"], s["erp_px_cat_g1v2"]
    rc, rs = raw["crm_cust_info"], raw["crm_sales_details"]

    def spaces(df, col, side=Q.has_leading_space):
        return df.filter(side(col)).select(col)

    checks: dict[str, DataFrame] = {
        "raw_customer_id_issues": customer_id_issues(rc),
        "raw_customer_firstname_spaces": spaces(rc, "cst_firstname"),
        "raw_customer_lastname_spaces": spaces(rc, "cst_lastname"),
        "raw_customer_gender_spaces": spaces(rc, "cst_gndr"),
        "raw_customer_marital_spaces": spaces(rc, "cst_marital_status"),
        "raw_customer_gender_domain": Q.domain_values(rc, "cst_gndr"),
        "raw_customer_marital_domain": Q.domain_values(rc, "cst_marital_status"),
        "silver_customer_firstname_spaces": spaces(cust, "cst_firstname"),
        "silver_customer_lastname_spaces": spaces(cust, "cst_lastname"),
        "silver_customer_gender_domain": Q.domain_values(cust, "cst_gndr"),
        "silver_customer_marital_domain": Q.domain_values(cust, "cst_marital_status"),
        "silver_customer_volume": cust.agg(F.count(F.lit(1)).alias("row_count")),
        "silver_customer_rows": cust,
        "silver_product_id_issues": product_id_issues(prd),
        "silver_product_name_spaces": spaces(prd, "prd_nm"),
        "silver_product_bad_costs": bad_product_costs(prd).select("prd_cost"),
        "silver_product_line_domain": Q.domain_values(prd, "prd_line"),
        "silver_product_inverted_ranges": prd.filter(F.col("prd_end_dt") < F.col("prd_start_dt")),
        "silver_product_rows": prd,
        "raw_sales_order_number_spaces": rs.filter(Q.has_leading_space("sls_ord_num")),
        "raw_sales_product_key_spaces": rs.filter(Q.has_leading_space("sls_prd_key")),
        "raw_sales_customer_id_spaces": rs.filter(Q.has_leading_space(F.col("sls_cust_id").cast("string"))),
        "raw_sales_bad_order_dates": bad_order_dates(rs),
        "raw_sales_out_of_sequence": out_of_sequence(rs),
        "raw_sales_bad_measures": bad_measures(rs, absolute_price=True),
        "silver_sales_bad_measures": bad_measures(sales, absolute_price=False),
        "silver_sales_out_of_sequence": out_of_sequence(sales),
        "silver_sales_rows": sales,
        "raw_demographics_key_spaces": raw["erp_cust_az12"].filter(Q.has_leading_space("cid")),
        "raw_demographics_unaligned_keys": unaligned_demographic_keys(raw["erp_cust_az12"], cust),
        "raw_demographics_implausible_birthdates": implausible_birthdates(raw["erp_cust_az12"], wh.as_of),
        "raw_locations_key_spaces": raw["erp_loc_a101"].filter(Q.has_leading_space("cid")),
        "raw_locations_unaligned_keys": unaligned_location_keys(raw["erp_loc_a101"], cust),
        "silver_location_country_domain": Q.domain_values(loc, "cntry"),
        "silver_location_rows": loc,
        "raw_category_id_spaces": raw["erp_px_cat_g1v2"].filter(Q.has_leading_space("id")),
        "raw_category_cat_spaces": spaces(raw["erp_px_cat_g1v2"], "cat").distinct(),
        "raw_category_subcat_spaces": spaces(raw["erp_px_cat_g1v2"], "subcat").distinct(),
        "raw_category_maintenance_spaces": spaces(raw["erp_px_cat_g1v2"], "maintenance").distinct(),
        "silver_category_rows": cat,
    }
    return checks


def gold_checks(wh: Warehouse, preview_rows: int = 100) -> dict[str, DataFrame]:
    """The thirteen star-schema checks, by name."""
    dc, dp, fact = wh.dim_customers, wh.dim_products, wh.fact_sales
    return {
        "dim_customer_duplicate_ids": dim_customer_duplicate_ids(dc),
        "dim_customer_gender_domain": Q.domain_values(dc, "gender"),
        "dim_customer_preview": dc.limit(preview_rows),
        "dim_customer_null_keys": Q.null_rows(dc, ["customer_key"]),
        "dim_customer_null_ids": Q.null_rows(dc, ["customer_id"]),
        "dim_product_duplicate_ids": dim_product_duplicate_ids(dp),
        "dim_product_preview": dp.limit(preview_rows),
        "dim_product_null_keys": Q.null_rows(dp, ["product_key"]),
        "dim_product_null_start_dates": Q.null_rows(dp, ["start_date"]),
        "fact_preview": fact.limit(preview_rows),
        "fact_volume": fact.agg(F.count(F.lit(1)).alias("row_count")),
        "fact_orphan_customers": orphan_sales(fact, "customer_key"),
        "fact_orphan_products": orphan_sales(fact, "product_key"),
    }


# Checks whose rows describe the data rather than flag problems.
PROFILES = ("_domain", "_volume", "_rows", "_preview")
# Profiles of a whole table are counted; a copy would only repeat the stored table.
WHOLE_TABLE = "_rows"


def run_suite(spark: SparkSession, checks: dict[str, DataFrame], layer: str, out_dir: str) -> DataFrame:
    """Store each check's rows as its own Parquet table and return one summary row per check.

    Profiles of a whole table are only counted, and ``stored_at`` is NULL.

    Each table is written once and counted from the written files, so a check
    is computed once however large its input. Checks are independent, so up
    to ``SUITE_CONCURRENCY`` of them are submitted as concurrent Spark jobs:
    the many small checks fill the cores while a large one runs.
    """

    def run(name: str) -> tuple:
        path = None if name.endswith(WHOLE_TABLE) else os.path.join(out_dir, layer, name)
        started = time.monotonic()
        if path is None:
            found = checks[name].count()
        else:
            checks[name].write.mode("overwrite").parquet(path)
            found = spark.read.parquet(path).count()
        kind = "profile" if name.endswith(PROFILES) else "check"
        return (layer, name, kind, int(found), path, round(time.monotonic() - started, 3))

    with ThreadPoolExecutor(max_workers=max(1, min(SUITE_CONCURRENCY, len(checks)))) as pool:
        rows = list(pool.map(run, checks))
    schema = "layer STRING, check_name STRING, kind STRING, rows_found BIGINT, stored_at STRING, seconds DOUBLE"
    return spark.createDataFrame(rows, schema)


# ---- catalog rules -------------------------------------------------------------

def contract_violations(wh: Warehouse) -> DataFrame:
    """Violations per catalog rule over the star schema: not-null, domain, range and grain rules.

    Row rules of one table are evaluated in a single aggregate of
    ``count_if`` expressions (one scan per table); grain rules are grouped
    duplicate counts.
    """
    dc, dp, fact = wh.dim_customers, wh.dim_products, wh.fact_sales
    as_of_day = F.lit(wh.as_of).cast("timestamp_ntz").cast("date")
    genders = ["Male", "Female", "N/A"]
    statuses = ["Single", "Married", "N/A"]
    lines = ["Mountain", "Road", "Other Sales", "Touring", "N/A"]
    rules = {
        "dim_customers": [
            ("customer_key not null", F.col("customer_key").isNull()),
            ("customer_id not null", F.col("customer_id").isNull()),
            ("customer_number not null", F.col("customer_number").isNull()),
            ("gender in domain", ~F.coalesce(F.col("gender").isin(genders), F.lit(False))),
            ("marital_status in domain", ~F.coalesce(F.col("marital_status").isin(statuses), F.lit(False))),
            ("birthdate not after run date", F.col("birthdate") > as_of_day),
            ("birthdate on or after 1925-01-01", F.col("birthdate") < F.lit(BIRTH_LOW).cast("date")),
        ],
        "dim_products": [
            ("product_key not null", F.col("product_key").isNull()),
            ("product_number not null", F.col("product_number").isNull()),
            ("start_date not null", F.col("start_date").isNull()),
            ("product_cost not negative", F.col("product_cost") < 0),
            ("product_line in domain", ~F.coalesce(F.col("product_line").isin(lines), F.lit(False))),
            ("category present", F.col("category").isNull()),
            ("maintenance is Yes or No", ~F.coalesce(F.col("maintenance").isin("Yes", "No"), F.lit(False))),
        ],
        "fact_sales": [
            ("order_number not null", F.col("order_number").isNull()),
            ("customer_key not null", F.col("customer_key").isNull()),
            ("product_key not null", F.col("product_key").isNull()),
            ("order_date not null", F.col("order_date").isNull()),
            ("order_date within 2010-01-01 and 2014-12-31",
             ~F.coalesce(F.col("order_date").between(F.lit("2010-01-01").cast("date"),
                                                     F.lit("2014-12-31").cast("date")), F.lit(True))),
            ("shipping_date not before order_date", F.col("shipping_date") < F.col("order_date")),
            ("due_date not before order_date", F.col("due_date") < F.col("order_date")),
            ("sales_amount positive", ~F.coalesce(F.col("sales_amount") > 0, F.lit(False))),
            ("quantity positive", ~F.coalesce(F.col("quantity") > 0, F.lit(False))),
            ("price positive", ~F.coalesce(F.col("price") > 0, F.lit(False))),
            ("sales_amount = quantity x price",
             F.col("sales_amount").cast("long") != F.col("quantity").cast("long") * F.col("price").cast("long")),
        ],
    }
    tables = {"dim_customers": dc, "dim_products": dp, "fact_sales": fact}
    parts = []
    for table, table_rules in rules.items():
        counts = tables[table].agg(*[F.count_if(cond).alias(f"r{i}") for i, (_, cond) in enumerate(table_rules)])
        entries = F.array(
            *[
                F.struct(F.lit(name).alias("rule"), F.col(f"r{i}").cast("long").alias("violations"))
                for i, (name, _) in enumerate(table_rules)
            ]
        )
        parts.append(
            counts.select(F.explode(entries).alias("_r")).select(
                F.lit(table).alias("table_name"), F.lit("row").alias("kind"), "_r.rule", "_r.violations"
            )
        )
    grains = [
        ("dim_customers", "one row per customer_id", dc, ["customer_id"]),
        ("dim_products", "one row per product_number", dp, ["product_number"]),
        ("dim_customers", "customer_key unique", dc, ["customer_key"]),
        ("dim_products", "product_key unique", dp, ["product_key"]),
        ("fact_sales", "one line per order_number and product_key", fact, ["order_number", "product_key"]),
    ]
    for table, name, df, keys in grains:
        dup = Q.duplicate_keys(df, keys, "_n")
        parts.append(
            dup.agg(F.coalesce(F.sum(F.col("_n") - 1), F.lit(0)).cast("long").alias("violations")).select(
                F.lit(table).alias("table_name"), F.lit("grain").alias("kind"), F.lit(name).alias("rule"), "violations"
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
