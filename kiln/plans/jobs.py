"""Named warehouse jobs over a folder of raw tables.

Each job takes a session and the folder that holds the raw tables (one
``<table>.parquet`` per raw table) and returns a DataFrame. They read the raw
tables with declared schemas, build the layers they need and nothing more,
and leave execution to Spark: nothing is collected except bounded values
(row-count checks, hot-key lists, per-partition counts).

``as_of`` is the run's clock: load times, the future-birth-date rule and age
bands all read it, so one run gives one answer.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kiln.functions import dates as D
from kiln.operators import quality as Q
from kiln.plans import checks as K
from kiln.plans import customer_history as H
from kiln.plans import customer_reports as CR
from kiln.plans import intake as I
from kiln.plans import key_proposals as P
from kiln.plans import loads as L
from kiln.plans import margins as M
from kiln.plans import reports as R
from kiln.plans import silver as S
from kiln.plans.demand import demand_forecast
from kiln.plans.dependencies import column_dependencies as find_dependencies
from kiln.plans.gold import Warehouse, sales_with_product_versions
from kiln.plans.load_volumes import volume_alerts
from kiln.plans.run_versions import publish_runs, sales_by_country_of_runs
from kiln.sources.raw import raw_path, read_all_raw, read_raw, spread
from kiln.session import new_work_dir
from kiln.sources.schemas import CUSTOMER_LOADS, EXTRACT_LINES, RAW_TABLES
from kiln.sources.storage import TableStore
from kiln.sources.versions import VersionedTables

RUN_AS_OF = "2026-01-01 00:00:00"


def warehouse(spark: SparkSession, root: str, as_of: str = RUN_AS_OF) -> Warehouse:
    return Warehouse(read_all_raw(spark, root), as_of)


# ---- cleansed tables -----------------------------------------------------------


def silver_customers(spark: SparkSession, root: str, as_of: str = RUN_AS_OF) -> DataFrame:
    """Latest row per customer id with trimmed names and decoded codes."""
    return S.silver_customers(read_raw(spark, root, "crm_cust_info"), as_of)


def silver_products(spark: SparkSession, root: str, as_of: str = RUN_AS_OF) -> DataFrame:
    """Product versions with split keys and rebuilt validity ranges."""
    return S.silver_products(read_raw(spark, root, "crm_prd_info"), as_of)


def silver_sales(spark: SparkSession, root: str, as_of: str = RUN_AS_OF) -> DataFrame:
    """Order lines with parsed dates and repaired measures (due date from the ship date)."""
    return S.silver_sales(read_raw(spark, root, "crm_sales_details"), as_of)


def silver_sales_true_due(spark: SparkSession, root: str, as_of: str = RUN_AS_OF) -> DataFrame:
    """Order lines as in ``silver_sales`` but with the due date parsed from the raw due date."""
    return S.silver_sales(read_raw(spark, root, "crm_sales_details"), as_of, due_from="sls_due_dt")


def silver_demographics(spark: SparkSession, root: str, as_of: str = RUN_AS_OF) -> DataFrame:
    """ERP demographics with unprefixed customer numbers and decoded gender."""
    return S.silver_demographics(read_raw(spark, root, "erp_cust_az12"), as_of)


def silver_locations(spark: SparkSession, root: str, as_of: str = RUN_AS_OF) -> DataFrame:
    """ERP locations with dashless customer numbers and standard country names."""
    return S.silver_locations(read_raw(spark, root, "erp_loc_a101"))


def silver_categories(spark: SparkSession, root: str, as_of: str = RUN_AS_OF) -> DataFrame:
    """The category lookup, unchanged, with the load time."""
    return S.silver_categories(read_raw(spark, root, "erp_px_cat_g1v2"), as_of)


# ---- star schema ---------------------------------------------------------------


def dim_customers(spark: SparkSession, root: str, as_of: str = RUN_AS_OF) -> DataFrame:
    """Customer dimension with surrogate keys in text order of the customer id."""
    return warehouse(spark, root, as_of).dim_customers


def dim_products(spark: SparkSession, root: str, as_of: str = RUN_AS_OF) -> DataFrame:
    """Product dimension of current versions with category attributes."""
    return warehouse(spark, root, as_of).dim_products


def fact_sales(spark: SparkSession, root: str, as_of: str = RUN_AS_OF) -> DataFrame:
    """Sales fact with customer and product surrogate keys."""
    return warehouse(spark, root, as_of).fact_sales


def flat_sales(spark: SparkSession, root: str, as_of: str = RUN_AS_OF) -> DataFrame:
    """One wide reporting row per fact line."""
    return warehouse(spark, root, as_of).flat_sales


# ---- reports -------------------------------------------------------------------


def sales_by_country_category(spark: SparkSession, root: str, as_of: str = RUN_AS_OF) -> DataFrame:
    """Sales amount and lines by customer country and product category."""
    return R.sales_by_country_category(warehouse(spark, root, as_of).wide_sales)


def sales_by_month(spark: SparkSession, root: str, as_of: str = RUN_AS_OF) -> DataFrame:
    """Amount, quantity, distinct orders and lines per order month."""
    return R.sales_by_period(warehouse(spark, root, as_of).wide_sales, "month")


def sales_by_year(spark: SparkSession, root: str, as_of: str = RUN_AS_OF) -> DataFrame:
    """Amount, quantity, distinct orders and lines per order year."""
    return R.sales_by_period(warehouse(spark, root, as_of).wide_sales, "year")


def category_rollup(spark: SparkSession, root: str, as_of: str = RUN_AS_OF) -> DataFrame:
    """Sales by category and subcategory with subtotals and a grand total."""
    return R.category_rollup(warehouse(spark, root, as_of).wide_sales)


def product_margin(spark: SparkSession, root: str, as_of: str = RUN_AS_OF) -> DataFrame:
    """Revenue, units, cost and margin per product."""
    return R.product_margin(warehouse(spark, root, as_of).flat_sales)


def customer_segments(spark: SparkSession, root: str, as_of: str = RUN_AS_OF) -> DataFrame:
    """Customers, orders and spend by country, gender and age band."""
    return R.customer_segments(warehouse(spark, root, as_of).flat_sales, as_of)


def fulfilment_by_month(spark: SparkSession, root: str, as_of: str = RUN_AS_OF) -> DataFrame:
    """Shipping performance per order month against the true due date."""
    return R.fulfilment_by_month(silver_sales_true_due(spark, root, as_of))


def customer_purchase_summary(spark: SparkSession, root: str, as_of: str = RUN_AS_OF) -> DataFrame:
    """Orders, lines, first and last order and spend per customer."""
    return R.customer_purchase_summary(warehouse(spark, root, as_of).fact_sales)


def top_products_by_year(spark: SparkSession, root: str, as_of: str = RUN_AS_OF) -> DataFrame:
    """Ten best-selling products per order year."""
    return R.top_products_by_year(warehouse(spark, root, as_of).fact_sales)


def sales_reconciliation(spark: SparkSession, root: str, as_of: str = RUN_AS_OF) -> DataFrame:
    """Lines, amounts and quantities at the raw, cleansed and fact stages."""
    wh = warehouse(spark, root, as_of)
    return R.sales_reconciliation(wh.raw["crm_sales_details"], wh.silver["crm_sales_details"], wh.fact_sales)


def approx_customers_by_month(spark: SparkSession, root: str, as_of: str = RUN_AS_OF) -> DataFrame:
    """Estimated distinct buying customers per order month."""
    raw = read_raw(spark, root, "crm_sales_details")
    return R.approx_customers_by_month(raw.withColumn("order_date", D.parse_int_date("sls_order_dt")))


def approx_line_value_quantiles(spark: SparkSession, root: str, as_of: str = RUN_AS_OF) -> DataFrame:
    """Approximate median and 90th percentile of line amount per category."""
    return R.approx_line_value_quantiles(warehouse(spark, root, as_of).wide_sales)


# ---- checks --------------------------------------------------------------------


def customer_id_issues(spark: SparkSession, root: str, as_of: str = RUN_AS_OF) -> DataFrame:
    """Raw customer ids that repeat or are NULL."""
    return K.customer_id_issues(read_raw(spark, root, "crm_cust_info"))


def product_id_issues(spark: SparkSession, root: str, as_of: str = RUN_AS_OF) -> DataFrame:
    """Cleansed product version ids that repeat or are NULL."""
    return K.product_id_issues(silver_products(spark, root, as_of))


def dim_customer_duplicate_ids(spark: SparkSession, root: str, as_of: str = RUN_AS_OF) -> DataFrame:
    """Customer ids on more than one dimension row."""
    return K.dim_customer_duplicate_ids(dim_customers(spark, root, as_of))


def dim_product_duplicate_ids(spark: SparkSession, root: str, as_of: str = RUN_AS_OF) -> DataFrame:
    """Product ids on more than one dimension row."""
    return K.dim_product_duplicate_ids(dim_products(spark, root, as_of))


def dim_customer_null_keys(spark: SparkSession, root: str, as_of: str = RUN_AS_OF) -> DataFrame:
    """Customer dimension rows without a surrogate key or id."""
    return K.dim_customer_null_keys(dim_customers(spark, root, as_of))


def dim_product_null_keys(spark: SparkSession, root: str, as_of: str = RUN_AS_OF) -> DataFrame:
    """Product dimension rows without a surrogate key or start date."""
    return K.dim_product_null_keys(dim_products(spark, root, as_of))


def dim_customer_preview(spark: SparkSession, root: str, as_of: str = RUN_AS_OF) -> DataFrame:
    """Up to one hundred customer dimension rows."""
    return dim_customers(spark, root, as_of).limit(100)


def erp_duplicate_keys(spark: SparkSession, root: str, as_of: str = RUN_AS_OF) -> DataFrame:
    """ERP customer numbers that repeat after cleansing."""
    return K.erp_duplicate_keys(silver_demographics(spark, root, as_of), silver_locations(spark, root, as_of))


def unaligned_demographic_keys(spark: SparkSession, root: str, as_of: str = RUN_AS_OF) -> DataFrame:
    """ERP demographic numbers with no CRM customer, under NOT IN rules."""
    return K.unaligned_demographic_keys(read_raw(spark, root, "erp_cust_az12"), silver_customers(spark, root, as_of))


def unaligned_location_keys(spark: SparkSession, root: str, as_of: str = RUN_AS_OF) -> DataFrame:
    """ERP location numbers with no CRM customer, under NOT IN rules."""
    return K.unaligned_location_keys(read_raw(spark, root, "erp_loc_a101"), silver_customers(spark, root, as_of))


def orphan_sales_customers(spark: SparkSession, root: str, as_of: str = RUN_AS_OF) -> DataFrame:
    """Fact lines without a customer."""
    return K.orphan_sales(fact_sales(spark, root, as_of), "customer_key")


def orphan_sales_products(spark: SparkSession, root: str, as_of: str = RUN_AS_OF) -> DataFrame:
    """Fact lines without a current product."""
    return K.orphan_sales(fact_sales(spark, root, as_of), "product_key")


def out_of_sequence_raw(spark: SparkSession, root: str, as_of: str = RUN_AS_OF) -> DataFrame:
    """Raw lines ordered after shipping or due, as integers."""
    return K.out_of_sequence(read_raw(spark, root, "crm_sales_details"))


def out_of_sequence_clean(spark: SparkSession, root: str, as_of: str = RUN_AS_OF) -> DataFrame:
    """Cleansed lines ordered after shipping or due."""
    return K.out_of_sequence(silver_sales(spark, root, as_of))


def bad_measures_raw(spark: SparkSession, root: str, as_of: str = RUN_AS_OF) -> DataFrame:
    """Distinct bad raw measure triples."""
    return K.bad_measures(read_raw(spark, root, "crm_sales_details"), absolute_price=True)


def bad_measures_clean(spark: SparkSession, root: str, as_of: str = RUN_AS_OF) -> DataFrame:
    """Distinct measure triples still bad after repair."""
    return K.bad_measures(silver_sales(spark, root, as_of), absolute_price=False)


def product_category_orphans(spark: SparkSession, root: str, as_of: str = RUN_AS_OF) -> DataFrame:
    """Category ids of current products missing from the lookup."""
    return K.product_category_orphans(silver_products(spark, root, as_of), silver_categories(spark, root, as_of))


def product_number_conflicts(spark: SparkSession, root: str, as_of: str = RUN_AS_OF) -> DataFrame:
    """Product numbers that are current more than once."""
    return K.product_number_conflicts(silver_products(spark, root, as_of))


def product_start_ties(spark: SparkSession, root: str, as_of: str = RUN_AS_OF) -> DataFrame:
    """Raw product keys with versions starting at the same moment."""
    return K.product_start_ties(read_raw(spark, root, "crm_prd_info"))


def raw_column_profile(spark: SparkSession, root: str, as_of: str = RUN_AS_OF) -> DataFrame:
    """Rows, NULLs and distinct values per raw column."""
    out = None
    for name in RAW_TABLES:
        part = Q.column_profile(read_raw(spark, root, name), name)
        out = part if out is None else out.unionByName(part)
    return out


def fact_grain_violations(spark: SparkSession, root: str, as_of: str = RUN_AS_OF) -> DataFrame:
    """Order and product pairs on more than one fact line."""
    return K.fact_grain_violations(fact_sales(spark, root, as_of))


def impossible_calendar_dates(spark: SparkSession, root: str, as_of: str = RUN_AS_OF) -> DataFrame:
    """Eight-digit integer dates that name no real day."""
    return K.impossible_calendar_dates(read_raw(spark, root, "crm_sales_details"))


def untrimmed_customer_text(spark: SparkSession, root: str, as_of: str = RUN_AS_OF) -> DataFrame:
    """Raw customer text with leading spaces."""
    return K.untrimmed_customer_text(read_raw(spark, root, "crm_cust_info"))


def untrimmed_sales_keys(spark: SparkSession, root: str, as_of: str = RUN_AS_OF) -> DataFrame:
    """Raw order lines with leading spaces in their keys."""
    return K.untrimmed_sales_keys(read_raw(spark, root, "crm_sales_details"))


def untrimmed_erp_keys(spark: SparkSession, root: str, as_of: str = RUN_AS_OF) -> DataFrame:
    """Raw ERP customer numbers with leading spaces."""
    return K.untrimmed_erp_keys(read_raw(spark, root, "erp_cust_az12"), read_raw(spark, root, "erp_loc_a101"))


def untrimmed_category_text(spark: SparkSession, root: str, as_of: str = RUN_AS_OF) -> DataFrame:
    """Category lookup values with leading spaces."""
    return K.untrimmed_category_text(read_raw(spark, root, "erp_px_cat_g1v2"))


def untrimmed_product_names(spark: SparkSession, root: str, as_of: str = RUN_AS_OF) -> DataFrame:
    """Cleansed product names with leading spaces."""
    return K.untrimmed_product_names(silver_products(spark, root, as_of))


def domain_profile(spark: SparkSession, root: str, as_of: str = RUN_AS_OF) -> DataFrame:
    """Distinct coded values before and after cleansing."""
    wh = warehouse(spark, root, as_of)
    return K.domain_profile(wh.raw["crm_cust_info"], wh.silver, wh.dim_customers)


def bad_product_costs(spark: SparkSession, root: str, as_of: str = RUN_AS_OF) -> DataFrame:
    """Cleansed product versions with negative or missing cost."""
    return K.bad_product_costs(silver_products(spark, root, as_of))


def inverted_product_ranges(spark: SparkSession, root: str, as_of: str = RUN_AS_OF) -> DataFrame:
    """Cleansed product versions that end before they start."""
    return K.inverted_product_ranges(silver_products(spark, root, as_of))


def bad_order_dates(spark: SparkSession, root: str, as_of: str = RUN_AS_OF) -> DataFrame:
    """Raw order dates out of shape or range."""
    return K.bad_order_dates(read_raw(spark, root, "crm_sales_details"))


def implausible_birthdates(spark: SparkSession, root: str, as_of: str = RUN_AS_OF) -> DataFrame:
    """Raw birth dates before 1925 or after the run date."""
    return K.implausible_birthdates(read_raw(spark, root, "erp_cust_az12"), as_of)


def contract_violations(spark: SparkSession, root: str, as_of: str = RUN_AS_OF) -> DataFrame:
    """Violations per catalog rule across the star schema."""
    return K.contract_violations(warehouse(spark, root, as_of))


# ---- landed order-line files -------------------------------------------------------


def _lines(spark: SparkSession, root: str) -> DataFrame:
    return spread(spark.read.schema(EXTRACT_LINES).parquet(raw_path(root, "sales_extract_lines")))


def sales_extract_parse(spark: SparkSession, root: str, as_of: str = RUN_AS_OF) -> DataFrame:
    """Accepted landed lines as typed raw sales rows."""
    return I.sales_extract_parse(_lines(spark, root))


def sales_extract_quarantine(spark: SparkSession, root: str, as_of: str = RUN_AS_OF) -> DataFrame:
    """Malformed landed lines with a reason."""
    return I.sales_extract_quarantine(_lines(spark, root))


def late_extract_rows(spark: SparkSession, root: str, as_of: str = RUN_AS_OF) -> DataFrame:
    """Accepted landed lines more than seven days older than their file."""
    return I.late_extract_rows(_lines(spark, root))


def replayed_extract_files(spark: SparkSession, root: str, as_of: str = RUN_AS_OF) -> DataFrame:
    """Landed files that repeat an earlier file line for line."""
    return I.replayed_extract_files(_lines(spark, root))


# ---- loads -------------------------------------------------------------------------


def _store(spark: SparkSession, label: str) -> TableStore:
    root = new_work_dir(spark, label)
    return TableStore(spark, root, namespace_prefix=f"{label}_{root.rsplit('-', 1)[-1]}_")


def silver_load(spark: SparkSession, root: str, as_of: str = RUN_AS_OF) -> DataFrame:
    """Refresh the six cleansed tables from the raw tables; rows written per table."""
    store = _store(spark, "silver_load")
    report = L.load_silver(spark, read_all_raw(spark, root), store, as_of)
    return report.select("table_name", "row_count")


def gold_publish(spark: SparkSession, root: str, as_of: str = RUN_AS_OF) -> DataFrame:
    """Load the cleansed tables, then publish ``gold.dim_customers``, ``gold.dim_products`` and ``gold.fact_sales``; rows per table."""
    store = TableStore(spark, new_work_dir(spark, "gold_publish"))
    L.load_silver(spark, read_all_raw(spark, root), store, as_of)
    return L.publish_gold(spark, store, as_of).select("table_name", "row_count")


def table_volumes(spark: SparkSession, root: str, as_of: str = RUN_AS_OF) -> DataFrame:
    """Row counts of every cleansed and star-schema table after a load."""
    store = _store(spark, "table_volumes")
    silver = L.load_silver(spark, read_all_raw(spark, root), store, as_of)
    gold = L.publish_gold(spark, store, as_of)
    return silver.unionByName(gold).select("layer", "table_name", "row_count")


def load_audit_history(spark: SparkSession, root: str, as_of: str = RUN_AS_OF) -> DataFrame:
    """Run the cleansed load twice and return the append-only history of both runs' reports."""
    store = _store(spark, "load_audit")
    raw = read_all_raw(spark, root)
    for run_id in (1, 2):
        L.append_audit(store, run_id, L.load_silver(spark, raw, store, as_of))
    history = L.read_audit(spark, store)
    return history.select(F.col("run_id").cast("int"), "table_name", "row_count", F.col("seconds").cast("double"))


# ---- quality suites -------------------------------------------------------------------


def silver_quality_suite(spark: SparkSession, root: str, as_of: str = RUN_AS_OF) -> DataFrame:
    """Run the forty raw and cleansed-layer checks, store each one's rows, and summarise them."""
    out = new_work_dir(spark, "silver_checks")
    return K.run_suite(spark, K.silver_checks(warehouse(spark, root, as_of)), "silver", out)


def gold_quality_suite(spark: SparkSession, root: str, as_of: str = RUN_AS_OF) -> DataFrame:
    """Run the thirteen star-schema checks, store each one's rows, and summarise them."""
    out = new_work_dir(spark, "gold_checks")
    wh = warehouse(spark, root, as_of)
    wh.store_fact(f"{out}/fact_sales")
    return K.run_suite(spark, K.gold_checks(wh), "gold", out)


# ---- further reports ---------------------------------------------------------------


def order_line_duplicates(spark: SparkSession, root: str, as_of: str = RUN_AS_OF) -> DataFrame:
    """Raw order lines that repeat exactly, with their copy counts."""
    return K.order_line_duplicates(read_raw(spark, root, "crm_sales_details"))


def product_cost_changes(spark: SparkSession, root: str, as_of: str = RUN_AS_OF) -> DataFrame:
    """Unit-cost changes between consecutive product versions."""
    return R.product_cost_changes(read_raw(spark, root, "crm_prd_info"))


def fact_sales_product_versions(spark: SparkSession, root: str, as_of: str = RUN_AS_OF) -> DataFrame:
    """Order lines with the product version valid on the order date, and the margin at its cost."""
    return sales_with_product_versions(silver_sales(spark, root, as_of), silver_products(spark, root, as_of))


# ---- customers over time -------------------------------------------------------------


def _customer_loads(spark: SparkSession, root: str) -> DataFrame:
    return spark.read.schema(CUSTOMER_LOADS).parquet(raw_path(root, "crm_cust_loads"))


def customer_history(spark: SparkSession, root: str, as_of: str = RUN_AS_OF) -> DataFrame:
    """Every version of every customer's attributes, with the days it was valid, built load by load."""
    return H.extend_history(spark, new_work_dir(spark, "customer_history"), _customer_loads(spark, root), as_of)


def customer_load_changes(spark: SparkSession, root: str, as_of: str = RUN_AS_OF) -> DataFrame:
    """Customers added, changed, unchanged and removed by each daily load."""
    return H.load_changes(_customer_loads(spark, root), as_of)


def customer_cohort_retention(spark: SparkSession, root: str, as_of: str = RUN_AS_OF) -> DataFrame:
    """Customers who order again, and their spend, by month of first order and months since."""
    return CR.cohort_retention(warehouse(spark, root, as_of).fact_sales)


def customer_rfm(spark: SparkSession, root: str, as_of: str = RUN_AS_OF) -> DataFrame:
    """Recency, frequency and monetary value per customer, scored from 1 to 5."""
    return CR.customer_scores(warehouse(spark, root, as_of).fact_sales, as_of)


def products_bought_together(spark: SparkSession, root: str, as_of: str = RUN_AS_OF) -> DataFrame:
    """The five products most often bought in the same order, per product."""
    return CR.bought_together(warehouse(spark, root, as_of).fact_sales)


def repurchase_likelihood(spark: SparkSession, root: str, as_of: str = RUN_AS_OF) -> DataFrame:
    """The chance that each customer orders again in the next half-year, learned from the half-year before."""
    return CR.repurchase_likelihood(warehouse(spark, root, as_of).fact_sales, f"{new_work_dir(spark, 'repurchase')}/model")


def product_demand_forecast(spark: SparkSession, root: str, as_of: str = RUN_AS_OF) -> DataFrame:
    """Units of each product that the next half-year is expected to need, by month, beside those really sold."""
    return demand_forecast(warehouse(spark, root, as_of).fact_sales, f"{new_work_dir(spark, 'demand')}/model")


# ---- runs over time, keys and volumes ------------------------------------------------


def sales_as_of_run(spark: SparkSession, root: str, as_of: str = RUN_AS_OF) -> DataFrame:
    """Publish the star schema for each daily customer load; return customers and sales by country as each run showed them."""
    store = VersionedTables(spark, new_work_dir(spark, "runs"))
    publish_runs(store, read_all_raw(spark, root), _customer_loads(spark, root), as_of)
    return sales_by_country_of_runs(store)


def erp_key_proposals(spark: SparkSession, root: str, as_of: str = RUN_AS_OF) -> DataFrame:
    """For ERP customer numbers without a CRM customer, the number that they are a typing error away from."""
    return P.erp_key_proposals(silver_customers(spark, root, as_of), silver_demographics(spark, root, as_of), silver_locations(spark, root, as_of))


def load_volume_alerts(spark: SparkSession, root: str, as_of: str = RUN_AS_OF) -> DataFrame:
    """Landed lines per store and day against what is usual for the weekday."""
    return volume_alerts(_lines(spark, root))


def product_margin_quantiles(spark: SparkSession, root: str, as_of: str = RUN_AS_OF) -> DataFrame:
    """Percentiles of line margin per product and month, quarter and year, from stored daily summaries."""
    path = f"{new_work_dir(spark, 'margins')}/daily"
    M.daily_margins(warehouse(spark, root, as_of).flat_sales).write.parquet(path)
    return M.margin_quantiles(spark.read.parquet(path))


def column_dependencies(spark: SparkSession, root: str, as_of: str = RUN_AS_OF) -> DataFrame:
    """Rules that the raw tables obey, with their exceptions; the rows that break them are stored."""
    return find_dependencies(spark, read_all_raw(spark, root), new_work_dir(spark, "dependencies"))
