"""Declared schemas of the raw, cleansed and star-schema tables.

Raw tables are read with these schemas and never inferred. Text columns are
``STRING``; ids are 64-bit integers in the raw layer and decimal text from the
cleansed layer on.
"""

from __future__ import annotations

RAW = {
    "crm_cust_info": "cst_id BIGINT, cst_key STRING, cst_firstname STRING, cst_lastname STRING, "
    "cst_marital_status STRING, cst_gndr STRING, cst_create_date DATE",
    "crm_prd_info": "prd_id BIGINT, prd_key STRING, prd_nm STRING, prd_cost INT, prd_line STRING, "
    "prd_start_dt TIMESTAMP_NTZ, prd_end_dt TIMESTAMP_NTZ",
    "crm_sales_details": "sls_ord_num STRING, sls_prd_key STRING, sls_cust_id BIGINT, sls_order_dt INT, "
    "sls_ship_dt INT, sls_due_dt INT, sls_sales INT, sls_quantity INT, sls_price INT",
    "erp_cust_az12": "cid STRING, bdate DATE, gen STRING",
    "erp_loc_a101": "cid STRING, cntry STRING",
    "erp_px_cat_g1v2": "id STRING, cat STRING, subcat STRING, maintenance STRING",
}

# Daily full extracts of the customer master: each row with the day of its extract.
CUSTOMER_LOADS = f"load_date DATE, {RAW['crm_cust_info']}"

# The six raw tables in load order.
RAW_TABLES = [
    "crm_cust_info",
    "crm_prd_info",
    "crm_sales_details",
    "erp_loc_a101",
    "erp_cust_az12",
    "erp_px_cat_g1v2",
]

SILVER = {
    "crm_cust_info": "cst_id STRING, cst_key STRING, cst_firstname STRING, cst_lastname STRING, "
    "cst_marital_status STRING, cst_gndr STRING, cst_create_date DATE, dwh_create_date TIMESTAMP_NTZ",
    "crm_prd_info": "prd_id STRING, cat_id STRING, prd_key STRING, prd_nm STRING, prd_cost INT, "
    "prd_line STRING, prd_start_dt DATE, prd_end_dt DATE, dwh_create_date TIMESTAMP_NTZ",
    "crm_sales_details": "sls_ord_num STRING, sls_prd_key STRING, sls_cust_id STRING, sls_order_dt DATE, "
    "sls_ship_dt DATE, sls_due_dt DATE, sls_sales INT, sls_quantity INT, sls_price INT, "
    "dwh_create_date TIMESTAMP_NTZ",
    "erp_cust_az12": "cid STRING, bdate DATE, gen STRING, dwh_create_date TIMESTAMP_NTZ",
    "erp_loc_a101": "cid STRING, cntry STRING",
    "erp_px_cat_g1v2": "id STRING, cat STRING, subcat STRING, maintenance STRING, dwh_create_date TIMESTAMP_NTZ",
}

GOLD = {
    "dim_customers": "customer_key BIGINT, customer_id STRING, customer_number STRING, first_name STRING, "
    "last_name STRING, country STRING, marital_status STRING, gender STRING, birthdate DATE, create_date DATE",
    "dim_products": "product_key BIGINT, product_id STRING, product_number STRING, category_id STRING, "
    "product_name STRING, category STRING, sub_category STRING, maintenance STRING, product_line STRING, "
    "product_cost INT, start_date DATE",
    "fact_sales": "order_number STRING, customer_key BIGINT, product_key BIGINT, order_date DATE, "
    "shipping_date DATE, due_date DATE, sales_amount INT, quantity INT, price INT",
}

# One physical line of a landed daily order-line file.
EXTRACT_LINES = "file_name STRING, line_no INT, line STRING, landed_at TIMESTAMP"

# The nine raw sales fields of a landed line, in file order, and their types.
SALES_FIELDS = [
    ("sls_ord_num", "string"),
    ("sls_prd_key", "string"),
    ("sls_cust_id", "bigint"),
    ("sls_order_dt", "int"),
    ("sls_ship_dt", "int"),
    ("sls_due_dt", "int"),
    ("sls_sales", "int"),
    ("sls_quantity", "int"),
    ("sls_price", "int"),
]


def column_names(ddl: str) -> list[str]:
    """Column names of a flat DDL column list, in order."""
    return [part.strip().split(" ", 1)[0] for part in ddl.split(",")]


def column_types(ddl: str) -> dict[str, str]:
    """Column name to SQL type of a flat DDL column list."""
    pairs = (part.strip().split(" ", 1) for part in ddl.split(","))
    return {name: typ.strip() for name, typ in pairs}


def conform(df, ddl: str):
    """Select the columns of ``ddl`` in its order, each cast to its declared type.

    Used before writing a table so its files carry exactly the declared
    schema (for example, ids that are integers upstream become text).
    """
    from pyspark.sql import functions as F

    return df.select(*[F.col(name).cast(sql_type).alias(name) for name, sql_type in column_types(ddl).items()])
