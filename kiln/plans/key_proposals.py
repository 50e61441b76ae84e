"""Customers that unaligned ERP numbers were probably meant for."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kiln.functions import cleanse as C
from kiln.operators.near_text import within_two_edits


def erp_key_proposals(customers: DataFrame, demographics: DataFrame, locations: DataFrame) -> DataFrame:
    """For each cleansed ERP number without a CRM customer, the closest customer number at most two edits away.

    All three are cleansed tables. A number with several closest customers gets
    no proposal, only their count.
    """
    numbers = customers.select(C.match_key("cst_key").alias("customer_number")).dropna().distinct()
    keys = lambda df, source: df.select(F.lit(source).alias("source"), C.match_key("cid").alias("erp_key")).dropna()
    counted = keys(demographics, "demographics").union(keys(locations, "locations")).groupBy("source", "erp_key").agg(F.count("*").alias("erp_rows"))
    strays = counted.join(numbers, F.col("erp_key") == F.col("customer_number"), "left_anti").checkpoint()
    near = within_two_edits(strays, numbers, "erp_key", "customer_number")
    by_edits = near.groupBy("erp_key", "edits").agg(F.count("*").alias("candidates"), F.min("customer_number").alias("first"))
    closest = by_edits.groupBy("erp_key").agg(F.min(F.struct("edits", "candidates", "first")).alias("near"))
    return strays.join(closest, "erp_key", "left").select(
        "source", "erp_key", "erp_rows", F.col("near.edits").alias("edits"), F.coalesce("near.candidates", F.lit(0)).cast("long").alias("candidates"),
        F.when(F.col("near.candidates") == 1, F.col("near.first")).alias("customer_number"),
    )
