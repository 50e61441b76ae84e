"""Reading the corpus tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from kiln.session import shared_dir
from kiln.sources.raw import spread


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """The table stored as ``<folder>/<name>.parquet``; a large unsplittable file is spread over the cores."""
    shared_dir(spark)
    return spread(spark.read.parquet(f"{folder}/{name}.parquet"))
