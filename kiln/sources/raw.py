"""Readers for raw inputs: Parquet extracts and comma-separated files.

Both read with the declared raw schema, so Spark never samples data to
infer types and the Parquet reader prunes columns and pushes filters into the
scan.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kiln.sources.schemas import RAW

CORRUPT = "_corrupt_record"


def raw_path(root: str, table: str) -> str:
    return os.path.join(root, f"{table}.parquet")


SPREAD_MIN_BYTES = 1 << 20

#: Most input bytes of one partition, which bound what a task has to hold for sorting and grouping.
PARTITION_BYTES = 32 << 20


def input_bytes(spark: SparkSession, df: DataFrame) -> int:
    """Total size of the files a file-based DataFrame reads."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    total = 0
    for name in df.inputFiles():
        path = jvm.org.apache.hadoop.fs.Path(name)
        total += path.getFileSystem(conf).getFileStatus(path).getLen()
    return total


def spread(df: DataFrame, min_bytes: int = SPREAD_MIN_BYTES) -> DataFrame:
    """Hash-repartition a scan that Spark could not split across the available cores.

    A delivery of one large file with one row group is read by one task, and
    every narrow step after it (parsing, cleansing, broadcast joins) runs on
    one core. When the scan has fewer partitions than the session's default
    parallelism, or than parts of ``PARTITION_BYTES``, and at least ``min_bytes``
    of input, rows are spread by a hash of their row id. The id is the row's position in its file split, so a
    retried task sends each row to the same place, and the key names no
    column, so later projections still prune the scan to the columns a query
    reads. A cluster reading many smaller files already has enough partitions
    and is left untouched, as are small lookups.
    """
    spark = df.sparkSession
    size = input_bytes(spark, df)
    target = max(spark.sparkContext.defaultParallelism, -(-size // PARTITION_BYTES))
    if df.rdd.getNumPartitions() >= target or size < min_bytes:
        return df
    return df.repartition(target, F.monotonically_increasing_id())


def read_raw(spark: SparkSession, root: str, table: str) -> DataFrame:
    """One raw table stored as ``<root>/<table>.parquet``, read with its declared schema."""
    return spread(spark.read.schema(RAW[table]).parquet(raw_path(root, table)))


def read_all_raw(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    return {name: read_raw(spark, root, name) for name in RAW}


def read_extract(spark: SparkSession, path: str, schema_ddl: str) -> DataFrame:
    """Read a comma-separated extract by position with a declared schema.

    The header line is skipped, an empty field becomes NULL and quotes are
    ordinary characters. Lines that do not fit the schema (wrong field count,
    text in a numeric field) are not dropped: they carry their text in the
    ``_corrupt_record`` column. Spark refuses a query that reads only that
    column straight from the file, so callers select it with parsed columns.
    """
    return (
        spark.read.schema(f"{schema_ddl}, {CORRUPT} STRING")
        .option("header", "true")
        .option("quote", "\u0000")
        .option("escape", "\u0000")
        .option("mode", "PERMISSIVE")
        .option("columnNameOfCorruptRecord", CORRUPT)
        .option("enforceSchema", "true")
        .option("nullValue", "")
        .option("emptyValue", "")
        .option("ignoreLeadingWhiteSpace", "false")
        .option("ignoreTrailingWhiteSpace", "false")
        .option("timestampNTZFormat", "yyyy-MM-dd HH:mm:ss")
        .option("dateFormat", "yyyy-MM-dd")
        .csv(path)
    )
