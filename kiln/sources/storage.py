"""Layered catalog tables on plain Parquet, replaced only after a successful write.

Each layer is a catalog namespace; each table is a Parquet folder under
``<root>/<layer>/<table>/<version>``. ``replace`` writes a new version
folder and repoints the catalog table (``ALTER TABLE ... SET LOCATION``) only
when the write has finished, so a failed or interrupted load leaves the
previous version readable. Row counts come from an ``Observation`` on the
write itself, so no second pass over the data is needed.

Earlier version folders are left in place; retention is the operator's
choice (the store never deletes data it did not create in the same call).
"""

from __future__ import annotations

import time
import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F


@dataclass
class WriteResult:
    table_name: str
    row_count: int
    seconds: float
    location: str


class TableStore:
    """Catalog tables for the bronze, silver and gold layers under one root folder."""

    def __init__(self, spark: SparkSession, root: str, namespace_prefix: str = ""):
        self.spark = spark
        self.root = root.rstrip("/")
        self.prefix = namespace_prefix

    def namespace(self, layer: str) -> str:
        return f"{self.prefix}{layer}"

    def qualified(self, layer: str, table: str) -> str:
        return f"`{self.namespace(layer)}`.`{table}`"

    def ensure_layer(self, layer: str) -> None:
        location = f"{self.root}/{layer}/_namespace"
        self.spark.sql(f"CREATE DATABASE IF NOT EXISTS `{self.namespace(layer)}` LOCATION '{location}'")

    def define_tables(self, layer: str, schemas: dict[str, str]) -> list[str]:
        """Create the layer and, for each absent table, an empty table with its declared schema.

        Repeatable: existing tables are left as they are and nothing is
        dropped. Returns the names of the tables created by this call.
        """
        self.ensure_layer(layer)
        created = []
        for table, ddl in schemas.items():
            if self.exists(layer, table):
                continue
            self.replace(layer, table, self.spark.createDataFrame([], ddl), version="v-initial")
            created.append(table)
        return created

    def exists(self, layer: str, table: str) -> bool:
        return self.spark.catalog.tableExists(f"`{self.namespace(layer)}`.`{table}`")

    def read(self, layer: str, table: str) -> DataFrame:
        return self.spark.table(self.qualified(layer, table))

    def location(self, layer: str, table: str) -> str | None:
        if not self.exists(layer, table):
            return None
        rows = self.spark.sql(f"DESCRIBE TABLE EXTENDED {self.qualified(layer, table)}").collect()
        for r in rows:
            if r["col_name"] == "Location":
                return r["data_type"]
        return None

    def write(self, layer: str, table: str, df: DataFrame, version: str | None = None) -> WriteResult:
        """Write ``df`` as a new version of ``layer.table``, which readers don't see until ``publish``."""
        version = version or f"v-{time.strftime('%Y%m%dT%H%M%S')}-{uuid.uuid4().hex[:8]}"
        path = f"{self.root}/{layer}/{table}/{version}"
        started = time.monotonic()
        obs = Observation(f"write_{layer}_{table}_{uuid.uuid4().hex[:6]}")
        df.observe(obs, F.count(F.lit(1)).alias("rows")).write.mode("errorifexists").parquet(path)
        return WriteResult(table, int(obs.get["rows"]), round(time.monotonic() - started, 3), path)

    def publish(self, layer: str, written: WriteResult) -> None:
        """Point the catalog table to a written version."""
        self.ensure_layer(layer)
        name = self.qualified(layer, written.table_name)
        if self.exists(layer, written.table_name):
            self.spark.sql(f"ALTER TABLE {name} SET LOCATION '{written.location}'")
            self.spark.sql(f"REFRESH TABLE {name}")
        else:
            self.spark.sql(f"CREATE TABLE {name} USING parquet LOCATION '{written.location}'")

    def replace(self, layer: str, table: str, df: DataFrame, version: str | None = None) -> WriteResult:
        """Write ``df`` as a new version of ``layer.table`` and repoint the table to it."""
        written = self.write(layer, table, df, version)
        self.publish(layer, written)
        return written

    def append_partition(self, path: str, df: DataFrame, partition: str) -> None:
        """Write ``df`` into ``path`` replacing only the partitions it contains (append-only history)."""
        (
            df.write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy(partition)
            .parquet(path)
        )



def path_exists(spark: SparkSession, path: str) -> bool:
    """True when ``path`` exists on its file system (local, HDFS or object store)."""
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hadoop_path))
