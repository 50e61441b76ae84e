"""Session helpers: where durable intermediate data goes, and sizing knobs.

Jobs that cut lineage (``DataFrame.checkpoint``) or stage tables need a folder
that every executor can reach. On a cluster that is the folder named by
``spark.checkpoint.dir``; it is read from the session and never replaced. Only
a local-mode session with no setting gets a private temporary folder, which is
what tests and single-machine runs use.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession


def shared_dir(spark: SparkSession) -> str:
    """Return the cluster-visible checkpoint folder, setting one only in local mode."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir() or configured
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; jobs that cut lineage need a shared folder"
        )
    local = tempfile.mkdtemp(prefix="kiln-checkpoints-")
    sc.setCheckpointDir(local)
    return sc.getCheckpointDir() or local


def new_work_dir(spark: SparkSession, label: str) -> str:
    """A fresh folder under the shared folder for one run's tables and stream state."""
    base = shared_dir(spark)
    path = os.path.join(base, "kiln-runs", f"{label}-{uuid.uuid4().hex[:12]}")
    if "://" not in path or path.startswith("file:"):
        os.makedirs(path.replace("file:", "", 1), exist_ok=True)
    return path


def local_session(app_name: str = "kiln", cores: int = 8, shuffle_partitions: int = 8) -> SparkSession:
    """A single-machine session with the settings the warehouse jobs assume.

    Cluster deployments configure the same keys in their own launcher; the
    values that matter at scale are AQE (coalescing and skew-join splitting),
    a UTC session time zone, and shuffle partitions sized to the data.
    """
    builder = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app_name)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.sources.partitionOverwriteMode", "dynamic")
        .config("spark.driver.memory", "8g")
    )
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark
