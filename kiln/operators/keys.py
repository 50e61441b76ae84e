"""Dense surrogate keys numbered 1..n in a global order, without a single-partition window.

``row_number()`` over an unpartitioned window moves every row into one task.
Here rows are range-partitioned on the ordering (Spark samples the bounds),
sorted within each partition and tagged with their partition and position.
That tagged copy is checkpointed to the shared folder, so the per-partition
counts and the numbered rows come from the same materialised data even if an
executor is lost and a stage is recomputed. A key is then the running total
of earlier partitions' counts (a table with one row per partition, which is
the only thing broadcast) plus the row's position.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kiln.session import shared_dir

_ROW_BITS = 33  # monotonically_increasing_id keeps the partition index above bit 33


def assign_keys(
    df: DataFrame,
    order_by: Sequence[Column],
    key_name: str,
    partitions: int | None = None,
) -> DataFrame:
    """Add ``key_name`` (BIGINT) numbering all rows 1..n in ``order_by`` order, first column first."""
    spark = df.sparkSession
    shared_dir(spark)
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    tagged = (
        df.repartitionByRange(n, *order_by)
        .sortWithinPartitions(*order_by)
        .withColumn("_part", F.spark_partition_id())
        .withColumn("_pos", F.monotonically_increasing_id() - F.shiftleft(F.spark_partition_id().cast("long"), _ROW_BITS))
        .checkpoint(eager=True)
    )
    counts = tagged.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.select(
        "_part", (F.sum("_n").over(Window.orderBy("_part")) - F.col("_n")).alias("_offset")
    )
    keyed = tagged.join(F.broadcast(offsets), "_part").withColumn(
        key_name, (F.col("_offset") + F.col("_pos") + F.lit(1)).cast("long")
    )
    return keyed.select(key_name, *df.columns)


def extend_keys(
    saved: DataFrame,
    members: DataFrame,
    id_col: str,
    key_col: str,
    order_by: Sequence[Column],
) -> DataFrame:
    """Extend a saved id-to-key map with the ids of ``members`` that it lacks.

    Saved ids keep their keys. New ids are numbered max+1, max+2, ... in
    ``order_by`` order (columns of ``members``). Returns ``id_col``, ``key_col``
    and ``is_new`` for every saved or new id.
    """
    known = saved.select(id_col, key_col)
    new_ids = members.join(known.select(id_col), id_col, "left_anti")
    numbered = assign_keys(new_ids, order_by, "_local")
    top = known.agg(F.coalesce(F.max(key_col), F.lit(0)).alias("m")).select("m").scalar()
    fresh = numbered.select(id_col, (F.col("_local") + top).cast("long").alias(key_col), F.lit(True).alias("is_new"))
    kept = known.select(id_col, F.col(key_col).cast("long").alias(key_col), F.lit(False).alias("is_new"))
    return kept.unionByName(fresh)
