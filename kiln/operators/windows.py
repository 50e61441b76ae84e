"""Row selection and validity ranges over keyed groups.

``keep_latest`` is an aggregate, not a window: the winning row is the minimum
of a struct whose fields encode the ordering, so Spark combines partial minima
on the map side before the shuffle. A key that holds a third of all rows then
costs one partial row per map task instead of one huge sort in one task.

``shift_in_group`` (``lead``/``lag`` within a group) does not window over the
group key either. Rows are range-partitioned and sorted on (group, order), so
Spark's sampled bounds cut a hot group across several partitions; the shift
runs inside each (partition, group) slice, and the one row per slice whose
neighbour sits in another partition takes it from a table holding the first
and last row of each partition (one row per partition, so its size is
bounded by the partition count, not the data). The sorted copy is
checkpointed, so slices and edge rows come from the same materialised rows
even if a stage is recomputed. An input counted under ``SINGLE_TASK_ROWS``
rows (so no group can outgrow one task's sort) takes a plain window instead.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kiln.session import shared_dir

SINGLE_TASK_ROWS = 1_000_000


def at_most_rows(df: DataFrame, limit: int) -> bool:
    """True when ``df`` has at most ``limit`` rows."""
    return df.limit(limit + 1).count() <= limit


def _descending_key(c: Column, dtype: str) -> Column:
    """An ascending-sortable stand-in for ``c DESC NULLS LAST`` on numbers and dates."""
    if dtype == "date":
        return -F.unix_date(c)
    if dtype.startswith("timestamp"):
        return -F.unix_micros(c.cast("timestamp"))
    return -c


def keep_latest(
    df: DataFrame,
    keys: Sequence[str],
    newest_by: str,
    tie_breakers: Sequence[str],
) -> DataFrame:
    """One row per key: the newest by ``newest_by`` (NULL loses), ties to the smallest tie-breakers.

    Tie-breakers compare in binary order with NULL first. Every column of the
    input is kept. Rows whose key is NULL form one group like any other key.
    """
    dtypes = dict(df.dtypes)
    others = [c for c in df.columns if c not in keys]
    order_fields = [
        F.col(newest_by).isNull().alias("_o0"),
        _descending_key(F.col(newest_by), dtypes[newest_by]).alias("_o1"),
    ] + [F.col(c).alias(f"_t{i}") for i, c in enumerate(tie_breakers)]
    payload = [F.col(c).alias(c) for c in others]
    best = F.min(F.struct(*order_fields, F.struct(*payload).alias("_row"))).alias("_best")
    return df.groupBy(*keys).agg(best).select(*keys, *[F.col(f"_best._row.{c}").alias(c) for c in others]).select(
        *df.columns
    )


def shift_in_group(
    df: DataFrame,
    group: Column,
    order_by: Sequence[Column],
    value: Column,
    name: str,
    step: int,
    partitions: int | None = None,
    single_task_rows: int = SINGLE_TASK_ROWS,
) -> DataFrame:
    """Add ``name``: ``value`` of the next (``step=1``) or previous (``step=-1``) row of the group.

    Equal to ``F.lead(value)`` / ``F.lag(value)`` over
    ``Window.partitionBy(group).orderBy(*order_by)``; NULL group keys form one
    group. The first (lag) or last (lead) row of a group gets NULL.
    """
    if step not in (1, -1):
        raise ValueError(f"step must be 1 or -1, not {step!r}")
    shift = F.lead if step == 1 else F.lag
    if at_most_rows(df, single_task_rows):
        return df.withColumn(name, shift(value).over(Window.partitionBy(group).orderBy(*order_by)))
    spark = df.sparkSession
    shared_dir(spark)
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    sort = [F.col("_g").asc_nulls_first(), *order_by]
    tagged = (
        df.withColumn("_g", group)
        .withColumn("_v", value)
        .repartitionByRange(n, *sort)
        .sortWithinPartitions(*sort)
        .withColumn("_p", F.spark_partition_id())
        .withColumn("_pos", F.monotonically_increasing_id())
        .checkpoint(eager=True)
    )
    slice_w = Window.partitionBy("_p", "_g").orderBy("_pos")
    edge_row = F.min_by if step == 1 else F.max_by
    # First (for lead) or last (for lag) row of every non-empty partition, and
    # for each partition the edge row of its neighbour partition.
    edges = tagged.groupBy("_p").agg(edge_row(F.struct("_g", "_v"), F.col("_pos")).alias("_e"))
    neighbour = edges.select("_p", shift("_e").over(Window.orderBy("_p")).alias("_ne"))
    sliced = tagged.withColumn("_in", shift("_v").over(slice_w)).withColumn(
        "_at_edge", shift(F.lit(True)).over(slice_w).isNull()
    )
    joined = sliced.join(F.broadcast(neighbour), "_p", "left")
    crosses = F.col("_at_edge") & F.col("_ne").isNotNull() & F.col("_ne._g").eqNullSafe(F.col("_g"))
    result = F.when(crosses, F.col("_ne._v")).otherwise(F.col("_in"))
    return joined.withColumn(name, result).select(*df.columns, name)


def close_ranges(
    df: DataFrame,
    partition_by: Column,
    start: str,
    order_by: Sequence[Column],
    end_name: str,
    single_task_rows: int = SINGLE_TASK_ROWS,
) -> DataFrame:
    """Give each row an end date one day before the next row's start in its group; the last stays open.

    Rows are ordered by ``order_by`` within ``partition_by``. Equal starts make
    the earlier row end the day before it starts, which downstream checks
    report. A group with very many versions is spread over several tasks
    (see ``shift_in_group``).
    """
    shifted = shift_in_group(
        df, partition_by, order_by, F.col(start), "_next_start", 1, single_task_rows=single_task_rows
    )
    return shifted.withColumn(end_name, F.date_sub(F.col("_next_start").cast("date"), 1)).drop("_next_start")
