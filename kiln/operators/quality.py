"""Data-quality operators. Each returns a DataFrame of offending rows or a profile.

They know no table names. Grouped checks aggregate with map-side partial
counts, so a key that repeats a million times costs no more than any other.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def bad_keys(df: DataFrame, keys: Sequence[str], count_name: str = "row_count") -> DataFrame:
    """Key groups that repeat or have a NULL key, with their row counts; NULL keys form one group."""
    null_key = None
    for k in keys:
        null_key = F.col(k).isNull() if null_key is None else (null_key | F.col(k).isNull())
    counted = df.groupBy(*keys).agg(F.count(F.lit(1)).alias(count_name))
    return counted.filter((F.col(count_name) > 1) | null_key)


def duplicate_keys(df: DataFrame, keys: Sequence[str], count_name: str = "row_count") -> DataFrame:
    """Key groups with more than one row (a single NULL key passes)."""
    counted = df.groupBy(*keys).agg(F.count(F.lit(1)).alias(count_name))
    return counted.filter(F.col(count_name) > 1)


def duplicate_normalised(
    df: DataFrame, col: str, normalise: Column, shown_as: str, count_name: str = "row_count"
) -> DataFrame:
    """Groups of values equal after ``normalise`` with more than one row, shown by their smallest member."""
    counted = df.groupBy(normalise.alias("_norm")).agg(
        F.min(col).alias(shown_as), F.count(F.lit(1)).alias(count_name)
    )
    return counted.filter(F.col(count_name) > 1).select(shown_as, count_name)


def null_rows(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Rows where any of ``cols`` is NULL."""
    cond = None
    for c in cols:
        cond = F.col(c).isNull() if cond is None else (cond | F.col(c).isNull())
    return df.filter(cond)


def has_leading_space(c: Column | str) -> Column:
    """True when the value still begins with a space once trailing spaces are removed.

    Comparisons that ignore trailing spaces (``x <> TRIM(x)`` under such
    rules) can only see leading ones; values of only spaces are not flagged.
    """
    return F.rtrim(_col(c)).startswith(" ")


def flagged_values(df: DataFrame, cols: Sequence[str], predicate) -> DataFrame:
    """One ``(column_name, value)`` row per row and column whose value satisfies ``predicate``.

    The columns are unpivoted with one generator, so the table is scanned once
    whatever the number of columns.
    """
    entries = F.array(
        *[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value")) for c in cols]
    )
    exploded = df.select(F.explode(entries).alias("_e")).select("_e.column_name", "_e.value")
    return exploded.filter(F.col("value").isNotNull() & predicate(F.col("value")))


def domain_values(df: DataFrame, col: str) -> DataFrame:
    """Distinct values of one column (binary comparison; NULL once)."""
    return df.select(col).distinct()


def column_profile(df: DataFrame, table_name: str) -> DataFrame:
    """Rows, NULLs and distinct non-NULL values per column of one table.

    Exact distinct counts for all columns come from one unpivot to
    ``(column, value)`` and two grouped aggregates; values are compared in a
    lossless text form (timestamps keep their microseconds). Row and NULL
    counts come from a single-pass aggregate.
    """
    cols = df.columns
    totals = df.agg(
        F.count(F.lit(1)).alias("rows"),
        *[F.count_if(F.col(c).isNull()).alias(f"n_{i}") for i, c in enumerate(cols)],
    )
    nulls = totals.select(
        "rows",
        F.explode(
            F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(f"n_{i}").alias("nulls")) for i, c in enumerate(cols)])
        ).alias("_n"),
    ).select("rows", "_n.column_name", "_n.nulls")
    pairs = df.select(
        F.explode(
            F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value")) for c in cols])
        ).alias("_e")
    ).select("_e.column_name", "_e.value")
    distinct = (
        pairs.filter(F.col("value").isNotNull())
        .distinct()
        .groupBy("column_name")
        .agg(F.count(F.lit(1)).alias("distinct_values"))
    )
    return (
        nulls.join(distinct, "column_name", "left")
        .select(
            F.lit(table_name).alias("table_name"),
            "column_name",
            F.col("rows").cast("long").alias("rows"),
            F.col("nulls").cast("long").alias("nulls"),
            F.coalesce(F.col("distinct_values"), F.lit(0)).cast("long").alias("distinct_values"),
        )
    )
