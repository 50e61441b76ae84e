"""Batch views of the landed order-line files: parse, quarantine, late lines and re-deliveries."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kiln.functions import dates as D
from kiln.sources.extract_lines import parse_lines, quarantine_lines

# Moduli for the two order-insensitive file fingerprints (primes below 2**31, so sums fit in 64 bits).
_P1 = 2147483629
_P2 = 2147483587


def sales_extract_parse(lines: DataFrame) -> DataFrame:
    """Accepted lines as typed raw sales rows traced to their file line."""
    return parse_lines(lines)


def sales_extract_quarantine(lines: DataFrame) -> DataFrame:
    """Malformed lines with a reason."""
    return quarantine_lines(lines)


def late_extract_rows(lines: DataFrame, max_days: int = 7) -> DataFrame:
    """Accepted lines whose order date is more than ``max_days`` before the file's UTC landing day."""
    parsed = parse_lines(lines, keep=("landed_at",)).withColumn("order_date", D.parse_int_date("sls_order_dt"))
    late = parsed.filter(F.col("order_date").isNotNull()).withColumn(
        "days_late", F.datediff(D.utc_date("landed_at"), F.col("order_date"))
    )
    return late.filter(F.col("days_late") > max_days).select(
        "file_name", "line_no", "sls_ord_num", "order_date", "landed_at", F.col("days_late").cast("int")
    )


def replayed_extract_files(lines: DataFrame) -> DataFrame:
    """Files that repeat, line for line, a file that landed earlier, with the earliest such file.

    Each file gets a fingerprint (line count and two sums of per-line hashes
    of ``(line_no, line)``), computed by a grouped aggregate over the lines.
    Files sharing a fingerprint are matched to the earliest of them (by
    landing time, then name), and every candidate is then verified line by
    line with an equi-join on ``(file, line_no)``, so a hash collision can
    never report a false copy. No pairs within a group are formed: each
    file is compared with one earlier file only.
    """
    entry = F.struct("line_no", "line")
    files = lines.groupBy("file_name").agg(
        F.min("landed_at").alias("landed_at"),
        F.count(F.lit(1)).alias("n"),
        F.sum(F.pmod(F.xxhash64(entry), F.lit(_P1))).alias("h1"),
        F.sum(F.pmod(F.hash(entry).cast("long"), F.lit(_P2))).alias("h2"),
    )
    first = files.groupBy("n", "h1", "h2").agg(F.min(F.struct("landed_at", "file_name")).alias("_first"))
    candidates = (
        files.join(first, ["n", "h1", "h2"])
        .select("file_name", "landed_at", "n", F.col("_first.file_name").alias("copy_of"))
        .filter(F.col("file_name") != F.col("copy_of"))
    )
    mine = lines.select("file_name", "line_no", "line").join(candidates.select("file_name", "copy_of"), "file_name")
    theirs = lines.select(
        F.col("file_name").alias("copy_of"), "line_no", F.col("line").alias("_their_line")
    )
    compared = mine.join(theirs, ["copy_of", "line_no"], "left")
    mismatched = (
        compared.filter(~F.col("line").eqNullSafe(F.col("_their_line")))
        .select("file_name")
        .distinct()
    )
    return candidates.join(mismatched, "file_name", "left_anti").select("file_name", "copy_of", "landed_at")
