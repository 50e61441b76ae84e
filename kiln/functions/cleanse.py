"""Column expressions for cleansing source values.

Every function returns a ``Column`` built from Spark built-ins, so the work
stays inside whole-stage code generation; none of them calls Python per row.
Code tables are plain dictionaries so a caller can pass its own.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

MISSING = "N/A"

# CRM marital status codes and their business names.
MARITAL_STATUS = {"S": "Single", "M": "Married"}
# CRM gender codes; a spelled-out word is not a code and decodes to N/A.
CRM_GENDER = {"M": "Male", "F": "Female"}
# ERP gender codes, which accept both letters and full words.
ERP_GENDER = {"F": "Female", "FEMALE": "Female", "M": "Male", "MALE": "Male"}
# Product line codes.
PRODUCT_LINE = {"M": "Mountain", "R": "Road", "S": "Other Sales", "T": "Touring"}
# Country codes that are replaced by a standard name; other values pass through.
COUNTRY = {"DE": "Germany", "US": "United States", "USA": "United States"}


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trim_spaces(c: Column | str) -> Column:
    """Remove spaces (only the space character) from both ends."""
    return F.trim(_col(c))


def match_key(c: Column | str) -> Column:
    """Key used to match business keys across systems: case and trailing spaces ignored."""
    return F.upper(F.rtrim(_col(c)))


def decode(c: Column | str, mapping: Mapping[str, str], default: str = MISSING) -> Column:
    """Decode a code after trimming spaces and upper-casing; unknown codes and NULL give ``default``."""
    key = F.upper(trim_spaces(c))
    out = None
    for code, name in mapping.items():
        out = F.when(key == F.lit(code), F.lit(name)) if out is None else out.when(key == F.lit(code), F.lit(name))
    return out.otherwise(F.lit(default)) if out is not None else F.lit(default)


def standard_country(c: Column | str, mapping: Mapping[str, str] = COUNTRY) -> Column:
    """Map country codes to names; NULL, empty or all-space values become N/A; others keep their trimmed text."""
    t = trim_spaces(c)
    key = F.upper(t)
    out = F.when(t.isNull() | (t == F.lit("")), F.lit(MISSING))
    for code, name in mapping.items():
        out = out.when(key == F.lit(code), F.lit(name))
    return out.otherwise(t)


def replace_separator(c: Column | str, old: str, new: str) -> Column:
    """Replace every occurrence of ``old`` with ``new`` (plain text, not a pattern)."""
    return F.replace(_col(c), F.lit(old), F.lit(new))


def strip_prefix(c: Column | str, prefix: str) -> Column:
    """Drop one leading ``prefix``, compared without regard to case; other values are unchanged."""
    col = _col(c)
    return F.when(
        F.upper(F.substring(col, 1, len(prefix))) == F.lit(prefix.upper()),
        F.substr(col, F.lit(len(prefix) + 1)),
    ).otherwise(col)


def product_category_id(raw_key: Column | str) -> Column:
    """Category part of a product key: its first five characters with '-' as '_'."""
    return replace_separator(F.substring(_col(raw_key), 1, 5), "-", "_")


def product_number(raw_key: Column | str) -> Column:
    """Product number part of a product key: characters seven onward with '-' as '_'."""
    col = _col(raw_key)
    return replace_separator(F.substr(col, F.lit(7)), "-", "_")


def fill_default(c: Column | str, value) -> Column:
    return F.coalesce(_col(c), F.lit(value))


def null_if_after(c: Column | str, bound: Column) -> Column:
    """NULL when the value is after ``bound``; the bound itself is kept."""
    col = _col(c)
    return F.when(col <= bound, col)


def prefer_source(primary: Column | str, fallback: Column | str, missing: str = MISSING) -> Column:
    """Primary value unless it is the missing marker or NULL, then the fallback, then the marker."""
    p = _col(primary)
    return F.when(p.isNotNull() & (p != F.lit(missing)), p).otherwise(F.coalesce(_col(fallback), F.lit(missing)))


def repaired_amount(amount: Column | str, qty: Column | str, price: Column | str) -> Column:
    """Line amount: quantity x |price| when the amount is missing, non-positive or inconsistent.

    A comparison with NULL keeps the amount. Arithmetic runs in 64 bits and a
    result outside the INT range becomes NULL instead of failing the load.
    """
    s, q, p = _col(amount), _col(qty), _col(price)
    derived = q.cast("long") * F.abs(p.cast("long"))
    bad = s.isNull() | (s <= 0) | (s.cast("long") != derived)
    return F.when(bad, derived).otherwise(s.cast("long")).try_cast("int")


def repaired_price(amount: Column | str, qty: Column | str, price: Column | str) -> Column:
    """Unit price: raw amount / quantity, truncated toward zero, when the price is missing or non-positive.

    Reads the raw amount, not the repaired one, so both repairs see the same
    inputs. A zero quantity gives NULL.
    """
    s, q, p = _col(amount), _col(qty), _col(price)
    derived = F.call_function("div", s.cast("long"), F.nullif(q.cast("long"), F.lit(0)))
    return F.when(p.isNull() | (p <= 0), derived.try_cast("int")).otherwise(p)
