"""Column-level cleansing rules for the sales feeds.

Every function here maps Column(s) to a Column built only from Spark's
built-in expressions, so it stays inside whole-stage code generation and
never leaves the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Placeholders the cleaned tables use for missing values.
UNKNOWN_ORDER = "UNKNOWN_Order"
UNKNOWN_CUSTOMER = "UNKNOWN_CUSTID"
UNKNOWN_NAME = "UNKNOWN_NAME"
INVALID_EMAIL = "ivalid_email"
UNKNOWN_SKU = "UNKNOWN_SKU"
NO_DESCRIPTION = "no description"
SENTINEL_DATE = "1900-01-01"

# Amount quality flags, in the order they are tested.
MISSING_REVENUE = "ERROR: Missing Revenue"
NON_POSITIVE = "WARNING: Zero or Negative Value"
AMOUNT_OK = "OK"

# A plain decimal number: optional sign, digits with an optional fraction.
DECIMAL_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def name_concat(first: Column | str, last: Column | str) -> Column:
    """First and last name joined by one space; NULL when either is NULL."""
    return F.concat(_col(first), F.lit(" "), _col(last))


def blank_to_default(c: Column | str, default: str) -> Column:
    """Trim spaces; NULL or empty text becomes ``default``."""
    return F.coalesce(F.nullif(F.trim(_col(c)), F.lit("")), F.lit(default))


def blank_to_null(c: Column | str) -> Column:
    """Trim spaces; empty text becomes NULL."""
    return F.nullif(F.trim(_col(c)), F.lit(""))


def email_validate(c: Column | str) -> Column:
    """Lower-cased trimmed address when the raw text looks like ``x@y.z``."""
    c = _col(c)
    return F.when(c.like("%@%.%"), F.lower(F.trim(c)))


def email_repair(c: Column | str) -> Column:
    """Lower-case, trim, then collapse runs of '.' and then of '@'. No validation."""
    c = F.lower(F.trim(_col(c)))
    return F.regexp_replace(F.regexp_replace(c, r"\.{2,}", "."), "@{2,}", "@")


def parse_decimal(c: Column | str) -> Column:
    """Text trimmed of spaces read as a signed decimal number, else NULL.

    Thousands separators, exponents, 'n/a', 'NaN' and blanks are not numbers.
    """
    t = F.trim(_col(c))
    return F.when(t.rlike(DECIMAL_PATTERN), t.try_cast("double"))


def abs_measure(c: Column | str) -> Column:
    """Absolute value of a decimal number in text, NULL when not a number."""
    return F.abs(parse_decimal(c))


def parse_quantity(c: Column | str) -> Column:
    """Quantity text rounded half away from zero with its sign dropped.

    '-2' gives 2, '2.5' gives 3, 'two' gives NULL.
    """
    t = F.trim(_col(c))
    rounded = F.round(t.try_cast("decimal(38,6)"), 0)
    return F.when(t.rlike(DECIMAL_PATTERN), F.abs(rounded).try_cast("bigint"))


def date_try_default(c: Column | str, formats: tuple[str, ...] = ("yyyy-MM-dd",)) -> Column:
    """Trimmed text read with the first matching format; anything else is 1900-01-01."""
    t = F.trim(_col(c))
    parsed = [F.try_to_date(t, fmt) for fmt in formats]
    return F.coalesce(*parsed, F.lit(SENTINEL_DATE).cast("date"))


def date_null_default(c: Column | str) -> Column:
    """Only NULL becomes 1900-01-01; malformed text fails the query under ANSI mode."""
    return F.coalesce(_col(c).cast("date"), F.lit(SENTINEL_DATE).cast("date"))


def amount_quality_flag(amount: Column | str) -> Column:
    """'ERROR: Missing Revenue' for NULL, a warning for zero or less, else 'OK'."""
    a = _col(amount)
    return (F.when(a.isNull(), F.lit(MISSING_REVENUE))
            .when(a <= 0, F.lit(NON_POSITIVE))
            .otherwise(F.lit(AMOUNT_OK)))


def record_token(*parts: Column | str) -> Column:
    """Stable per-record token: SHA-256 of the parts joined with '|'."""
    return F.sha2(F.concat_ws("|", *[_col(p).cast("string") for p in parts]), 256)


def synthetic_id(trans_id: Column | str, order_id: Column | str, token: Column) -> Column:
    """Trimmed id, or 'TEMP-<raw order id or UNK>-<token>' when it is blank or NULL."""
    temp = F.concat(F.lit("TEMP-"), F.coalesce(_col(order_id), F.lit("UNK")), F.lit("-"), token)
    return F.coalesce(blank_to_null(trans_id), temp)


def sum_cents(c: Column | str) -> Column:
    """Sum of money, rounded to the cent once; NULL without values or beyond decimal(18,2)."""
    total = F.sum(_col(c).try_cast("decimal(28,6)"))
    return F.round(total, 2).try_cast("decimal(18,2)")


def epoch_micros(c: Column | str) -> Column:
    """Microseconds since 1970-01-01 of a timestamp without time zone (for ordering keys)."""
    return F.timestamp_diff("MICROSECOND", F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"),
                            _col(c))


def month_of(c: Column | str) -> Column:
    """'yyyy-MM' of a date."""
    return F.date_format(_col(c), "yyyy-MM")
