"""Lenient typing of extract text: ERP T/F flags, CRM numbers, timestamps and flags."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallyloom.functions.columns import col_of

# A plain decimal number: optional minus, digits, optional point with digits.
PLAIN_NUMBER = r"^-?[0-9]+(\.[0-9]+)?$"
# CRM instant as the API writes it, e.g. 2025-07-25T02:53:30.924Z.
CRM_INSTANT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}\.[0-9]{3}Z$"
CRM_DATE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"
DIGITS = r"^[0-9]+$"


def strip_ws(c) -> Column:
    """Text without surrounding white space of any kind (spaces, tabs, line breaks)."""
    return F.regexp_replace(col_of(c), r"^\s+|\s+$", "")


def erp_flag(c) -> Column:
    """ERP 'T'/'F' flag text to boolean: true exactly for 'T' in any case."""
    return F.coalesce(F.upper(col_of(c)) == F.lit("T"), F.lit(False))


def crm_flag(c) -> Column:
    """CRM flag text to boolean: true exactly when the trimmed text is 'true' in any case."""
    return F.coalesce(F.lower(strip_ws(c)) == F.lit("true"), F.lit(False))


def plain_number(c, precision: int = 18, scale: int = 2, default=0) -> Column:
    """Text that is a plain decimal number, as decimal(precision, scale); else ``default``.

    Thousands separators, 'n/a', empty text and null all give the default.
    """
    text = strip_ws(c)
    parsed = F.when(text.rlike(PLAIN_NUMBER), text.try_cast(f"decimal({precision},{scale})"))
    if default is None:
        return parsed
    return F.coalesce(parsed, F.lit(default).cast(f"decimal({precision},{scale})"))


def fraction_to_percent(c) -> Column:
    """Fraction-of-one text ('0.4') to a percent decimal(7,4) (40.0000); junk gives 0."""
    text = strip_ws(c)
    value = F.when(text.rlike(PLAIN_NUMBER), text.try_cast("decimal(24,8)"))
    return F.coalesce((value * F.lit(100)).try_cast("decimal(7,4)"), F.lit(0).cast("decimal(7,4)"))


def crm_timestamp(c) -> Column:
    """CRM time text to a UTC timestamp.

    'YYYY-MM-DDTHH:MM:SS.sssZ' is that instant and 'YYYY-MM-DD' its UTC
    midnight; anything else, including impossible dates, is null.
    """
    text = col_of(c)
    instant = F.try_to_timestamp(text, F.lit("yyyy-MM-dd'T'HH:mm:ss.SSSXXX"))
    day = F.try_to_timestamp(F.concat(text, F.lit("T00:00:00.000Z")), F.lit("yyyy-MM-dd'T'HH:mm:ss.SSSXXX"))
    return (
        F.when(text.rlike(CRM_INSTANT), instant)
        .when(text.rlike(CRM_DATE), day)
        .otherwise(F.lit(None).cast("timestamp"))
    )


def digits_to_long(c) -> Column:
    """Text of digits only to a long; anything else (or overflow) is null."""
    text = col_of(c)
    return F.when(text.rlike(DIGITS), text.try_cast("bigint"))


def first_four_digits(c) -> Column:
    """First four digits of an account number after removing every non-digit, as int."""
    digits = F.regexp_replace(col_of(c), r"[^0-9]", "")
    return F.when(F.length(digits) > 0, F.substring(digits, 1, 4).try_cast("int"))
