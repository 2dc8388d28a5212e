"""Parsers for the raw string columns of the monthly files. Malformed values never raise an error."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    expr,
    isnotnull,
    lit,
    regexp_replace,
    replace,
    substring,
    substring_index,
    translate,
    when,
)

from trade_lake import model
from trade_lake.functions.text import ascii_lower, strip

# Accepted formats. These are stricter than Spark's casts, which would accept `1e3` or `1.0d`.
AMOUNT_PATTERN = r"\A *[+-]?(?:[0-9]{1,13}(?:[.,][0-9]*)?|[.,][0-9]+) *\z"
DATE_PATTERN = r"\A[0-9]{1,2}/[0-9]{1,2}/(?!0000)[0-9]{4}\z"
NUMBER_PATTERN = r"\A[0-9]{1,9}\z"

# Countries are formatted as `XX - NAME`; the source system corrupts Spain's name with a backslash.
COUNTRY_SEPARATOR = " - "
MANGLED_SPAIN, SPAIN = "ESPA\\A", "ESPAÑA"

DESCRIPTION_LENGTH = 50


def header_name(text: Column) -> Column:
    """Normalise a column header to a field name, e.g. ` Fob Dolar ` becomes `fob_dolar`."""
    return regexp_replace(
        translate(ascii_lower(strip(text)), " ", "_"), "[^a-z0-9_]", ""
    )


def normalise_decimal_separator(text: Column) -> Column:
    return replace(text, lit(","), lit("."))


def amount_or_null(text: Column, kind: str = model.MONEY_TYPE) -> Column:
    """Parse an amount with a decimal comma or point as data type `kind`, returning null if it is invalid."""
    return when(text.rlike(AMOUNT_PATTERN), normalise_decimal_separator(text)).try_cast(
        kind
    )


def amount(text: Column, kind: str = model.MONEY_TYPE) -> Column:
    """Parse an amount, applying the warehouse default of 0 to missing or invalid values."""
    return coalesce(amount_or_null(text, kind), expr(f"CAST(0 AS {kind})"))


def day_first_date(text: Column) -> Column:
    """Parse a `d/M/yyyy` date, returning null for other formats and invalid dates."""
    day = substring_index(text, "/", 1)
    month = substring_index(substring_index(text, "/", 2), "/", -1)
    year = substring_index(text, "/", -1)
    return when(text.rlike(DATE_PATTERN), concat_ws("-", year, month, day)).try_cast(
        "date"
    )


def whole_number(text: Column) -> Column:
    """Parse an item or sub-item number, returning null unless the text is one to nine digits."""
    return when(text.rlike(NUMBER_PATTERN), text).cast("int")


def country_name(text: Column) -> Column:
    """Extract the trimmed country name without its code, and fix the corrupted spelling of Spain."""
    name = strip(substring_index(text, COUNTRY_SEPARATOR, -1))
    return replace(name, lit(MANGLED_SPAIN), lit(SPAIN))


def typed_field(field: str) -> Column:
    """Clean the raw column `field` and cast it to its target type. Plain text fields are left unchanged."""
    text = col(field)
    if field in model.AMOUNT_FIELDS:
        return amount(text, model.amount_type(field))
    if field in model.DATE_FIELDS:
        return day_first_date(text)
    if field in model.NUMBER_FIELDS:
        return whole_number(text)
    if field in model.COUNTRY_FIELDS:
        return country_name(text)
    if field == "mercaderia":
        return substring(text, 1, DESCRIPTION_LENGTH)
    return text


def is_parseable(field: str) -> Column:
    """Check whether the raw column `field` can be parsed as its target type. The result is never null."""
    if field in model.AMOUNT_FIELDS:
        return col(field).rlike(AMOUNT_PATTERN).eqNullSafe(True)
    return isnotnull(
        typed_field(field)
        if field in (*model.DATE_FIELDS, *model.NUMBER_FIELDS)
        else field
    )
