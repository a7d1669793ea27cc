"""Strict text-to-value parsing.

Spark's own casts are lenient: they accept ``2025`` or ``2025-03-07T1`` as
dates, non-ASCII digits in numbers and ``yes`` or ``1`` as booleans.  Each
parser here first checks the text against a strict pattern and only then
casts, so a value is either parsed exactly or NULL.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

# ISO calendar date: four-digit year, one- or two-digit month and day.
DATE_PATTERN = r"^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}\z"

# ASCII decimal number: optional sign, digits with at most one point and at
# least one digit, optional exponent.
AMOUNT_PATTERN = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\z"

AMOUNT_TYPE = DecimalType(38, 9)


def parse_date(text: Column) -> Column:
    """A date for a real ISO calendar day with year at least 1, else NULL."""
    ok = text.rlike(DATE_PATTERN) & (F.substring(text, 1, 4) != "0000")
    return F.when(ok, text.try_cast("date"))


def parse_amount(text: Column, amount_type: DecimalType = AMOUNT_TYPE) -> Column:
    """A decimal rounded half away from zero to the type's scale, else NULL.

    NULL also when the rounded value does not fit the type.
    """
    return F.when(text.rlike(AMOUNT_PATTERN), text.try_cast(amount_type))


def parse_flag(text: Column) -> Column:
    """True or False for the words true and false in any case, else NULL."""
    low = F.lower(text)
    return F.when(low == "true", F.lit(True)).when(low == "false", F.lit(False))
