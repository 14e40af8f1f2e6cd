"""Cleaning expressions for raw film cells, all built-in and codegen-friendly.

Raw exports carry every cell as text. These expressions turn missing tokens
into nulls, coerce numbers leniently (junk becomes null, never an error), cut
the release year out of a date and compute the budget-to-revenue ratio with
exact decimal rounding.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

# Cell texts read as missing: the default missing-value list of the pandas 1.1
# CSV reader, which the original loader relied on.
MISSING_TOKENS = (
    "", "NA", "N/A", "n/a", "NULL", "null", "NaN", "nan", "-NaN", "-nan", "<NA>",
    "#NA", "#N/A", "#N/A N/A", "1.#IND", "-1.#IND", "1.#QNAN", "-1.#QNAN",
)

# The eight film columns picked from a metadata export.
FILM_COLUMNS = (
    "id", "title", "release_date", "budget", "revenue", "vote_average",
    "genres", "production_companies",
)

# A decimal number: optional sign, digits with an optional fraction, optional exponent.
DECIMAL_TEXT = r"^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?$"

AMOUNT_TYPE = "decimal(18,2)"
RATING_TYPE = "decimal(6,3)"
RATIO_TYPE = "decimal(18,4)"
# A ratio at or above this bound does not fit decimal(18,4) and fails the job.
RATIO_LIMIT = 10**14


def null_missing(c: Column, tokens=MISSING_TOKENS) -> Column:
    """The cell, or null when it is exactly one of the missing tokens."""
    return F.when(~c.isin(*tokens), c)


def _numeric_text(c: Column) -> Column:
    return F.when(c.rlike(DECIMAL_TEXT), c)


def lenient_decimal(c: Column, type_: str) -> Column:
    """A decimal-number text as ``type_``, rounded half away from zero.

    Anything that is not a decimal number, or does not fit the type, is null.
    """
    return _numeric_text(c).try_cast(type_)


def integral_id(c: Column) -> Column:
    """A decimal-number text that holds a whole number, as BIGINT.

    ``'862.0'`` is 862, ``'862.5'`` and out-of-range values are null. The
    value is read at 18 fractional digits, so the check is exact for every
    text that a BIGINT can hold.
    """
    wide = _numeric_text(c).try_cast("decimal(38,18)")
    return F.when(wide == F.floor(wide), wide.try_cast("bigint"))


def release_year(c: Column) -> Column:
    """The text before the first '-' as an integer; null when it is not one."""
    head = F.substring_index(c, "-", 1)
    return F.when(head.rlike(r"^[+-]?[0-9]+$"), head).try_cast("int")


def budget_revenue_ratio(budget: Column, revenue: Column) -> Column:
    """``budget / revenue`` rounded half away from zero to 4 places, as decimal(18,4).

    Null when revenue is 0 or either side is null. The quotient is formed on
    whole cents as ``floor((2|b|*10^4 + |r|) / (2|r|))`` with an exact
    remainder, so there is no double rounding. A ratio of 10^14 or more raises
    an error instead of being cut.
    """
    b = (budget * 100).cast("decimal(38,0)")
    r = (revenue * 100).cast("decimal(38,0)")
    ab, ar = F.abs(b), F.abs(r)
    overflow = ab >= ar * F.lit(RATIO_LIMIT)
    num = ab * 20000 + ar
    den = ar * 2
    units = ((num - num % den) / den).cast("decimal(38,0)")
    signed = F.when((b < 0) != (r < 0), -units).otherwise(units)
    value = (signed * F.lit(Decimal("0.0001"))).cast(RATIO_TYPE)
    return (
        F.when(budget.isNull() | revenue.isNull() | (r == 0), F.lit(None).cast(RATIO_TYPE))
        .when(
            overflow,
            F.raise_error(
                F.concat(
                    F.lit("budget_revenue_ratio overflows decimal(18,4): budget="),
                    budget.cast("string"),
                    F.lit(" revenue="),
                    revenue.cast("string"),
                )
            ).cast(RATIO_TYPE),
        )
        .otherwise(value)
    )
