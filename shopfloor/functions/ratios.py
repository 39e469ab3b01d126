"""Exact ratio and mean helpers.

Every rate the reports publish is a ratio of integers or of money.  Doubles
would round some of them the wrong way (23/160 as a percentage is 14.375,
which a double division turns into 14.37), so numerators and denominators are
cast to decimals wide enough for the whole table, divided exactly and rounded
half away from zero once, at the published scale.  Results are returned as
doubles because that is what the report schemas declare.

All helpers return Column expressions, so they stay inside whole-stage codegen.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Integer sums over a whole table fit in 20 decimal digits; money sums in 22.
_INT = "decimal(20,0)"
_MONEY = "decimal(22,2)"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def as_int_decimal(c) -> Column:
    return _col(c).cast(_INT)


def as_money(c) -> Column:
    return _col(c).cast(_MONEY)


def percent(num, den, places: int, *, zero: str = "null") -> Column:
    """100 * num / den rounded half away from zero to ``places`` as a double.

    ``zero`` decides what a zero denominator gives: ``"null"`` or ``"zero"``.
    Negative denominators are divided as they are.
    """
    n = as_int_decimal(num) * F.lit(100)
    d = as_int_decimal(den)
    value = F.round(n / d, places).cast("double")
    fallback = F.lit(None).cast("double") if zero == "null" else F.lit(0.0)
    return F.when(d != 0, value).otherwise(fallback)


def percent_if_positive(num, den, places: int) -> Column:
    """100 * num / den rounded to ``places`` when den > 0, else 0."""
    n = as_int_decimal(num) * F.lit(100)
    d = as_int_decimal(den)
    return F.when(d > 0, F.round(n / d, places).cast("double")).otherwise(F.lit(0.0))


def ratio(num, den, places: int) -> Column:
    """num / den of money or integers, rounded to ``places``; NULL when den = 0."""
    n = as_money(num)
    d = as_int_decimal(den)
    return F.when(d != 0, F.round(n / d, places).cast("double"))


def ratio_if_positive(num, den, places: int) -> Column:
    n = as_money(num)
    d = as_int_decimal(den)
    return F.when(d > 0, F.round(n / d, places).cast("double")).otherwise(F.lit(0.0))


def pooled_rate(rejected_sum, produced_sum, places: int = 2) -> Column:
    """100 * ΣR / Σ(P + R), NULL when the denominator is 0."""
    r = as_int_decimal(rejected_sum)
    p = as_int_decimal(produced_sum)
    return percent(r, p + r, places)


def rate_term(num, den, *, when: str = "positive") -> Column:
    """An unrounded 100 * num / den per row, as a decimal with 12 places.

    Used as the term of a mean; the mean itself is rounded once.  With
    ``when="positive"`` the term is 0 unless den > 0; with ``when="nonzero"``
    the term is NULL (skipped by the mean) when den = 0.
    """
    n = as_int_decimal(num) * F.lit(100)
    d = as_int_decimal(den)
    exact = (n / d).cast("decimal(32,12)")
    if when == "positive":
        return F.when(d > 0, exact).otherwise(F.lit(0).cast("decimal(32,12)"))
    return F.when(d != 0, exact)


def mean(term, places: int) -> Column:
    """Mean of the non-NULL values of a decimal term, rounded to ``places``.

    Sum and count are exact; the quotient is rounded once.
    """
    s = F.sum(_col(term))
    n = F.count(_col(term)).cast(_INT)
    return F.when(n > 0, F.round(s / n, places).cast("double"))


def mean_money(c, places: int) -> Column:
    """Exact mean of a money column, rounded once to ``places``.

    The sum keeps two places only, which leaves the quotient enough digits.
    """
    money = as_money(c)
    return F.when(F.count(money) > 0, F.round(F.sum(money).cast("decimal(22,2)") / F.count(money).cast(_INT), places).cast("double"))


def big_sum(c) -> Column:
    """Sum of an integer column as a 64-bit integer; ints are widened first."""
    return F.sum(_col(c).cast("bigint"))


def money_sum(c) -> Column:
    return F.sum(_col(c)).cast(_MONEY)


def exact_percent(num, den, places: int) -> Column:
    """100 * num / den of whole numbers, rounded half away from zero once, as a double; NULL when den = 0.

    The division is done on whole numbers, so no intermediate rounding can tip a value.
    """
    n, d = as_int_decimal(num), as_int_decimal(den)
    twice = F.abs(d) * 2
    top = F.abs(n) * F.lit(2 * 100 * 10**places).cast("decimal(12,0)") + F.abs(d)
    whole = (top - top % twice) / twice
    return F.when(d != 0, F.signum(n) * F.signum(d) * whole.cast("double") / float(10**places))


def cents(c) -> Column:
    """Money as a whole number of cents."""
    return (as_money(c) * 100).cast(_INT)
