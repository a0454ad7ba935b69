"""Exact decimal ratios rounded half away from zero.

Spark's decimal division keeps a limited scale and `avg` adds only four places, so rounding its
result again can move a value that sits just under half a cent. These helpers work in whole
numbers of the smallest unit instead, with q = sign(n * d) * floor((2|n| + |d|) / (2|d|)),
all in decimal(38,0) so that nothing overflows a long.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

WHOLE = "decimal(38,0)"


def scaled(c: Column, places: int) -> Column:
    """A decimal with at most `places` fraction digits as a whole number of 10**-places units."""
    return (c * F.lit(10 ** places)).cast(WHOLE)


def _floor_div(num: Column, den: Column) -> Column:
    """floor(num / den) for whole numbers num >= 0 and den > 0, exactly.

    The decimal quotient is rounded to a few places before `floor`, which can lift it to the
    next whole number; one multiplication detects and undoes that step.
    """
    k = F.floor(num / den).cast(WHOLE)
    return F.when((k * den).cast(WHOLE) > num, (k - F.lit(1)).cast(WHOLE)).otherwise(k)


def half_away_quotient(n: Column, d: Column) -> Column:
    """Whole numbers n / d rounded half away from zero, as decimal(38,0); null when d is 0 or null."""
    an, ad = F.abs(n).cast(WHOLE), F.abs(d).cast(WHOLE)
    magnitude = _floor_div((F.lit(2) * an + ad).cast(WHOLE), (F.lit(2) * ad).cast(WHOLE))
    negative = (n < 0) != (d < 0)
    signed = F.when(negative, (-magnitude).cast(WHOLE)).otherwise(magnitude)
    return F.when(d != 0, signed)


def ratio_rounded(num: Column, num_places: int, den: Column, den_places: int, out_places: int,
                  out_type: str) -> Column:
    """num / den rounded half away from zero to `out_places` fraction digits, exactly.

    num and den are decimals or integers with at most num_places and den_places fraction digits.
    Null when either is null or den is zero.
    """
    shift = out_places + den_places - num_places
    n = scaled(num, num_places)
    d = scaled(den, den_places)
    if shift >= 0:
        n = (n * F.lit(10 ** shift)).cast(WHOLE)
    else:
        d = (d * F.lit(10 ** (-shift))).cast(WHOLE)
    units = half_away_quotient(n, d)
    return (units / F.lit(10 ** out_places)).try_cast(out_type)


# Bigint fast path. Below these bounds 2|n| + |d| stays inside a bigint, and a double holds an
# amount's cents exactly, so whole-number rounding needs no BigDecimal arithmetic.
LONG_SAFE = 2 * 10 ** 18
CENTS_SAFE_AMOUNT = 10 ** 12


def cents_of(amount: Column) -> Column:
    """A two-place amount as bigint cents, exactly; null when |amount| >= 10**12.

    Below that bound the nearest double to the amount, times 100, lies within a millionth of
    the whole number of cents, so rounding it recovers the cents exactly.
    """
    return F.when(F.abs(amount) < F.lit(CENTS_SAFE_AMOUNT), F.round(amount.cast("double") * 100).cast("bigint"))


def long_half_away_quotient(n: Column, d: Column) -> Column:
    """Bigints n / d rounded half away from zero; null when d is 0 or either is outside +-2e18."""
    in_range = (n > -LONG_SAFE) & (n < LONG_SAFE) & (d > -LONG_SAFE) & (d < LONG_SAFE) & (d != 0)
    an = F.when(n < 0, -n).otherwise(n)
    ad = F.when(d < 0, -d).otherwise(d)
    q = F.call_function("div", F.lit(2) * an + ad, F.lit(2) * ad)
    return F.when(in_range, F.when((n < 0) != (d < 0), -q).otherwise(q))


def micros_per_unit(cents: Column, units: Column, exact: Column) -> Column:
    """cents / units in whole millionths, rounded half away from zero, as decimal(38,0).

    `exact` is the same value by the decimal path; it is evaluated only for rows the bigint path
    cannot take (huge amounts, zero or missing units), since coalesce stops at its first value.
    """
    fast = long_half_away_quotient(F.try_multiply(cents, F.lit(10 ** 4)), units)
    return F.coalesce(fast.cast(WHOLE), exact)


def mean_of_micros_to_cents(total_micros: Column, n: Column, out_type: str) -> Column:
    """The mean of values held in whole millionths, rounded half away from zero to cents."""
    cents = half_away_quotient(total_micros.cast(WHOLE), (n * F.lit(10 ** 4)).cast(WHOLE))
    return (cents / F.lit(100)).try_cast(out_type)
