"""Exact money arithmetic and display formatting."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Sums of money run in this decimal type: eighteen places keep a double's
#: exact binary value far below a cent, so rounding the sum half-to-even gives
#: the cents of the exact sum of the doubles; twenty integer digits hold any
#: realistic total, and the sum does not depend on the order of rows.
EXACT_MONEY = "decimal(38,18)"
_PART = "decimal(37,18)"
_GRID = 1024
#: 1/1024 in full.
_STEP = "0.0009765625"
#: From here on every double is a whole number; such amounts are summed as doubles.
LARGE = 2.0 ** 52


def exact_decimal(x: Column) -> Column:
    """The exact binary value of a double below ``LARGE`` as a decimal (to 1e-18), else null.

    A plain cast goes through the shortest decimal text (2.675 becomes 2.675,
    although the double is 2.67499999...).  A whole number of 1/1024, which has
    ten exact decimal places, and the rest, which is below 1/1024 and exact in
    double arithmetic, together keep the true value.
    """
    safe = F.when(F.abs(x) < F.lit(LARGE), x)
    steps = F.floor(safe * F.lit(float(_GRID)))
    rest = safe - steps.cast("double") / F.lit(float(_GRID))
    return (steps.cast("decimal(19,0)") * F.lit(_STEP).cast("decimal(10,10)")).cast(_PART) + rest.cast(_PART)


def exact_sum(amount: Column) -> Column:
    """Exact sum of the doubles below ``LARGE`` (as a decimal); null over no rows."""
    return F.sum(exact_decimal(amount).cast(EXACT_MONEY))


def cents(total: Column) -> Column:
    """Round a decimal total to cents, half to even, as a double; 0 for null."""
    return F.coalesce(F.bround(total, 2).cast("double"), F.lit(0.0))


def large_sum(amount: Column) -> Column:
    """Sum of the finite amounts from ``LARGE`` on, as a double; 0 if there are none."""
    large = (F.abs(amount) >= F.lit(LARGE)) & (F.abs(amount) < F.lit(float("inf")))
    return F.coalesce(F.sum(F.when(large, amount)), F.lit(0.0))


def exact_cents(amount: Column) -> Column:
    """Sum of all finite amounts, exact and rounded to cents, half to even; 0 over no rows.

    Amounts from ``LARGE`` on leave no room for cents in a double total and are
    added apart, so that they can't overflow the decimal sum.
    """
    return cents(exact_sum(amount)) + large_sum(amount)


def flagged_volume(amount: Column, flagged: Column) -> Column:
    """``exact_cents`` of ``amount`` over flagged rows."""
    return exact_cents(F.when(flagged, amount))


def thousands(count: Column) -> Column:
    """A whole number with a comma every three digits ('12,345')."""
    return F.format_number(count, 0)


def dollars(value: Column) -> Column:
    """'$' and the value rounded half to even to two places, with separators."""
    return F.concat(F.lit("$"), F.format_number(value, 2))


def clock_text(ts: Column) -> Column:
    """HH:mm:ss of a timestamp in UTC, whatever the session time zone."""
    seconds = F.pmod(F.unix_seconds(ts), F.lit(86400))
    parts = [F.floor(seconds / 3600), F.floor(F.pmod(seconds, F.lit(3600)) / 60), F.pmod(seconds, F.lit(60))]
    return F.concat_ws(":", *[F.lpad(p.cast("string"), 2, "0") for p in parts])
