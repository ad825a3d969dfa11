"""Rounding and text formatting of report figures.

Spark's ``cast`` truncates toward zero and ``concat`` returns null on any null input;
the reports need other rules, so each is spelled out here.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def round_half_even_int(x: Column) -> Column:
    """Nearest whole number as int, halves to the even neighbour (2.5 -> 2, 3.5 -> 4)."""
    return F.bround(x, 0).cast("int")


def whole_percent_half_up(part: Column, total: Column) -> Column:
    """round(100 * part / total) with halves rounded up, computed exactly in integers.

    ``(200 * part + total) div (2 * total)`` equals floor(100 * part / total + 1/2) for
    non-negative counts, so no floating-point tie can be misjudged.
    """
    numerator = F.lit(200) * part.cast("long") + total.cast("long")
    denominator = F.lit(2) * total.cast("long")
    # Integer division: subtract the remainder first so the quotient is exact.
    return ((numerator - F.pmod(numerator, denominator)) / denominator).cast("long")


def percent_text(whole: Column) -> Column:
    """A number followed by '%'; a null number gives just '%'."""
    return F.concat_ws("", whole.cast("string"), F.lit("%"))


def percent_change_text(current: Column, previous: Column) -> Column:
    """(current - previous) / previous * 100 with exactly two decimals and '%'.

    The double ratio goes through decimal(30,10) before rounding half away from zero,
    so a value such as 14.375 rounds to 14.38 rather than to the binary neighbour
    below it; a null change gives just '%'.
    """
    change = ((current - previous) / previous * F.lit(100)).cast("decimal(30,10)")
    return percent_text(F.round(change, 2).cast("decimal(30,2)"))


def ratio_rounded(numerator: Column, denominator: Column, places: int = 3) -> Column:
    """numerator / denominator rounded half away from zero, as double; null for 0."""
    exact = F.try_divide(numerator.cast("decimal(20,0)"), denominator.cast("decimal(20,0)"))
    return F.round(exact, places).cast("double")
