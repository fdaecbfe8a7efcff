"""Human-readable formatting of shares."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def percent_text(numerator: Column, denominator: Column, decimals: int = 2) -> Column:
    """100 x num / den as text with ``decimals`` places and a '%' sign, halves rounded up.

    Rounding works on the exact fraction in integer arithmetic, so a share that
    sits just below a half is never pushed over it by an intermediate rounding.
    """
    unit = 10**decimals
    num = numerator.cast("long")
    den = denominator.cast("long")
    # round_half_up(100 * unit * num / den) == (200 * unit * num + den) div (2 * den)
    scaled = (F.lit(200 * unit) * num + den).cast("long")
    q = F.when(den > 0, (scaled - F.pmod(scaled, F.lit(2) * den)) / (F.lit(2) * den)).cast("long")
    whole = (q / F.lit(unit)).cast("long")
    frac = F.lpad(F.pmod(q, F.lit(unit)).cast("string"), decimals, "0")
    return F.concat(whole.cast("string"), F.lit("."), frac, F.lit("%"))
