"""Half-up decimal rounding used by every reported rate, share and volume."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def round_half_up(col: Column, places: int) -> Column:
    """floor(x * 10^places + 0.5) / 10^places, as a double (NULL stays NULL).

    From 2^53 / 10^places on a double has no digits left to round and stays as it is.
    """
    scale = float(10 ** places)
    value = col.cast("double")
    rounded = F.floor(value * F.lit(scale) + F.lit(0.5)) / F.lit(scale)
    return F.when(F.abs(value) < F.lit(2.0 ** 53 / scale), rounded.cast("double")).otherwise(value)


def r4(col: Column) -> Column:
    return round_half_up(col, 4)


def r6(col: Column) -> Column:
    return round_half_up(col, 6)


def ratio_or_zero(num: Column, den: Column) -> Column:
    """num / den as a double, 0.0 when den is 0 or NULL."""
    return F.coalesce(F.when(den != 0, num.cast("double") / den.cast("double")), F.lit(0.0))
