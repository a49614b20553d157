"""When a pool's level of trading shifted: regimes of its hourly volume."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

REGIME = "chain string, pool_address string, start long, hours long, volume double"


def regime_starts(values: np.ndarray) -> list[int]:
    """Where the regimes begin that cut a series at the least total cost.

    A regime costs the squared distances from its mean plus 2 v ln(n), where v is half the
    mean squared difference of neighbouring values.  On equal cost fewer regimes win.
    """
    n = len(values)
    noise = float(np.mean(np.diff(values) ** 2)) / 2 if n > 1 else 0.0
    if noise == 0.0:
        return [0]
    penalty = 2 * noise * np.log(n)
    centred = values - values.mean()
    sums, squares = (np.concatenate([[0.0], np.cumsum(v)]) for v in (centred, centred ** 2))
    cost, count, start = np.zeros(n + 1), np.zeros(n + 1, int), np.zeros(n + 1, int)
    for end in range(1, n + 1):
        begin = np.arange(end)
        spread = squares[end] - squares[:end] - (sums[end] - sums[:end]) ** 2 / (end - begin)
        total = cost[:end] + np.maximum(spread, 0.0) + penalty
        ties = np.flatnonzero(total <= total.min() + 1e-12 * max(1.0, squares[-1]))
        best = ties[np.argmin(count[ties])]
        cost[end], count[end], start[end] = total[best], count[best] + 1, best
    found, at = [], n
    while at:
        at = int(start[at])
        found.append(at)
    return found[::-1]


def _pool_regimes(hours: pd.DataFrame) -> pd.DataFrame:
    first, last = int(hours["first"].iloc[0]), int(hours["last"].iloc[0])
    volume = np.zeros(last - first - 1)
    volume[hours["hour"].to_numpy() - first - 1] = hours["volume"]
    starts = regime_starts(np.log1p(volume))
    return pd.DataFrame({
        "chain": hours["chain"].iloc[0], "pool_address": hours["pool_address"].iloc[0],
        "start": [first + 1 + s for s in starts], "hours": np.diff([*starts, len(volume)]),
        "volume": np.add.reduceat(volume, starts)})


def volume_regimes(trades: DataFrame) -> DataFrame:
    """Regimes of consecutive hours with a steady level of clean stable volume, per pool.

    ``trades`` carry ``block_timestamp``.  A chain's first and last hour may be incomplete
    and are left out; hours without trades count as 0.  Trades are summed by hour before a
    pool's series, one number an hour, goes to a task.
    """
    volume = F.col("volume_quote_stable")
    hourly = trades.where(F.col("is_clean") & volume.isNotNull() & F.col("block_timestamp").isNotNull()).groupBy(
        "chain", "pool_address", F.floor(F.col("block_timestamp") / 3600).alias("hour")).agg(F.sum(volume).alias("volume"))
    ends = hourly.groupBy("chain").agg(F.min("hour").alias("first"), F.max("hour").alias("last"))
    series = hourly.join(ends, "chain").where("hour > first and hour < last")
    found = series.groupBy("chain", "pool_address").applyInPandas(_pool_regimes, REGIME)
    at = lambda hours: F.expr(f"TIMESTAMP_NTZ '1970-01-01 00:00:00' + make_dt_interval(0, cast({hours} as int))")
    return found.select("chain", "pool_address", at("start").alias("start_hour"),
                        at("start + hours - 1").alias("end_hour"), "hours", "volume",
                        (F.col("volume") / F.col("hours")).alias("hourly_volume"))
