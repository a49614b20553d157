"""Prices out of line: the most profitable way through several pools back to the same token."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from math import prod

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Blocks that one task replays; it starts from the latest earlier price of every pool.
RANGE_BLOCKS = 10_000
#: Returns and rates that differ by less are equal.
ROUNDING = 1e-12
PRICE_LOOP = "chain string, block_number long, loop_return double, pools array<string>, tokens array<string>"


def _best(rates: dict[str, float]) -> tuple[float, str]:
    """The highest rate and the first pool that offers it."""
    top = max(rates.values())
    return top, min(pool for pool, rate in rates.items() if rate >= top * (1 - ROUNDING))


class Market:
    """Latest prices of a chain's pools and what each loop of tokens returns.

    Only the best pool of each step counts, so loops are kept by their tokens.  They are
    found once, when two tokens first share a pool; later a trade updates those it touches.
    Their number follows from how densely the tokens are linked: a token traded against
    one other has a single loop.
    """

    def __init__(self) -> None:
        self.tokens: dict[str, tuple[str, str]] = {}
        self.rates: dict[tuple[str, str], dict[str, float]] = defaultdict(dict)
        self.linked: dict[str, set[str]] = defaultdict(set)
        self.through: dict[tuple[str, str], list[tuple[str, ...]]] = defaultdict(list)
        self.returns: dict[tuple[str, ...], float] = {}
        self.changed: set[tuple[str, ...]] = set()

    def trade(self, pool: str, token0: str | None, token1: str | None, price: float) -> None:
        """Take over a pool's tokens and price; without two different tokens it is in no loop."""
        for pair in self._pairs(self.tokens.pop(pool, None)):
            del self.rates[pair][pool]
            self.changed.update(self.through[pair])
        if token0 is None or token1 is None or token0 == token1:
            return
        self.tokens[pool] = token0, token1
        if token1 not in self.linked[token0]:
            self._link(token0, token1)
        for pair, rate in zip(self._pairs((token0, token1)), (price, 1 / price)):
            self.rates[pair][pool] = rate
            self.changed.update(self.through[pair])

    @staticmethod
    def _pairs(tokens: tuple[str, str] | None) -> list[tuple[str, str]]:
        return [tokens, tokens[::-1]] if tokens else []

    def _link(self, a: str, b: str) -> None:
        found = [(min(a, b), max(a, b))]
        for path in self._paths([b], a):
            found += [tuple(path), tuple(reversed(path))]
        for loop in found:
            for pair in self._steps(loop):
                self.through[pair].append(loop)
        self.linked[a].add(b)
        self.linked[b].add(a)

    def _paths(self, path: list[str], end: str) -> Iterator[list[str]]:
        for token in self.linked[path[-1]]:
            if token == end:
                yield [*path, token]
            elif token not in path:
                yield from self._paths([*path, token], end)

    @staticmethod
    def _steps(loop: tuple[str, ...]) -> list[tuple[str, str]]:
        return list(zip(loop, loop[1:] + loop[:1]))

    def _route(self, loop: tuple[str, ...]) -> list[tuple[float, str]]:
        """Rate and pool of each step, or nothing if pools are missing."""
        rates = [self.rates[pair] for pair in self._steps(loop)]
        if not all(rates):
            return []
        if len(loop) > 2:
            return [_best(r) for r in rates]
        out = _best(rates[0])
        others = {pool: rate for pool, rate in rates[1].items() if pool != out[1]}
        return [out, _best(others)] if others else []

    def best_loop(self) -> tuple[float, list[str], list[str]] | None:
        """The highest return, its pools from the first in text order on, and the token paid into each."""
        for loop in self.changed:
            route = self._route(loop)
            self.returns[loop] = prod(rate for rate, _ in route) if route else 0.0
        self.changed.clear()
        top = max(self.returns.values(), default=0.0)
        if not top:
            return None
        ways = []
        for loop in (loop for loop, value in self.returns.items() if value >= top * (1 - ROUNDING)):
            pools = [pool for _, pool in self._route(loop)]
            first = pools.index(min(pools))
            ways.append((pools[first:] + pools[:first], [*loop[first:], *loop[:first]]))
        return max(top, 1.0), *min(ways)     # a loop or its reverse returns 1 or more, but for rounding


def _replay(rows: pd.DataFrame) -> pd.DataFrame:
    """The best loop after each block of a range; rows without an own block come first."""
    market, found = Market(), []
    rows = rows.sort_values(["own", "block_number"])
    for (own, block), trades in rows.groupby(["own", "block_number"], sort=False):
        offers = trades[["pool_address", "token0_symbol", "token1_symbol", "price"]]
        for offer in offers.itertuples(index=False, name=None):
            market.trade(*offer)
        best = market.best_loop() if own else None
        if best:
            found.append((trades.chain.iloc[0], block, *best))
    return pd.DataFrame(found, columns=["chain", "block_number", "loop_return", "pools", "tokens"])


def _latest(rows: DataFrame, keys: list[str], order: list[str]) -> DataFrame:
    """The last row of each group; tasks pass on one candidate a group."""
    place = F.row_number().over(Window.partitionBy(*keys).orderBy(*[F.col(c).desc() for c in order]))
    return rows.withColumn("_place", place).where("_place = 1").drop("_place")


def price_loops(trades: DataFrame, span: int = RANGE_BLOCKS) -> DataFrame:
    """Per chain and block with a clean trade, the loop of pools with the greatest return.

    After a block each pool offers the price of its latest clean trade, however old, in
    both directions and without fees.  A loop leads through two or more different pools
    and passes no token twice.  Blocks before the first loop have no row, and trades
    without a block, a pool or a positive price don't count.  Equal returns: the first
    pools in text order, then the first tokens.  ``trades`` is read several times.
    """
    price = F.col("price_token1_per_token0")
    offer = ["token0_symbol", "token1_symbol", "price"]
    clean = trades.where(F.col("is_clean") & (price > 0) & F.col("block_number").isNotNull()
                         & F.col("pool_address").isNotNull()).withColumn("price", price)
    last = _latest(clean, ["chain", "pool_address", "block_number"], ["log_index", "tx_hash"]).select(
        "chain", "pool_address", "block_number", *offer, F.floor(F.col("block_number") / span).alias("range"))

    # The ranges with trades are numbered, and each pool's last offer enters all up to its next trade.
    in_order = Window.partitionBy("chain").orderBy("range")
    ranges = last.select("chain", "range").distinct().select(
        "chain", "range", F.row_number().over(in_order).alias("n"),
        F.count("*").over(Window.partitionBy("chain")).alias("of"))
    closing = _latest(last, ["chain", "pool_address", "range"], ["block_number"]).join(ranges, ["chain", "range"])
    until = F.coalesce(F.lead("n").over(Window.partitionBy("chain", "pool_address").orderBy("n")), F.col("of"))
    entering = closing.withColumn("until", until).where("n < until").select(
        "chain", "pool_address", "block_number", *offer,
        F.explode(F.sequence(F.col("n") + 1, F.col("until"))).alias("n"), F.lit(False).alias("own"))
    own = last.join(ranges, ["chain", "range"]).select(
        "chain", "pool_address", "block_number", *offer, "n", F.lit(True).alias("own"))
    return own.unionByName(entering).groupBy("chain", "n").applyInPandas(_replay, PRICE_LOOP)
