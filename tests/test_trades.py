"""Labelled trades against a plain walk over the staged swaps, one trade at a time."""

import math
import os
from collections import defaultdict

import pytest

from swapgrid import jobs
from swapgrid.operators import marts

OPPOSITE = {"0_to_1": "1_to_0", "1_to_0": "0_to_1"}


def _labels(swaps):
    """Flags by (chain, transaction, log) from the rules in words."""
    by_tx, by_block = defaultdict(list), defaultdict(list)
    for s in swaps:
        by_tx[s.chain, s.tx_hash].append(s)
        by_block[s.chain, s.block_number, s.pool_address].append(s)
    legs = set()
    for group in by_block.values():
        group.sort(key=lambda s: (s.log_index, s.tx_hash))
        for left, middle, right in zip(group, group[1:], group[2:]):
            if left.direction in OPPOSITE and left.direction == right.direction == OPPOSITE.get(middle.direction):
                legs |= {(s.chain, s.tx_hash, s.log_index) for s in (left, middle, right)}
    found = {}
    for s in swaps:
        key = s.chain, s.tx_hash, s.log_index
        human = lambda raw, decimals: math.inf if raw is None or decimals is None else abs(int(raw)) / 10 ** decimals
        # Swaps stored before the quote side was recorded have no stable value.
        value = {"token0": human(s.amount0_raw, s.token0_decimals),
                 "token1": human(s.amount1_raw, s.token1_decimals)}.get(s.quote_token, math.inf)
        dust = s.quote_is_stable and value < 1 or max(
            human(s.amount_sold_raw, s.sold_decimals), human(s.amount_bought_raw, s.bought_decimals)) < 1e-6
        own = [o.direction for o in by_tx[s.chain, s.tx_hash] if (o.pool_address, o.trader) == (s.pool_address, s.trader)]
        churn = s.direction in OPPOSITE and len(set(own)) > 1
        block = by_block[s.chain, s.block_number, s.pool_address]
        multi, burst = len(by_tx[s.chain, s.tx_hash]) > 1, len({o.tx_hash for o in block}) > 1
        found[key] = dust, churn, multi, burst, key in legs, multi or burst or churn or key in legs
    return found


@pytest.mark.parametrize("data", ["sf0.001", "odd"])
def test_labels_of_every_trade(spark, data_root, data):
    folder = os.path.join(data_root, data)
    expected = _labels(jobs.stage_swaps(spark, folder).collect())
    trades = jobs.canonical_trades(spark, folder).collect()
    assert len(trades) == len(expected)
    got = {(t.chain, t.tx_hash, t.log_index): (
        t.is_dust, t.is_self_churn, t.is_multi_swap_tx, t.is_same_block_pool_burst, t.is_potential_sandwich_leg,
        t.is_orderflow_interesting) for t in trades}
    wrong = {k: (got.get(k), v) for k, v in expected.items() if got.get(k) != v}
    assert not wrong, list(wrong.items())[:5]
    assert all(t.is_clean == (not t.is_dust and not t.is_self_churn) for t in trades)


def test_price_drift_of_a_pool(spark):
    # Invented: three trades in one hour, one of them not clean, and one without a block time.
    rows = [(7200, 2.0, True), (7300, 5.0, False), (10799, 3.0, True), (None, None, True)]
    table = spark.createDataFrame([("eth", "0xp", *r) for r in rows], "chain string, pool_address string, "
                                  "block_timestamp long, price_token1_per_token0 double, is_clean boolean")
    timed, unknown = sorted(marts.pool_price_drift(table).collect(), key=lambda r: r.hour is None)
    assert str(timed.hour) == "1970-01-01 02:00:00"
    assert tuple(timed)[3:] == (3, 3, 2.0, 5.0, 3.0, 2.5, 1.5)
    assert tuple(unknown)[2:] == (None, 1, 0, None, None, None, None, None)
