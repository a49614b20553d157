"""Carried prices and exact percentiles against plain walks and sorted lists."""

import math
import os
import random

import pytest

from swapgrid import jobs
from swapgrid.operators import trades, valuation


@pytest.mark.parametrize("data", ["sf0.01", "odd"])
def test_values_match_a_walk_over_the_trades(spark, data_root, data):
    folder = os.path.join(data_root, data)
    rows = trades.label_staged_swaps(jobs.staged_swaps(spark, folder)).collect()
    rows.sort(key=lambda r: (r.chain, r.block_number, r.log_index, r.tx_hash))
    prices, wanted = {}, {}
    for r in rows:
        value, source = r.volume_quote_stable, "pool"
        if value is None:
            source = None
            for side, token, amount in (("sold", r.token_sold, r.amount_sold), ("bought", r.token_bought, r.amount_bought)):
                price = prices.get((r.chain, token))
                if source is None and price is not None and amount is not None:
                    value, source = amount * price, side
        elif r.is_clean and value > 0 and (r.amount0_abs or 0) > 0 and (r.amount1_abs or 0) > 0:
            token, amount = ((r.token1_symbol, r.amount1_abs) if r.quote_token == "token0"
                             else (r.token0_symbol, r.amount0_abs))
            prices[r.chain, token] = value / amount
        wanted[r.chain, r.tx_hash, r.log_index] = value, source
    got = {(r.chain, r.tx_hash, r.log_index): (r.stable_value, r.value_source)
           for r in jobs.value_trades(spark, folder).collect()}
    assert got.keys() == wanted.keys()
    for key, (value, source) in wanted.items():
        assert got[key][1] == source and (value is None or math.isclose(got[key][0], value, rel_tol=1e-12)), key
    assert {source for _, source in wanted.values()} >= {"pool", "sold"}


def test_values_are_carried_over_empty_ranges(spark):
    # Made up: one token with values in few of many ranges of ten blocks.
    rng = random.Random(1)
    rows = [(rng.choice("ab"), rng.randint(0, 400), i, rng.random() if rng.random() < 0.1 else None) for i in range(300)]
    table = spark.createDataFrame(rows, "token string, block long, i long, price double")
    got = {r.i: r.price for r in valuation.carry_forward(table, ["token"], "price", ["block", "i"], 10).collect()}
    last = {}
    for token, _, i, price in sorted(rows, key=lambda r: r[1:3]):
        last[token] = last.get(token) if price is None else price
        assert got[i] == last[token]


def test_landing_delays_match_sorted_lists(spark, data_root):
    from datetime import datetime
    from swapgrid.sources.tables import read_table
    folder = os.path.join(data_root, "sf0.001")
    times = {}
    for h in jobs.stage_blocks(spark, folder).collect() + jobs.staged_blocks_for_trades(spark, folder).collect():
        times[h.chain, h.block_number] = h.block_timestamp
    landed = {}
    for log in read_table(spark, folder, "swap_logs").where("blockNumber is not null and logIndex is not null").collect():
        key = log.chain, log.transactionHash, int(log.logIndex, 16), int(log.blockNumber, 16)
        landed[key] = min(landed.get(key, log.landed_at), log.landed_at)
    groups = {}
    decoded = {(r.chain, r.tx_hash, r.log_index, r.block_number) for r in jobs.decode_swaps(spark, folder).collect()}
    for t in jobs.trades_from_logs(spark, folder).collect():
        key = t.chain, t.tx_hash, t.log_index, t.block_number
        if key in decoded:
            at = times.get((t.chain, t.block_number))
            delay = None if at is None else (landed[key] - datetime(1970, 1, 1)).total_seconds() - at
            groups.setdefault((t.chain, t.is_same_block_pool_burst), []).append(delay)
    got = {tuple(r)[:2]: tuple(r)[2:] for r in jobs.landing_delay(spark, folder).collect()}
    assert got.keys() == groups.keys()
    for group, delays in groups.items():
        known = sorted(d for d in delays if d is not None)
        pick = lambda p: known[-(-p * len(known) // 100) - 1] if known else None
        assert got[group] == pytest.approx((len(delays), len(known), pick(50), pick(95))), group
