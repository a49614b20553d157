"""Sandwiches, rings, markouts, regimes and restatements against plain walks, on given and made-up trades."""

import math
import os
import random
from collections import defaultdict
from datetime import timedelta
from functools import lru_cache

import numpy as np
import pytest

from swapgrid import jobs, schemas
from swapgrid.operators import manipulation, regimes, trades, valuation
from swapgrid.sources.tables import read_table

KEY = ("chain", "tx_hash", "log_index")
OPPOSITE = {"0_to_1": "1_to_0", "1_to_0": "0_to_1"}


def _key(row):
    return tuple(row[c] for c in KEY)


def _made_block_trades(seed):
    """Made-up trades of few traders in few blocks, so that attacks follow and enclose each other."""
    rng = random.Random(seed)
    return [("eth", "0xp", rng.randint(1, 4), f"0xt{rng.randint(0, 50)}", i, rng.choice("abcd"),
             rng.choice(["0_to_1", "1_to_0", "unknown"]), rng.choice([0.0, 2.0, 3.0]), rng.choice([None, 1.0, 4.0]),
             rng.choice([None, 10.0])) for i in range(120)]


@pytest.mark.parametrize("source", ["made", "sf0.01"])
def test_sandwich_victims_match_a_walk(spark, data_root, source):
    if source == "made":
        table = spark.createDataFrame(_made_block_trades(1), (
            "chain string, pool_address string, block_number long, tx_hash string, log_index long, trader string, "
            "direction string, amount_sold double, amount_bought double, volume_quote_stable double"))
    else:
        table = jobs.canonical_trades(spark, os.path.join(data_root, source))
    groups = defaultdict(list)
    for t in table.collect():
        groups[t.chain, t.block_number, t.pool_address].append(t)
    rate = lambda t: None if t.amount_bought is None or not t.amount_sold else t.amount_bought / t.amount_sold
    wanted = {}
    for group in groups.values():
        group.sort(key=lambda t: (t.log_index, t.tx_hash))
        for i, front in enumerate(group):
            j = next((j for j in range(i + 1, len(group)) if group[j].trader == front.trader), None)
            back = j and group[j]
            if not back or back.tx_hash == front.tx_hash or OPPOSITE.get(front.direction) != back.direction:
                continue
            for t in group[i + 1:j]:
                if t.direction == front.direction and t.tx_hash not in (front.tx_hash, back.tx_hash):
                    ratio = rate(t) / rate(front) if rate(front) and rate(t) is not None else None
                    loss = t.volume_quote_stable * (1 / ratio - 1) if ratio and t.volume_quote_stable is not None else None
                    wanted[_key(front) + _key(t)] = front.trader, back.log_index, ratio, loss
    rows = manipulation.sandwich_losses(table).collect()
    got = {(r.chain, r.front_tx_hash, r.front_log_index) + _key(r):
           (r.attacker, r.back_log_index, r.received_ratio, r.loss_stable) for r in rows}
    assert len(rows) == len(wanted) > 5 and got.keys() == wanted.keys()
    for key, values in wanted.items():
        assert got[key] == pytest.approx(values, abs=1e-6), key


def test_planted_ring_is_found(spark):
    """Made-up trades: three wallets undo each other's trades among many random ones."""
    rng = random.Random(3)
    rows, n = [], 0
    for block in range(400):
        if block % 20 == 0:
            a, b = [("r1", "r2"), ("r2", "r1"), ("r2", "r3"), ("r3", "r2")][block // 20 % 4]
            pair = [(a, "0_to_1", 1234.5), (b, "1_to_0", 1234.9)]
        else:
            pair = [(f"w{rng.randint(0, 60)}", rng.choice(["0_to_1", "1_to_0"]), rng.lognormvariate(3, 1))]
        for trader, direction, size in pair:
            rows.append(("eth", "0xp", block, n, f"0x{n}", trader, direction, size, size))
            n += 1
    table = spark.createDataFrame(rows, "chain string, pool_address string, block_number long, log_index long, "
                                  "tx_hash string, trader string, direction string, volume_token0 double, "
                                  "volume_quote_stable double")
    ring, = manipulation.wash_trading_rings(table).collect()
    assert (ring.ring_id, ring.wallets) == ("r1", 3) and ring.returned_trades >= 20
    assert ring.volume_share == pytest.approx(ring.returned_volume / sum(r[-1] for r in rows))
    assert manipulation.wash_trading_rings(table.where("trader like 'w%'")).count() == 0


def test_markouts_match_a_search_per_trade(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    times = {(b.chain, b.block_number): b.block_timestamp for b in jobs.staged_blocks_for_trades(spark, folder).collect()}
    rows = trades.label_staged_swaps(jobs.staged_swaps(spark, folder)).collect()
    at = {_key(r): times.get((r.chain, r.block_number)) for r in rows}
    got = {_key(r): r for r in jobs.trade_markouts(spark, folder).collect()}
    assert len(got) == len(rows)
    found = 0
    for r in rows:
        later = [(at[_key(o)], o.block_number, o.log_index, o.tx_hash, o.price_token1_per_token0) for o in rows
                 if at[_key(r)] is not None and (o.chain, o.pool_address) == (r.chain, r.pool_address) and o.is_clean
                 and o.price_token1_per_token0 is not None and (at[_key(o)] or 0) >= at[_key(r)] + 300]
        mine = got[_key(r)]
        if not later:
            assert (mine.later_price, mine.delay_s, mine.markout_ratio, mine.markout_stable) == (None,) * 4
            continue
        time, *_, price = min(later)
        assert (mine.later_price, mine.delay_s) == (price, time - at[_key(r)])
        if r.direction in OPPOSITE and r.amount_sold and r.amount_bought is not None:
            found += 1
            in_0 = {"0_to_1": (r.amount_sold, r.amount_bought / price), "1_to_0": (r.amount_sold / price, r.amount_bought)}
            sold, bought = in_0[r.direction]
            assert mine.markout_ratio == pytest.approx(bought / sold)
            worth = (bought - sold) * (1 if r.quote_token == "token0" else price)
            assert mine.markout_stable == (None if r.volume_quote_stable is None else pytest.approx(worth, abs=2e-6, rel=1e-9))
    assert found > 20


def test_regimes_cost_least():
    rng = np.random.default_rng(1)

    def least(x):
        """Cost and starts of the best cut, by trying every last regime."""
        v = np.mean(np.diff(x) ** 2) / 2

        @lru_cache(None)
        def best(end):
            if end == 0:
                return 0.0, 0, ()
            return min((best(s)[0] + ((x[s:end] - x[s:end].mean()) ** 2).sum() + 2 * v * math.log(len(x)),
                        best(s)[1] + 1, best(s)[2] + (s,)) for s in range(end))
        return list(best(len(x))[2])

    for levels in ([5], [5, 9], [0, 8, 3], [2, 2.1]):
        x = np.concatenate([rng.normal(level, 0.3, rng.integers(4, 12)) for level in levels])
        assert regimes.regime_starts(x) == least(x)
    assert regimes.regime_starts(np.full(9, 3.3)) == [0] == regimes.regime_starts(np.array([1.0]))
    planted = np.concatenate([rng.normal(10, 0.2, 50), rng.normal(2, 0.2, 30)])
    assert regimes.regime_starts(planted) == [0, 50]


def test_regimes_cover_the_series(spark, data_root):
    rows = jobs.volume_regimes(spark, os.path.join(data_root, "sf0.01")).collect()
    pools = defaultdict(list)
    for r in rows:
        assert r.end_hour - r.start_hour == timedelta(hours=r.hours - 1) and r.hourly_volume == r.volume / r.hours
        pools[r.chain, r.pool_address].append((r.start_hour, r.end_hour))
    spans = {}
    for (chain, _), found in pools.items():
        found.sort()
        assert all(b[0] - a[1] == timedelta(hours=1) for a, b in zip(found, found[1:]))
        assert spans.setdefault(chain, (found[0][0], found[-1][1])) == (found[0][0], found[-1][1])


def test_restated_trades_are_those_that_differ(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    before = {_key(r): r for r in jobs.canonical_trades(spark, folder).collect()}
    after = {_key(r): r for r in jobs.trades_from_logs(spark, folder).collect()}
    assert before.keys() <= after.keys()
    wanted = {key: [c for c in schemas.TRADE_COLUMNS if row[c] != after[key][c]] for key, row in before.items()}
    got = {_key(r): r for r in jobs.restated_trades(spark, folder).collect()}
    assert {k: r.changed_columns for k, r in got.items()} == {k: c for k, c in wanted.items() if c}
    assert all((r.clean_before, r.volume_after) == (before[k].is_clean, after[k].volume_quote_stable) for k, r in got.items())


@pytest.mark.parametrize("data", ["sf0.01", "odd"])
def test_unknown_pools_are_counted(spark, data_root, data):
    folder = os.path.join(data_root, data)
    known = {(p.chain, p.address.lower()) for p in read_table(spark, folder, "pools").collect()}
    recorded = {(r.chain, r.tx_hash) for r in read_table(spark, folder, "raw_swaps").collect()
                if (r.chain, r.pool_address.lower()) in known}
    recorded |= {(r.chain, r.tx_hash) for r in jobs.decode_swaps(spark, folder).select("chain", "tx_hash").collect()}
    groups = defaultdict(list)
    for r in jobs.parse_logs(spark, folder).collect():
        if (r.chain, r.pool_address) not in known and r.block_number is not None and r.log_index is not None:
            groups[r.chain, r.pool_address, r.family].append(r)
    got = {tuple(r)[:3]: tuple(r)[3:] for r in jobs.uncatalogued_pools(spark, folder).collect()}
    assert got == {pool: (
        len({(r.tx_hash, r.log_index) for r in rows}), len({r.tx_hash for r in rows}),
        len({r.tx_hash for r in rows if (r.chain, r.tx_hash) in recorded}), len({r.trader for r in rows} - {None}),
        min(r.block_number for r in rows), max(r.block_number for r in rows)) for pool, rows in groups.items()}


def test_later_values_are_found_backward(spark):
    rng = random.Random(4)
    rows = [(rng.randint(0, 300), i, rng.random() if rng.random() < 0.1 else None) for i in range(200)]
    table = spark.createDataFrame([("k", *r) for r in rows], "k string, at long, i long, v double")
    got = {r.i: r.v for r in valuation.carry_forward(table, ["k"], "v", ["at", "i"], 10, backward=True).collect()}
    following = None
    for _, i, v in sorted(rows, key=lambda r: r[:2], reverse=True):
        following = following if v is None else v
        assert got[i] == following
