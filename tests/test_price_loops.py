"""The best loop through pools against all orders of all pools."""

import itertools
import math
import os
import random

from swapgrid import jobs
from swapgrid.operators import loops, trades

COLUMNS = ("chain string, block_number long, log_index long, tx_hash string, pool_address string, token0_symbol string, "
           "token1_symbol string, price_token1_per_token0 double, is_clean boolean")


def _all_loops(pools):
    """(return, pools, tokens) of every loop that starts with its first pool in text order."""
    for size in range(2, len(pools) + 1):
        for order in itertools.permutations(sorted(pools), size):
            if order[0] != min(order):
                continue
            for start in set(pools[order[0]][:2]):
                at, value, paid = start, 1.0, []
                for pool in order:
                    token0, token1, price = pools[pool]
                    if at not in (token0, token1) or at in paid or token0 == token1 or at is None:
                        break
                    paid.append(at)
                    at, value = (token1, value * price) if at == token0 else (token0, value / price)
                else:
                    if at == start:
                        yield value, list(order), paid


def _check(rows, got):
    rows = sorted((r for r in rows if r[8] and r[7] and r[1] is not None), key=lambda r: r[:4])
    wanted, known = {}, {}
    for (chain, block), of_block in itertools.groupby(rows, key=lambda r: r[:2]):
        for r in of_block:
            known.setdefault(chain, {})[r[4]] = r[5:8]
        ways = list(_all_loops(known[chain]))
        if ways:
            top = max(value for value, _, _ in ways)
            wanted[chain, block] = top, *min(way[1:] for way in ways if way[0] >= top * (1 - 1e-12))
    found = {(r.chain, r.block_number): (r.loop_return, r.pools, r.tokens) for r in got}
    assert len(got) == len(found) and found.keys() == wanted.keys()
    for key, (value, *way) in wanted.items():
        assert list(found[key][1:]) == way and math.isclose(found[key][0], value, rel_tol=1e-9), key
        assert found[key][0] >= 1
    return wanted


def test_best_loops_match_all_orders_of_pools(spark):
    rng = random.Random(4)
    # Made up: six pools of four tokens; one changes its tokens, one has none, and many prices are equal.
    pools = {"p1": ("A", "B"), "p2": ("B", "A"), "p3": ("B", "C"), "p4": ("C", "A"), "p5": ("D", "C"), "p6": ("A", "D")}
    rows = []
    for n in range(300):
        pool = rng.choice(list(pools))
        tokens = rng.choice([pools[pool]] * 9 + [("A", "C"), (None, "B"), ("A", "A")])
        rows.append((rng.choice("xy"), rng.choice([*range(0, 900, 9), None]), rng.randint(0, 3), f"t{n}", pool, *tokens,
                     rng.choice([1.0, 1.0, 2.0, 0.5, rng.uniform(0.5, 2), None]), rng.random() < 0.9))
    table = spark.createDataFrame(rows, COLUMNS)
    wanted = _check(rows, loops.price_loops(table, span=100).collect())
    assert {len(way[1]) for way in wanted.values()} >= {2, 3, 4}
    assert loops.price_loops(table.where("false")).count() == 0


def test_loops_of_one_chain_of_the_store(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    names = [column.split()[0] for column in COLUMNS.split(", ")]
    rows = trades.label_staged_swaps(jobs.staged_swaps(spark, folder)).where("chain = 'avalanche'").select(names).collect()
    got = [r for r in jobs.price_loops(spark, folder).collect() if r.chain == "avalanche"]
    assert _check([tuple(r) for r in rows], got)
