"""Trades made up from a seed, and their labels by a row-by-row reading of the rules."""

from __future__ import annotations

import random
from collections import defaultdict

from swapgrid import schemas

KNOWN = ("0_to_1", "1_to_0")
LABELS = ("dust", "churn", "clean", "tx_swaps", "multi", "pool_swaps", "pool_txs", "burst", "leg", "interesting")


def made_trades(seed: int, n: int = 160) -> list[dict]:
    """Made-up exported trades of a few pools, traders and blocks, some pending, dust or of unknown direction."""
    rng = random.Random(seed)
    return [{
        "chain": "eth", "tx_hash": f"0xt{rng.randrange(n)}", "pool_address": rng.choice(["0xp", "0xq"]),
        "trader": rng.choice(["0xa", "0xb"]), "direction": rng.choice(["0_to_1", "1_to_0", "1_to_0", "unknown"]),
        "amount_sold": rng.choice([1e-7, 2.0, 50.0]), "amount_bought": rng.choice([1e-7, 3.0]),
        "volume_quote_stable": rng.choice([None, 0.5, 1.0, 7.0, round(rng.uniform(5, 900), 2), float("nan")]),
        "quote_is_stable": rng.choice([True, True, False]), "block_number": rng.choice([None, *range(7, 7 + n // 3)]),
        "log_index": i, "fee_recipient": rng.choice([None, "0xbuilder"])} for i in range(n)]


def trades_frame(spark, rows: list[dict]):
    return spark.createDataFrame([tuple(r[c] for c in schemas.EVAL_TRADE.fieldNames()) for r in rows],
                                 schemas.EVAL_TRADE)


def labels_by_rule(rows: list[dict]) -> list[tuple]:
    """The values of LABELS for each row."""
    by_tx, by_trader, by_block = defaultdict(list), defaultdict(list), defaultdict(list)
    for i, r in enumerate(rows):
        by_tx[(r["chain"], r["tx_hash"])].append(i)
        by_trader[(r["chain"], r["tx_hash"], r["pool_address"], r["trader"])].append(i)
        by_block[(r["chain"], r["block_number"], r["pool_address"])].append(i)
    legs = [False] * len(rows)
    for (chain, block, pool), idx in by_block.items():
        if block is None:
            continue
        idx = sorted(idx, key=lambda i: (rows[i]["log_index"] or 0, rows[i]["tx_hash"]))
        d = [rows[i]["direction"] for i in idx]
        for j in range(1, len(idx) - 1):
            if d[j - 1] in KNOWN and d[j] in KNOWN and d[j - 1] == d[j + 1] and d[j - 1] != d[j]:
                legs[idx[j - 1]] = legs[idx[j]] = legs[idx[j + 1]] = True
    out = []
    for i, r in enumerate(rows):
        group = [rows[j]["direction"] for j in by_trader[(r["chain"], r["tx_hash"], r["pool_address"], r["trader"])]]
        churn = len(group) >= 2 and "0_to_1" in group and "1_to_0" in group and r["direction"] in KNOWN
        block_rows = by_block[(r["chain"], r["block_number"], r["pool_address"])]
        n_swaps, n_tx = len(block_rows), len({rows[j]["tx_hash"] for j in block_rows})
        vol = r["volume_quote_stable"]
        dust = bool(r["quote_is_stable"] and vol is not None and vol == vol and vol < 1.0) or \
            (r["amount_sold"] < 1e-6 and r["amount_bought"] < 1e-6)
        multi = len(by_tx[(r["chain"], r["tx_hash"])])
        burst = n_swaps >= 2 and n_tx >= 2
        out.append((dust, churn, not dust and not churn, multi, multi >= 2, n_swaps, n_tx, burst, legs[i],
                    multi >= 2 or burst or legs[i] or churn))
    return out


def volume(row: dict) -> float:
    """Stable volume; missing and NaN count as 0."""
    value = row["volume_quote_stable"]
    return 0.0 if value is None or value != value else value
