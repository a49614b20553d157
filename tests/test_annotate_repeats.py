"""annotate_trades against a row-by-row reading of the rules, on made-up trades with heavy repeats."""

import random
from collections import Counter

from made_trades import labels_by_rule
from swapgrid import schemas
from swapgrid.operators import labels


def _made_up_rows(seed):
    # Made-up exported trades: a few pools and blocks, many repeats, some pending rows.
    rng = random.Random(seed)
    distinct = []
    for i in range(160):
        block = rng.choice([None, 7, 7, 7, 8, 8, 9])
        distinct.append({
            "chain": "eth", "tx_hash": f"0xt{rng.randrange(40)}", "pool_address": rng.choice(["0xp", "0xq"]),
            "trader": rng.choice(["0xa", "0xb"]), "direction": rng.choice(["0_to_1", "1_to_0", "1_to_0", "unknown"]),
            "amount_sold": rng.choice([1e-7, 2.0, 50.0]), "amount_bought": rng.choice([1e-7, 3.0]),
            "volume_quote_stable": rng.choice([None, 0.5, 10.0, float("nan")]),
            "quote_is_stable": rng.choice([True, False]), "block_number": block, "log_index": i,
            "fee_recipient": None})
    rows = []
    for r in distinct:
        rows += [r] * rng.choice([1, 1, 1, 2, 3, 5])
    rows += [distinct[0]] * 10_000
    return rows


def test_annotate_matches_row_by_row_rules(spark):
    rows = _made_up_rows(4)
    df = spark.createDataFrame([tuple(r[c] for c in schemas.EVAL_TRADE.fieldNames()) for r in rows],
                               schemas.EVAL_TRADE)
    got = labels.annotate_trades(df).select(*schemas.EVAL_TRADE.fieldNames(), *schemas.LABEL_COLUMNS).collect()
    assert len(got) == len(rows)

    def key(values):
        return tuple("nan" if isinstance(v, float) and v != v else v for v in values)

    expected = Counter(key(tuple(r[c] for c in schemas.EVAL_TRADE.fieldNames()) + flags)
                       for r, flags in zip(rows, labels_by_rule(rows)))
    actual = Counter(key(tuple(r)) for r in got)
    assert actual == expected
