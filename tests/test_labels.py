"""Label rules on made-up trades: reports, edge cases and laws."""

import pytest
from pyspark.sql import functions as F

from made_trades import LABELS, labels_by_rule, made_trades, trades_frame, volume
from swapgrid.operators import labels, quality


def _flags(df, key="tx_hash"):
    return {(r[key], r["log_index"]): r for r in df.collect()}


@pytest.mark.parametrize("seed", [1, 2])
def test_reports_add_up_the_rules(spark, seed):
    """Scorecard, sweep and summary of made-up trades against sums over their labels by rule."""
    rows = made_trades(seed)
    found = [dict(zip(LABELS, r)) for r in labels_by_rule(rows)]
    df, n = trades_frame(spark, rows), len(rows)
    count = lambda flag: sum(f[flag] for f in found)
    worth = lambda flag: sum(volume(r) for r, f in zip(rows, found) if f[flag])
    total = sum(map(volume, rows))
    assert 0 < count("clean") < n and 0 < count("leg") < n and 0 < count("churn") < n

    card = quality.qc_scorecard(df).collect()[0]
    assert (card.trades, card.dust, card.self_churn, card.potential_sandwich_leg) == \
        (n, count("dust"), count("churn"), count("leg"))
    assert card.total_volume_quote_stable == pytest.approx(total)
    assert card.clean_volume_quote_stable == pytest.approx(worth("clean"))
    assert card.noise_share_of_volume == pytest.approx(1 - worth("clean") / total, abs=1e-4)

    summary = quality.orderflow_summary(df).collect()[0]
    for column, flag in (("dust_rate", "dust"), ("self_churn_rate", "churn"), ("multi_swap_rate", "multi"),
                         ("burst_rate", "burst"), ("sandwich_rate", "leg"), ("clean_rate", "clean"),
                         ("interesting_rate", "interesting")):
        assert summary[column] == pytest.approx(count(flag) / n, abs=1e-4), column
    assert summary.interesting_volume == pytest.approx(worth("interesting"), abs=1e-3)
    assert summary.sandwich_volume == pytest.approx(worth("leg"), abs=1e-3)

    for row in quality.dust_threshold_sweep(df).collect():
        limit = row.dust_usdc_threshold
        dust = [bool(r["quote_is_stable"] and r["volume_quote_stable"] is not None and r["volume_quote_stable"] < limit)
                or max(r["amount_sold"], r["amount_bought"]) < 1e-6 for r in rows]
        clean = [not d and not f["churn"] for d, f in zip(dust, found)]
        assert row.dust_rate == pytest.approx(sum(dust) / n, abs=1e-4)
        assert row.clean_rate == pytest.approx(sum(clean) / n, abs=1e-4)
        assert row.clean_volume_quote_stable == pytest.approx(sum(volume(r) for r, c in zip(rows, clean) if c))


def _staged(spark, rows):
    """Minimal staged-swap-shaped rows: (chain, tx, pool, trader, direction, block, log), made up for the tests."""
    df = spark.createDataFrame(rows, "chain string, tx_hash string, pool_address string, trader string, "
                                     "direction string, block_number bigint, log_index bigint")
    return df


def test_churn_strict_and_loose(spark):
    rows = [("eth", "0xt", "0xp", "0xa", "0_to_1", 1, 1), ("eth", "0xt", "0xp", "0xa", "unknown", 1, 2)]
    loose = _flags(labels.with_self_churn(_staged(spark, rows), strict=False))
    strict = _flags(labels.with_self_churn(_staged(spark, rows), strict=True))
    assert loose[("0xt", 1)].is_self_churn and not loose[("0xt", 2)].is_self_churn
    assert not strict[("0xt", 1)].is_self_churn and not strict[("0xt", 2)].is_self_churn


def _legs(spark, directions, tx_per_row=True):
    rows = [("eth", f"0xt{i if tx_per_row else 0}", "0xp", f"0xa{i}", d, 7, i) for i, d in enumerate(directions)]
    out = labels.with_block_pool_flags(_staged(spark, rows))
    return [r.is_potential_sandwich_leg for r in out.orderBy("log_index").collect()]


def test_sandwich_runs(spark):
    A, B, U = "0_to_1", "1_to_0", "unknown"
    assert _legs(spark, [A, B, A, B]) == [True] * 4
    assert _legs(spark, [A, B, B, A]) == [False] * 4
    assert _legs(spark, [A, U, A]) == [False] * 3
    assert _legs(spark, [B, A, B, B]) == [True, True, True, False]
    same_tx = labels.with_multi_swap(labels.with_block_pool_flags(_staged(spark, [
        ("eth", "0xs", "0xp", "0xa", d, 7, i) for i, d in enumerate([A, B, A])])))
    got = same_tx.collect()
    assert all(r.is_potential_sandwich_leg and r.is_multi_swap_tx and not r.is_same_block_pool_burst for r in got)


def test_multi_swap_is_per_chain(spark):
    rows = [("eth", "0xt", "0xp", "0xa", "0_to_1", 1, 1), ("base", "0xt", "0xp", "0xa", "0_to_1", 1, 1)]
    assert not any(r.is_multi_swap_tx for r in labels.with_multi_swap(_staged(spark, rows)).collect())


def test_dust_edges(spark):
    df = spark.createDataFrame(
        [(1.0, True, 5.0, 5.0), (0.999, True, 5.0, 5.0), (None, True, 5.0, 5.0), (float("nan"), True, 5.0, 5.0),
         (0.5, False, 5.0, 5.0), (None, False, 1e-7, 1e-7), (None, False, 1e-6, 1e-7)],
        "volume_quote_stable double, quote_is_stable boolean, amount_sold double, amount_bought double")
    got = [r.d for r in df.select(labels.dust_flag().alias("d")).collect()]
    assert got == [False, True, False, False, False, True, False]


def test_null_blocks_group_for_burst_but_not_sandwich(spark):
    # Made-up pending swaps of different transactions in one pool.
    rows = [dict(r, tx_hash=f"0x{i}", pool_address="0xp", block_number=None, direction=("0_to_1", "1_to_0")[i % 2])
            for i, r in enumerate(made_trades(3, 3))]
    df = trades_frame(spark, rows)
    out = labels.annotate_trades(df).collect()
    assert all(r.same_block_pool_swap_count == 3 and r.same_block_pool_tx_count == 3 for r in out)
    assert all(r.is_same_block_pool_burst and not r.is_potential_sandwich_leg for r in out)


def test_invariants_on_tables(spark, sf_small):
    from swapgrid import jobs
    trades = jobs.canonical_trades(spark, sf_small)
    staged = jobs.stage_swaps(spark, sf_small)
    assert trades.count() == staged.count()
    bad = trades.where(F.col("is_orderflow_interesting")
                       != (F.col("is_multi_swap_tx") | F.col("is_same_block_pool_burst"))).count()
    assert bad == 0
    assert trades.where(F.col("is_self_churn") & ~F.col("is_multi_swap_tx")).count() == 0
    for flag in ("is_dust", "is_clean", "is_self_churn", "is_potential_sandwich_leg", "is_orderflow_interesting"):
        assert trades.where(F.col(flag).isNull()).count() == 0


def test_dust_rate_never_falls_as_threshold_rises(spark, data_root):
    import os
    from swapgrid import jobs
    sweep = jobs.dust_threshold_sweep(spark, os.path.join(data_root, "sf0.01")).orderBy("dust_usdc_threshold")
    rows = sweep.collect()
    assert [r.dust_usdc_threshold for r in rows] == [0.1, 0.5, 1.0, 5.0, 10.0]
    for low, high in zip(rows, rows[1:]):
        assert high.dust_rate >= low.dust_rate and high.clean_rate <= low.clean_rate
