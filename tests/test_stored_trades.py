"""Reports over labelled trades: the stored table's scorecard and transaction routes."""

import pytest

from swapgrid import jobs
from swapgrid.operators import marts, quality
from swapgrid.sources import stores

# Made-up trades with flags that differ from what relabelling would give.
STORED = ("chain string, tx_hash string, log_index bigint, pool_address string, trader string, direction string, "
          "amount_sold double, amount_bought double, volume_quote_stable double, block_number bigint, "
          "fee_recipient string, is_dust boolean, is_self_churn boolean, is_clean boolean, is_multi_swap_tx boolean, "
          "is_same_block_pool_burst boolean, is_potential_sandwich_leg boolean, is_orderflow_interesting boolean")


def _stored(tx, volume, dust, clean, interesting=False):
    return ("base", tx, 1, "0xp", "0xt", "0_to_1", 5.0, 5.0, volume, 7, None, dust, False, clean, False, False, False,
            interesting)


def test_scorecard_counts_stored_flags(spark):
    rows = [_stored("a", 300.0, True, False), _stored("b", 100.0, False, True, True), _stored("c", None, False, True),
            _stored("d", 100.0, False, True)]
    card = quality.qc_scorecard(spark.createDataFrame(rows, STORED), already_labelled=True).first()
    assert (card.trades, card.dust, card.clean, card.orderflow_interesting) == (4, 1, 3, 1)
    assert (card.total_volume_quote_stable, card.clean_volume_quote_stable) == (500.0, 200.0)
    assert card.noise_share_of_volume == 0.6
    assert card.caveats[0] == "noise_share_above_half"


def test_scorecard_of_no_trades(spark):
    card = quality.qc_scorecard(spark.createDataFrame([], STORED), already_labelled=True).first()
    assert card.trades == 0 and card.clean_rate == 0 and card.total_volume_quote_stable == 0


def test_scorecard_of_the_stored_table(spark, sf_small):
    card = jobs.stored_trades_scorecard(spark, sf_small).first()
    trades = jobs.canonical_trades(spark, sf_small)
    assert (card.trades, card.clean) == (trades.count(), trades.where("is_clean").count())


def test_routes(spark):
    # Made-up transactions: a round trip, a chain of two hops, two unrelated swaps, an unknown direction.
    rows = [("trip", 2, "B", "A", 20.0, 11.0, "0_to_1", "q"), ("trip", 1, "A", "B", 10.0, 20.0, "0_to_1", "p"),
            ("hops", 1, "A", "B", 1.0, 2.0, "0_to_1", "p"), ("hops", 3, "B", "C", 2.0, 3.0, "1_to_0", "q"),
            ("apart", 1, "A", "B", 1.0, 2.0, "0_to_1", "p"), ("apart", 2, "A", "B", 1.0, 2.0, None, "p"),
            ("odd", 1, "A", "B", 1.0, 2.0, "unknown", "p"), ("odd", 2, "B", "A", 0.0, 2.0, "0_to_1", None)]
    trades = spark.createDataFrame(
        [("base", *r, True) for r in rows] + [("base", "one", 1, "A", "A", 1.0, 1.0, "0_to_1", "p", False)],
        "chain string, tx_hash string, log_index bigint, token_sold string, token_bought string, amount_sold double, "
        "amount_bought double, direction string, pool_address string, is_multi_swap_tx boolean")
    found = {r.tx_hash: tuple(r)[2:] for r in marts.transaction_routes(trades).collect()}
    assert found == {
        "trip": (2, 2, True, ["A", "B", "A"], True, 1.1), "hops": (2, 2, True, ["A", "B", "C"], False, None),
        "apart": (2, 1, False, None, False, None), "odd": (2, 1, False, None, False, None)}


def test_routes_hold_every_multi_swap_trade(spark, sf_small):
    total = jobs.transaction_routes(spark, sf_small).selectExpr("sum(swaps)").first()[0]
    assert total == jobs.canonical_trades(spark, sf_small).where("is_multi_swap_tx").count()


def test_damaged_block_store_fails(spark, tmp_path):
    assert stores.read_raw_blocks(spark, str(tmp_path / "none")).count() == 0
    (tmp_path / "blocks").mkdir()
    (tmp_path / "blocks" / "part-0.parquet").write_text("this is not a Parquet file")
    with pytest.raises(Exception):
        stores.read_raw_blocks(spark, str(tmp_path / "blocks")).count()
