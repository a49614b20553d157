"""Feature frame, stratified split and classifier acceptance on the evaluation trades."""

import math
import os

import pytest
from pyspark.sql import functions as F

from made_trades import LABELS, labels_by_rule, made_trades, trades_frame, volume
from swapgrid import jobs
from swapgrid.operators import ml


def test_features_of_made_up_trades(spark):
    rows = made_trades(4)
    found = [dict(zip(LABELS, r)) for r in labels_by_rule(rows)]
    frame = {r.log_index: r for r in ml.feature_frame(trades_frame(spark, rows)).collect()}
    assert len(frame) == len(rows)
    for row, label in zip(rows, found):
        got = frame[row["log_index"]]
        peers = [r["direction"] for r in rows if all(r[c] == row[c] for c in ("tx_hash", "pool_address", "trader"))]
        assert (got.peer_count, got.has_reverse_peer) == (len(peers), int({"0_to_1", "1_to_0"} <= set(peers)))
        assert got.log1p_volume == pytest.approx(math.log1p(volume(row)))
        assert got.min_amount == min(row["amount_sold"], row["amount_bought"])
        assert (got.dir_0_to_1, got.dir_1_to_0) == (row["direction"] == "0_to_1", row["direction"] == "1_to_0")
        assert (got.is_noisy, got.is_dust, got.is_self_churn) == (not label["clean"], label["dust"], label["churn"])
        assert (got.same_tx_swap_count, got.same_block_pool_tx_count) == (label["tx_swaps"], label["pool_txs"])


def test_split_counts_law(spark, data_root):
    frame = jobs.feature_frame(spark, os.path.join(data_root, "sf0.01"))
    split = ml.stratified_split(frame, "is_noisy", 42)
    counts = {(r.is_noisy, r.split): r.rows for r in ml.split_counts(split, "is_noisy").collect()}
    n = sum(counts.values())
    assert n == frame.count()
    assert counts[(0, "test")] + counts[(1, "test")] == math.ceil(0.25 * n)
    for cls in (0, 1):
        size = counts[(cls, "test")] + counts[(cls, "train")]
        assert abs(counts[(cls, "test")] - 0.25 * size) <= 1
    again = ml.stratified_split(frame, "is_noisy", 42).where(F.col("split") == "test")
    assert sorted(map(tuple, again.collect())) == sorted(map(tuple, split.where(F.col("split") == "test").collect()))


def test_single_class_is_an_error(spark):
    frame = ml.feature_frame(trades_frame(spark, made_trades(6))).withColumn("is_noisy", F.lit(1))
    with pytest.raises(ValueError):
        ml.stratified_split(frame, "is_noisy", 42)


@pytest.mark.parametrize("label,seed,f1,accuracy", [("is_noisy", 42, 0.75, 0.75),
                                                    ("is_orderflow_interesting", 7, 0.70, 0.0)])
def test_classifier_floors(spark, data_root, label, seed, f1, accuracy):
    frame = jobs.feature_frame(spark, os.path.join(data_root, "sf0.01"))
    _, predictions, agreement = ml.train_label_classifier(frame, label, seed)
    row = agreement.collect()[0]
    n = frame.count()
    assert row.f1 >= f1 and row.accuracy >= accuracy
    assert row.n_test == math.ceil(0.25 * n) and row.n_train + row.n_test == n
    assert row.tn + row.fp + row.fn + row.tp == row.n_test
    assert row.disagreements == row.fp + row.fn
    tp, fp, fn = row.tp, row.fp, row.fn
    assert row.f1 == round(2 * tp / (2 * tp + fp + fn), 4)


def test_metrics_zero_denominators(spark):
    df = spark.createDataFrame([(0, 0), (0, 0)], "label int, prediction int")
    row = ml.classification_metrics(df).collect()[0]
    assert (row.accuracy, row.precision, row.recall, row.f1) == (1.0, 0.0, 0.0, 0.0)
    agreement = ml.rubric_agreement(df, "is_noisy", n_train=6).collect()[0]
    assert (agreement.caveat, agreement.disagreement_rate, agreement.n_test) == ("f1_below_0.7", 0.0, 2)


def test_split_law_with_a_heavily_repeated_row(spark):
    # Made-up feature rows: one row repeated 10,000 times among 200 distinct ones.
    rows = [(i % 7, float(i), i % 2) for i in range(200)] + [(3, 3.0, 1)] * 10_000
    frame = spark.createDataFrame(rows, "a int, b double, is_noisy int")
    split = ml.stratified_split(frame, "is_noisy", 42)
    counts = {(r.is_noisy, r.split): r.rows for r in ml.split_counts(split, "is_noisy").collect()}
    n = len(rows)
    assert sum(counts.values()) == n
    assert counts[(0, "test")] + counts[(1, "test")] == math.ceil(0.25 * n)
    for cls in (0, 1):
        size = counts[(cls, "test")] + counts.get((cls, "train"), 0)
        assert abs(counts[(cls, "test")] - 0.25 * size) <= 1
