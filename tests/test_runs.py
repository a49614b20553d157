"""Runs that correct what is stored: trades kept current, store repair, reconciliation, kept models."""

import os
import random
from collections import defaultdict
from datetime import date, datetime

import pytest

from builders import POOL_A, POOL_B, swap_log
from swapgrid import jobs
from swapgrid.functions.frames import mark_matches
from swapgrid.operators import decode, ml, staging, trades
from swapgrid.plans import repair
from swapgrid.session import new_run_dir
from swapgrid.sources import models, stores
from swapgrid.sources.tables import read_table


def _sorted(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def _made_up_logs(rng, n):
    """Logs of few blocks and transactions, with copies, replays at other blocks and pending ones."""
    rows = []
    for _ in range(n):
        block = rng.choice([None, *range(20, 26)])
        rows.append(swap_log(rng.choice([POOL_A, POOL_B]), block, rng.randint(0, 5), f"0xt{rng.randint(0, 12)}",
                             datetime(2026, 3, 5), short=rng.random() < 0.05))
    return rows


def test_marks_cover_every_key_and_little_else(spark):
    rows = spark.range(100_000).selectExpr("id", "cast(id % 7 as string) as name")
    marked = mark_matches(rows, rows.where("id % 100 = 0"), ["id", "name"], "hit").where("hit")
    assert marked.where("id % 100 = 0").count() == 1000 and marked.count() < 1020


def _seeded_store(spark, folder):
    store = new_run_dir(spark, "store")
    stores.append_stored_swaps(read_table(spark, folder, "raw_swaps"), store)
    return store


@pytest.mark.parametrize("data", ["sf0.001", "odd"])
def test_repair_keeps_swaps_and_fills_quotes(spark, data_root, data):
    folder = os.path.join(data_root, data)
    pools = read_table(spark, folder, "pools")
    store = _seeded_store(spark, folder)
    old = stores.read_raw_swaps(spark, store)
    before = {(r.chain, r.tx_hash, r.log_index): r for r in staging.dedupe_swaps(old).collect()}
    known = defaultdict(set)
    for p in pools.collect():
        known[p.chain, p.address.lower(), "quote_token"].add(p.quote_token)
        known[p.chain, p.address.lower(), "fee_tier"].add(None if p.fee_tier is None else str(p.fee_tier))
    once = repair.repair_swap_store(spark, store, pools)
    rows = once.collect()
    assert len(rows) == len(before)
    filled = 0
    for r in rows:
        want = before[r.chain, r.tx_hash, r.log_index].asDict()
        for name in ("quote_token", "fee_tier"):
            offers = known[r.chain, r.pool_address.lower(), name] - {None}
            if want[name] is None and len(offers) == 1:
                want[name] = offers.pop()
                filled += 1
        assert r.asDict() == want
    assert filled > 0
    assert old.count() >= len(rows)                                  # the old files are still readable
    assert _sorted(repair.repair_swap_store(spark, store, pools)) == sorted(map(tuple, rows), key=repr)


def test_a_store_that_grows_during_its_rewrite_stays(spark, sf_small, monkeypatch):
    store = _seeded_store(spark, sf_small)
    rows = stores.read_raw_swaps(spark, store)
    n, append = rows.count(), stores.append_stored_swaps

    def append_twice(df, folder):
        append(df, folder)
        append(df.limit(1), store)
    monkeypatch.setattr(stores, "append_stored_swaps", append_twice)
    with pytest.raises(RuntimeError):
        stores.replace_swap_store(staging.dedupe_swaps(rows), store)
    assert stores.read_raw_swaps(spark, store).count() == n + 1


def test_a_rewrite_lists_no_file_names(spark, sf_small, monkeypatch):
    store = _seeded_store(spark, sf_small)
    rows = stores.read_raw_swaps(spark, store)
    read = []
    monkeypatch.setattr(stores, "read_raw_swaps", lambda *at: read.append(at))
    stores.replace_swap_store(rows, store)
    monkeypatch.undo()
    assert not read and stores.read_raw_swaps(spark, store).count() == rows.count()


def test_kept_model_scores_without_fitting(spark, data_root, monkeypatch):
    folder = os.path.join(data_root, "sf0.01")
    root = new_run_dir(spark, "model")
    with pytest.raises(models.ModelNotFoundError):
        jobs.score_trades(spark, folder, root)
    model, _, _ = ml.train_label_classifier(jobs.feature_frame(spark, folder), "is_noisy", 42)
    models.keep_model(spark, model, root)
    monkeypatch.setattr("pyspark.ml.Pipeline.fit", None)
    scored = jobs.score_trades(spark, folder, root)
    rows = scored.collect()
    direct = ml.score_trades(trades.label_staged_swaps(jobs.staged_swaps(spark, folder)), model)
    assert _sorted(scored) == _sorted(direct)
    clean = {(r.chain, r.tx_hash, r.log_index): r.is_clean for r in jobs.canonical_trades(spark, folder).collect()}
    assert len(rows) == len(clean)
    for r in rows:
        assert r.label == (not clean[r.chain, r.tx_hash, r.log_index]) and r.prediction == (r.probability > 0.5)
        assert r.disagrees == (r.label != r.prediction)
    hits = sum(r.label and r.prediction for r in rows)
    assert 1 - sum(r.disagrees for r in rows) / len(rows) >= 0.85
    assert 2 * hits / sum(r.label + r.prediction for r in rows) >= 0.65
