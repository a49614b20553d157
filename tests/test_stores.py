"""Stores: block partition replacement, typed empty reads, checkpoint versions, snapshots, streaming."""

import os
from datetime import date, datetime

from pyspark.sql import functions as F

from builders import POOL_A, catalogue, logs, swap_log
from made_trades import made_trades, trades_frame
from swapgrid import schemas
from swapgrid.operators import decode, labels
from swapgrid.plans import publish
from swapgrid.session import new_run_dir
from swapgrid.sources import stores


def _blocks(spark, rows):
    return spark.createDataFrame(rows, schemas.BLOCK)


def test_write_blocks_replaces_one_chain(spark):
    store = new_run_dir(spark, "blocks")
    stores.write_blocks(_blocks(spark, [("eth", 1, 10, "0xa", "0xh1", 5), ("base", 8453, 20, "0xb", "0xh2", 6)]), store)
    stores.write_blocks(_blocks(spark, [("eth", 1, 11, "0xc", "0xh3", 7)]), store)
    stores.write_blocks(_blocks(spark, [("eth", 1, 11, "0xc", "0xh3", 7)]), store)
    got = sorted(tuple(r) for r in stores.read_raw_blocks(spark, store).collect())
    assert got == [("base", 8453, 20, "0xb", "0xh2", 6), ("eth", 1, 11, "0xc", "0xh3", 7)]


def test_missing_block_store_reads_empty_typed(spark):
    empty = stores.read_raw_blocks(spark, new_run_dir(spark, "nothing-here"))
    assert empty.count() == 0 and empty.schema == schemas.BLOCK


def test_swap_store_reads_old_files_with_nulls(spark):
    store = new_run_dir(spark, "swaps")
    pools, chains = catalogue(spark)
    decoded = decode.decode_swaps(logs(spark, [10, 11]), pools, chains)
    stores.write_swaps(decoded, store, date(2026, 3, 4))
    old = decoded.drop("quote_token", "fee_tier").withColumn("log_index", F.col("log_index") + 100)
    old.write.parquet(f"{store}/chain=ethereum/pool={POOL_A}/ingested_date=2026-03-01")
    rows = stores.read_raw_swaps(spark, store).collect()
    assert len(rows) == 4
    older = [r for r in rows if r.ingested_date == date(2026, 3, 1)]
    assert len(older) == 2 and all(r.quote_token is None and r.fee_tier is None for r in older)


def test_checkpoint_versions(spark):
    store = new_run_dir(spark, "cp")
    assert stores.read_checkpoints(spark, store).count() == 0
    stores.write_checkpoints(spark.createDataFrame([("eth", "0xp", 5)], schemas.CHECKPOINT), store)
    stores.write_checkpoints(spark.createDataFrame([("eth", "0xp", 9)], schemas.CHECKPOINT), store)
    # A later version that never completed (no success marker) is ignored.
    os.makedirs(store.replace("file:", "") + "/version=999999999999999")
    assert [r.last_block for r in stores.read_checkpoints(spark, store).collect()] == [9]


def test_publish_snapshot_switches_whole(spark):
    root = new_run_dir(spark, "snap")
    rows = made_trades(5)
    eval_rows = labels.annotate_trades(trades_frame(spark, rows))
    trades = eval_rows.withColumns({"protocol": F.lit("uniswap_v3"), "log_index": F.col("log_index")})
    counts = {r.table_name: r.row_count for r in publish.publish_snapshot(
        spark, trades, root, clock=datetime(2026, 3, 5, 12)).collect()}
    assert counts == {"trades": len(rows), "volume_by_protocol": 1, "orderflow_signals": 1, "qc_kpis": 12,
                      "dust_threshold_sweep": 5, "stat_tests": 6, "run_meta": 1}
    meta = publish.read_snapshot_table(spark, root, "run_meta").first()
    assert (meta.generated_at, meta.source_kind, meta.trade_count) == ("2026-03-05T12:00:00Z", "warehouse", len(rows))


def test_a_store_of_many_days_is_listed_in_few_tasks(spark):
    store = new_run_dir(spark, "swaps")
    pools, chains = catalogue(spark)
    at = datetime(2026, 3, 5)
    swap = decode.decode_swaps(spark.createDataFrame([swap_log(POOL_A, 20, 1, "0xt", at)], schemas.SWAP_LOG), pools, chains)
    days = spark.range(60).select(F.date_add(F.lit(at.date()), F.col("id").cast("int")).alias("ingested_date"))
    stores.append_stored_swaps(swap.withColumn("pool", F.col("pool_address")).crossJoin(days), store)
    context = spark.sparkContext
    context.setJobGroup("listing", "listing")
    stored = stores.read_raw_swaps(spark, store)
    context.setLocalProperty("spark.jobGroup.id", None)
    tracker = context.statusTracker()
    stages = [s for job in tracker.getJobIdsForGroup("listing") for s in tracker.getJobInfo(job).stageIds]
    assert stages and max(tracker.getStageInfo(s).numTasks for s in stages) <= context.defaultParallelism
    assert stored.select("ingested_date").distinct().count() == 60
