"""Publishing the dashboard snapshot: seven tables that readers see all or none of.

Tables are written under ``<root>/snapshots/<id>/<table>``.  Only when all
seven are written does a new pointer version ``<root>/current/version=<n>``
(a one-row table naming the snapshot) get its ``_SUCCESS`` marker; readers
resolve the newest complete pointer, so they see the previous snapshot or the
whole new one.
"""

from __future__ import annotations

import time
import uuid
from datetime import datetime

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from swapgrid.operators import inference, marts, quality
from swapgrid.sources import stores

SNAPSHOT_TABLES = ["trades", "volume_by_protocol", "orderflow_signals", "qc_kpis",
                   "dust_threshold_sweep", "stat_tests", "run_meta"]


def _write_counted(df: DataFrame, path: str) -> int:
    seen = Observation()
    df.observe(seen, F.count(F.lit(1)).alias("rows")).write.mode("error").parquet(path)
    return int(seen.get["rows"])


def publish_snapshot(spark: SparkSession, trades: DataFrame, root: str, source: str = "trades",
                     source_kind: str = "warehouse", clock: datetime | None = None) -> DataFrame:
    """Write the seven snapshot tables, then switch readers to them; returns row counts."""
    snapshot = f"{root}/snapshots/{int(time.time() * 1000):015d}-{uuid.uuid4().hex[:8]}"
    counts = {"trades": _write_counted(trades, f"{snapshot}/trades")}
    table = spark.read.parquet(f"{snapshot}/trades")
    derived = {
        "volume_by_protocol": marts.volume_by_protocol(table),
        "orderflow_signals": marts.orderflow_signals(table),
        "qc_kpis": quality.qc_kpis(table),
        "dust_threshold_sweep": quality.dust_threshold_sweep(table.select(
            "chain", "tx_hash", "pool_address", "trader", "direction", "amount_sold", "amount_bought",
            "volume_quote_stable", F.col("volume_quote_stable").isNotNull().alias("quote_is_stable"),
            "block_number", "log_index", "fee_recipient")),
        "stat_tests": inference.stat_tests(table),
        "run_meta": quality.run_meta(table, source, source_kind, clock),
    }
    for name, df in derived.items():
        counts[name] = _write_counted(df, f"{snapshot}/{name}")
    pointer = spark.createDataFrame([(snapshot,)], "snapshot string")
    pointer.coalesce(1).write.mode("error").parquet(f"{root}/current/version={int(time.time() * 1000):015d}")
    return spark.createDataFrame([(name, counts[name]) for name in SNAPSHOT_TABLES],
                                 "table_name string, row_count bigint")


def current_snapshot(spark: SparkSession, root: str) -> str | None:
    """Folder of the newest completely published snapshot, or None."""
    folder = stores.latest_complete_version(spark, f"{root}/current")
    if folder is None:
        return None
    return spark.read.parquet(folder).first()["snapshot"]


def read_snapshot_table(spark: SparkSession, root: str, table: str) -> DataFrame:
    snapshot = current_snapshot(spark, root)
    if snapshot is None:
        raise FileNotFoundError(f"no published snapshot under {root}")
    return spark.read.parquet(f"{snapshot}/{table}")
