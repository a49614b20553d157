"""The swap, block and checkpoint stores.

- Swap store: Parquet partitioned by ``chain``, ``pool``, ``ingested_date``;
  runs only append, so earlier files are never rewritten.
- Block store: Parquet partitioned by ``chain``; a run replaces exactly the
  chains it writes (dynamic partition overwrite).
- Checkpoint store: one complete snapshot per run under ``version=<n>``; a
  snapshot counts once its ``_SUCCESS`` marker exists, so a run stopped while
  writing leaves the previous checkpoints in force.

A store that was rewritten as a whole keeps its data in a folder of its own, and a
pointer under ``_current`` names that folder.  Readers and writers follow the pointer,
so they meet the old data or all of the new.
"""

from __future__ import annotations

import time
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from swapgrid import schemas
from swapgrid.functions.frames import conform


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, hpath = _fs(spark, path)
    return bool(fs.exists(hpath))


def switch_readers(spark: SparkSession, root: str, folder: str) -> None:
    """Make ``folder`` the current content of ``root``, all at once."""
    version = f"{root}/_current/version={time.time_ns():020d}"
    spark.createDataFrame([(folder,)], "folder string").coalesce(1).write.mode("error").parquet(version)


def current_folder(spark: SparkSession, root: str) -> str | None:
    """The folder that readers of ``root`` were last switched to, or None."""
    fs, hpath = _fs(spark, root)
    if not fs.exists(hpath) or not fs.getFileStatus(hpath).isDirectory():
        return None
    version = latest_complete_version(spark, f"{root}/_current")
    return version and spark.read.parquet(version).first()["folder"]


@contextmanager
def _listing_in_bulk(spark: SparkSession) -> Iterator[None]:
    """While this is open, every core lists many folders in one task.

    Spark starts a task for each folder otherwise.  A store has one for each pool and
    day, so after some years those tasks take far longer than reading the rows.
    """
    name = "spark.sql.sources.parallelPartitionDiscovery.parallelism"
    before = spark.conf.get(name)
    spark.conf.set(name, str(min(int(before), spark.sparkContext.defaultParallelism)))
    try:
        yield
    finally:
        spark.conf.set(name, before)


def read_raw_swaps(spark: SparkSession, store: str) -> DataFrame:
    """Every stored swap row (repeats and replays kept) under the declared schema.

    Columns missing from older files read as NULL; partition columns come from
    the folder names.
    """
    folder = current_folder(spark, store) or store
    with _listing_in_bulk(spark):
        df = spark.read.schema(schemas.RAW_SWAP_STORED).parquet(folder)
    return df.select(*schemas.RAW_SWAP_STORED.fieldNames())


def write_swaps(swaps: DataFrame, store: str, ingested_date: date) -> None:
    """Append decoded swaps under chain / pool / ingested_date partitions."""
    rows = conform(swaps, schemas.RAW_SWAP).withColumns({
        "pool": F.lower(F.col("pool_address")),
        "ingested_date": F.lit(ingested_date).cast("date"),
    })
    append_stored_swaps(rows, current_folder(swaps.sparkSession, store) or store)


def append_stored_swaps(rows: DataFrame, folder: str) -> None:
    """Append rows that carry their partition columns.

    Adaptive execution sizes the writer tasks: a pool with much data is written by
    several, pools with little share one.
    """
    (rows.hint("rebalance", *schemas.SWAP_STORE_PARTITIONS)
     .write.mode("append").partitionBy(*schemas.SWAP_STORE_PARTITIONS).parquet(folder))


def _content(spark: SparkSession, store: str) -> tuple[str, dict[str, tuple[int, int]]]:
    """The current folder of a swap store, and number and bytes of the files of each chain.

    Files are only ever added to a folder, so any change shows, and no file has to be named.
    """
    folder = current_folder(spark, store) or store
    found = {}
    for name in folder_names(spark, folder):
        if not name.startswith(("_", ".")):
            fs, hpath = _fs(spark, f"{folder}/{name}")
            summary = fs.getContentSummary(hpath)
            found[name] = (summary.getFileCount(), summary.getLength())
    return folder, found


def replace_swap_store(rows: DataFrame, store: str) -> None:
    """Replace everything in the store by ``rows``, which may have been read from it.

    Fails, and leaves the store as it is, if somebody appended to it in the meantime.
    """
    spark = rows.sparkSession
    before = _content(spark, store)
    folder = f"{store}/_versions/{uuid.uuid4().hex}"
    append_stored_swaps(conform(rows, schemas.RAW_SWAP_STORED), folder)
    if _content(spark, store) != before:
        raise RuntimeError(f"{store} changed while it was rewritten; it was left as it is")
    switch_readers(spark, store, folder)


def read_raw_blocks(spark: SparkSession, store: str) -> DataFrame:
    """The block store under its declared schema, or an empty typed table when there is none."""
    if not path_exists(spark, store):
        return spark.createDataFrame([], schemas.BLOCK)
    return spark.read.schema(schemas.BLOCK).parquet(store).select(*schemas.BLOCK.fieldNames())


def write_blocks(blocks: DataFrame, store: str) -> None:
    """Replace the written chains' block rows; other chains' partitions stay as they are."""
    (conform(blocks, schemas.BLOCK).hint("rebalance", "chain").write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic")
     .partitionBy("chain").parquet(store))


def write_checkpoints(checkpoints: DataFrame, store: str) -> str:
    """Write a complete checkpoint snapshot as a new version; returns its folder."""
    folder = f"{store}/version={int(time.time() * 1000):015d}"
    conform(checkpoints, schemas.CHECKPOINT).coalesce(1).write.mode("error").parquet(folder)
    return folder


def folder_names(spark: SparkSession, root: str) -> list[str]:
    """Names of the subfolders of ``root``; none when it doesn't exist."""
    if not path_exists(spark, root):
        return []
    fs, hpath = _fs(spark, root)
    return [status.getPath().getName() for status in fs.listStatus(hpath) if status.isDirectory()]


def latest_complete_version(spark: SparkSession, store: str) -> str | None:
    """The newest `version=<n>` subfolder of `store` that holds a `_SUCCESS` marker."""
    for name in sorted((n for n in folder_names(spark, store) if n.startswith("version=")), reverse=True):
        folder = f"{store}/{name}"
        if path_exists(spark, f"{folder}/_SUCCESS"):
            return folder
    return None


def read_checkpoints(spark: SparkSession, store: str) -> DataFrame:
    """The newest complete checkpoint snapshot, or an empty table (first run)."""
    folder = latest_complete_version(spark, store)
    if folder is None:
        return spark.createDataFrame([], schemas.CHECKPOINT)
    return spark.read.schema(schemas.CHECKPOINT).parquet(folder)


def append_quarantine(rows: DataFrame, store: str) -> None:
    """Append malformed logs (as landed, with their reason) to the quarantine table."""
    rows.write.mode("append").parquet(store)
