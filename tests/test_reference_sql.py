"""Every query that has reference SQL returns the same rows as DuckDB running it."""

import os

import pytest

from compare import assert_same_rows, duck_frame
from swapgrid import jobs
from swapgrid.reference_sql import available, reads_trades, reference_sql

HELPERS = {"staged_swaps", "block_rows", "staged_blocks", "annotated_eval", "swap_logs_ranged"}
ORDERED = {"trade_listing", "orderflow_trades", "flagged_trades", "protocol_volume_ranking",
           "protocol_signal_ranking"}
NAMES = [n for n in available() if n not in HELPERS]


@pytest.fixture(scope="module")
def trades(spark, data_root, tmp_path_factory):
    """Folders of the labelled trades, which have a test of their own, by data set."""
    folders = {}
    for name in ("sf0.001", "odd"):
        folders[name] = str(tmp_path_factory.mktemp("trades") / name)
        jobs.canonical_trades(spark, os.path.join(data_root, name)).write.parquet(folders[name])
    return folders


# One pending range of the odd tables spans about 1.3 billion blocks, so the
# fetch-chunk table is compared at the regular scale only.
@pytest.mark.parametrize("data,name", [(d, n) for d in ("sf0.001", "odd") for n in NAMES
                                       if (d, n) != ("odd", "chunk_counts")])
def test_matches_reference_sql(spark, data_root, trades, data, name):
    folder = os.path.join(data_root, data)
    expected = duck_frame(folder, reference_sql(name), trades[data] if reads_trades(name) else None)
    assert_same_rows(getattr(jobs, name)(spark, folder), expected, ordered=name in ORDERED)
