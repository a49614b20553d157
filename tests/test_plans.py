"""Plan shape: no Python in the hot path, bounded exchanges, partition-independent results."""

from swapgrid import jobs


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_canonical_plan_has_no_python_and_few_exchanges(spark, sf_small):
    plan = _plan(jobs.canonical_trades(spark, sf_small))
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    # Swaps: a partial aggregate collapsing exact copies, one exchange on
    # (chain, tx_hash) shared by three windows, one on (chain, block_number)
    # shared by two windows and the block join; blocks: one exchange.
    import re
    shuffles = re.findall(r"Exchange hashpartitioning\(([^)]*)\)", plan)
    keys = [",".join(part.split("#")[0].strip() for part in s.split(",")[:-1]) for s in shuffles]
    assert len(shuffles) == 4, shuffles
    assert keys.count("chain,tx_hash") == 1
    assert keys.count("chain,block_number") == 2


def test_decode_plan_is_map_only(spark, sf_small):
    plan = _plan(jobs.decode_swaps(spark, sf_small))
    assert "Exchange hashpartitioning" not in plan
    assert "BroadcastHashJoin" in plan
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_results_do_not_depend_on_partitioning(spark, sf_small):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "1")
        one = sorted(map(tuple, jobs.canonical_trades(spark, sf_small).collect()), key=repr)
        spark.conf.set("spark.sql.shuffle.partitions", "13")
        many = sorted(map(tuple, jobs.canonical_trades(spark, sf_small).collect()), key=repr)
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert one == many
