"""One function per named query: ``fn(spark, data_dir) -> DataFrame``.

``data_dir`` is a folder holding the input tables as ``<name>.parquet``
(swap_logs, raw_swaps, block_headers, pools, chains, checkpoints, eval_trades).
Each function wires the library's operators to those tables; nothing here
collects data to the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from swapgrid import params, schemas
from swapgrid.functions.hexint import hex_to_long
from swapgrid.operators import (checks, coverage, decode, history, inference, ingest, labels, latency, listings, loops,
                                manipulation, marts, ml, quality, regimes, staging, trades, valuation)
from swapgrid.plans import enrich, publish, transform
from swapgrid.session import materialize, new_run_dir
from swapgrid.sources import models, stores, tables
from swapgrid.sources.tables import read_table, table_path, validate_schema


# ---------------------------------------------------------------- inputs

def staged_swaps(spark: SparkSession, data_dir: str) -> DataFrame:
    return staging.stage_swaps(read_table(spark, data_dir, "raw_swaps"))


def block_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows of the block store the enrich run writes: parsed headers of swap blocks."""
    headers = staging.swap_blocks(read_table(spark, data_dir, "raw_swaps"),
                                  read_table(spark, data_dir, "block_headers"))
    return staging.parse_block_headers(headers.drop("block_number"), read_table(spark, data_dir, "chains"))


def staged_blocks_for_trades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staged blocks for the fee-recipient join.

    Restricting headers to swap blocks cannot change a left join from swaps to
    blocks, so the join side skips that semi-join and its shuffle.
    """
    parsed = staging.parse_block_headers(read_table(spark, data_dir, "block_headers"),
                                         read_table(spark, data_dir, "chains"))
    return staging.stage_blocks(parsed)


def trades_table(spark: SparkSession, data_dir: str, builder: bool = True) -> DataFrame:
    """The canonical trades; ``builder=False`` for consumers that never read ``fee_recipient``."""
    blocks = staged_blocks_for_trades(spark, data_dir) if builder else None
    return trades.canonical_trades(staged_swaps(spark, data_dir), blocks)


# ---------------------------------------------------------------- staging

def dedupe_swaps(spark: SparkSession, data_dir: str) -> DataFrame:
    return staging.dedupe_swaps(read_table(spark, data_dir, "raw_swaps"))


def stage_swaps(spark: SparkSession, data_dir: str) -> DataFrame:
    return staged_swaps(spark, data_dir)


def parse_block_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    return staging.parse_block_headers(read_table(spark, data_dir, "block_headers"),
                                       read_table(spark, data_dir, "chains"))


def swap_blocks(spark: SparkSession, data_dir: str) -> DataFrame:
    return staging.swap_blocks(read_table(spark, data_dir, "raw_swaps"),
                               read_table(spark, data_dir, "block_headers"))


def dedupe_blocks(spark: SparkSession, data_dir: str) -> DataFrame:
    return staging.dedupe_blocks(block_rows(spark, data_dir))


def stage_blocks(spark: SparkSession, data_dir: str) -> DataFrame:
    return staging.stage_blocks(block_rows(spark, data_dir))


# ---------------------------------------------------------------- per-swap columns and labels

_KEY = ["chain", "tx_hash", "log_index"]


def scale_amounts(spark: SparkSession, data_dir: str) -> DataFrame:
    return labels.scale_amounts(staged_swaps(spark, data_dir)).select(
        *_KEY, "amount_sold", "amount_bought", "amount0_abs", "amount1_abs")


def trade_price(spark: SparkSession, data_dir: str) -> DataFrame:
    df = labels.trade_price(labels.scale_amounts(staged_swaps(spark, data_dir)))
    return df.select(*_KEY, "price_token1_per_token0")


def quote_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    df = labels.quote_volume(labels.scale_amounts(staged_swaps(spark, data_dir)))
    return df.select(*_KEY, "volume_token0", "volume_quote_stable")


def flag_dust(spark: SparkSession, data_dir: str) -> DataFrame:
    df = labels.quote_volume(labels.scale_amounts(staged_swaps(spark, data_dir)))
    return df.select(*_KEY, labels.dust_flag().alias("is_dust"))


def flag_self_churn(spark: SparkSession, data_dir: str) -> DataFrame:
    df = labels.with_self_churn(staged_swaps(spark, data_dir), strict=False, detail=True)
    return df.select(*_KEY, "swaps_in_tx_pool", "distinct_directions", "is_self_churn")


def flag_multi_swap(spark: SparkSession, data_dir: str) -> DataFrame:
    df = labels.with_multi_swap(staged_swaps(spark, data_dir))
    return df.select(*_KEY, "same_tx_swap_count", "is_multi_swap_tx")


def flag_block_burst(spark: SparkSession, data_dir: str) -> DataFrame:
    df = labels.with_block_pool_flags(staged_swaps(spark, data_dir).repartition("chain", "block_number"))
    return df.select(*_KEY, "same_block_pool_swap_count", "same_block_pool_tx_count",
                     "is_same_block_pool_burst")


def flag_sandwich_legs(spark: SparkSession, data_dir: str) -> DataFrame:
    df = labels.with_block_pool_flags(staged_swaps(spark, data_dir).repartition("chain", "block_number"))
    return df.select(*_KEY, "is_potential_sandwich_leg")


def flag_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    return trades_table(spark, data_dir, builder=False).select(*_KEY, "is_clean")


def flag_interesting(spark: SparkSession, data_dir: str) -> DataFrame:
    return trades_table(spark, data_dir, builder=False).select(*_KEY, "is_orderflow_interesting")


def attach_fee_recipient(spark: SparkSession, data_dir: str) -> DataFrame:
    swaps = staged_swaps(spark, data_dir).select(*_KEY, "block_number")
    joined = trades.attach_fee_recipient(swaps, staged_blocks_for_trades(spark, data_dir))
    return joined.select("chain", "tx_hash", "log_index", "block_number", "fee_recipient")


def canonical_trades(spark: SparkSession, data_dir: str) -> DataFrame:
    return trades_table(spark, data_dir)


# ---------------------------------------------------------------- marts over trades

def volume_by_protocol(spark: SparkSession, data_dir: str) -> DataFrame:
    return marts.volume_by_protocol(trades_table(spark, data_dir))


def orderflow_signals(spark: SparkSession, data_dir: str) -> DataFrame:
    return marts.orderflow_signals(trades_table(spark, data_dir))


def noise_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return marts.noise_summary(trades_table(spark, data_dir))


def volume_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    return marts.volume_totals(volume_by_protocol(spark, data_dir))


def trade_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return marts.trade_stats(trades_table(spark, data_dir))


def signal_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    return marts.signal_totals(orderflow_signals(spark, data_dir))


def protocol_volume_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    return marts.rank_protocols(volume_by_protocol(spark, data_dir), "clean_volume_quote_stable")


def protocol_signal_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    return marts.rank_protocols(orderflow_signals(spark, data_dir), "interesting_volume_quote_stable")


def qc_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.qc_kpis(trades_table(spark, data_dir))


def run_meta(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.run_meta(trades_table(spark, data_dir), source="trades", source_kind="warehouse")


# ---------------------------------------------------------------- evaluation of exported trades

def eval_trades(spark: SparkSession, data_dir: str) -> DataFrame:
    return validate_schema(spark.read.parquet(table_path(data_dir, "eval_trades")), schemas.EVAL_TRADE)


def read_eval_trades(spark: SparkSession, data_dir: str) -> DataFrame:
    return eval_trades(spark, data_dir)


def annotate_trades(spark: SparkSession, data_dir: str) -> DataFrame:
    return labels.annotate_trades(eval_trades(spark, data_dir))


def label_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.label_distribution(annotate_trades(spark, data_dir))


def volume_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.volume_impact(annotate_trades(spark, data_dir))


def dust_threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.dust_threshold_sweep(eval_trades(spark, data_dir))


def qc_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.qc_scorecard(eval_trades(spark, data_dir))


def orderflow_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.orderflow_summary(eval_trades(spark, data_dir))


def peer_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return ml.peer_features(eval_trades(spark, data_dir))


def feature_frame(spark: SparkSession, data_dir: str) -> DataFrame:
    return ml.feature_frame(eval_trades(spark, data_dir))


def stratified_split(spark: SparkSession, data_dir: str) -> DataFrame:
    split = ml.stratified_split(feature_frame(spark, data_dir), "is_noisy", params.NOISE_SEED)
    return ml.split_counts(split, "is_noisy")


def _classifier(spark: SparkSession, data_dir: str, label: str, seed: int):
    """Train on exported trades and keep the model for scoring."""
    fitted = ml.train_label_classifier(feature_frame(spark, data_dir), label, seed)
    models.keep_model(spark, fitted[0], models.model_root(spark, label))
    return fitted


def noise_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    return _classifier(spark, data_dir, "is_noisy", params.NOISE_SEED)[2]


def orderflow_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    return _classifier(spark, data_dir, "is_orderflow_interesting", params.ORDERFLOW_SEED)[2]


def classification_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    predictions = _classifier(spark, data_dir, "is_noisy", params.NOISE_SEED)[1]
    return ml.classification_metrics(predictions)


def rubric_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    return noise_classifier(spark, data_dir)


def score_trades(spark: SparkSession, data_dir: str, model_folder: str | None = None) -> DataFrame:
    """Noise probability of every stored trade by the model that ``noise_classifier`` kept last."""
    model = models.load_model(spark, model_folder or models.model_root(spark, "is_noisy"))
    return ml.score_trades(trades.label_staged_swaps(staged_swaps(spark, data_dir)), model)


# ---------------------------------------------------------------- decoding landed logs

def _catalogue(spark: SparkSession, data_dir: str):
    return read_table(spark, data_dir, "pools"), read_table(spark, data_dir, "chains")


def parse_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    return decode.parse_logs(read_table(spark, data_dir, "swap_logs"))


def attach_pool_metadata(spark: SparkSession, data_dir: str) -> DataFrame:
    return decode.attach_pool_metadata(read_table(spark, data_dir, "swap_logs"), *_catalogue(spark, data_dir))


def decode_swaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decoded swap rows; the malformed swap logs are written, with their reason, to a quarantine table."""
    logs = read_table(spark, data_dir, "swap_logs")
    pools, chains = _catalogue(spark, data_dir)
    matched = decode.match_swap_logs(logs, pools, chains)
    stores.append_quarantine(decode.quarantined_logs(matched), new_run_dir(spark, "quarantine"))
    return decode.decode_swaps(logs, pools, chains)


def decode_v2_swaps(spark: SparkSession, data_dir: str) -> DataFrame:
    return decode.decode_family(read_table(spark, data_dir, "swap_logs"), *_catalogue(spark, data_dir), "v2")


def decode_v3_swaps(spark: SparkSession, data_dir: str) -> DataFrame:
    return decode.decode_family(read_table(spark, data_dir, "swap_logs"), *_catalogue(spark, data_dir), "v3")


# ---------------------------------------------------------------- statistical tests over trades

def wilson_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    return inference.wilson_rates(trades_table(spark, data_dir))


def bootstrap_mean_ci(spark: SparkSession, data_dir: str) -> DataFrame:
    return inference.bootstrap_mean_ci(trades_table(spark, data_dir))


def bootstrap_noise_share(spark: SparkSession, data_dir: str) -> DataFrame:
    return inference.bootstrap_noise_share(trades_table(spark, data_dir))


def mann_whitney_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    return inference.mann_whitney_volume(trades_table(spark, data_dir).select(
        "volume_quote_stable", "is_orderflow_interesting"))


def builder_crosstab(spark: SparkSession, data_dir: str) -> DataFrame:
    return inference.builder_crosstab(trades_table(spark, data_dir))


def chi2_builder(spark: SparkSession, data_dir: str) -> DataFrame:
    return inference.chi2_builder(trades_table(spark, data_dir))


def stat_tests(spark: SparkSession, data_dir: str) -> DataFrame:
    tested = trades_table(spark, data_dir).select(
        *_KEY, "volume_quote_stable", "is_orderflow_interesting", "is_clean", "is_dust", "fee_recipient")
    return inference.stat_tests(materialize(tested, "trades"))


# ---------------------------------------------------------------- stores and runs

def read_raw_swaps(spark: SparkSession, data_dir: str) -> DataFrame:
    return stores.read_raw_swaps(spark, table_path(data_dir, "raw_swaps"))


def _enriched_store(spark: SparkSession, data_dir: str) -> str:
    store = new_run_dir(spark, "blocks")
    enrich.enrich_blocks(spark, read_table(spark, data_dir, "raw_swaps"),
                         read_table(spark, data_dir, "block_headers"), read_table(spark, data_dir, "chains"),
                         store)
    return store


def enrich_blocks(spark: SparkSession, data_dir: str) -> DataFrame:
    return stores.read_raw_blocks(spark, _enriched_store(spark, data_dir))


def write_blocks(spark: SparkSession, data_dir: str, chain: str = "ethereum") -> DataFrame:
    store = _enriched_store(spark, data_dir)
    rows = enrich.block_store_rows(read_table(spark, data_dir, "raw_swaps"),
                                   read_table(spark, data_dir, "block_headers"),
                                   read_table(spark, data_dir, "chains"))
    stores.write_blocks(rows.where(F.col("chain") == chain), store)
    return stores.read_raw_blocks(spark, store)


def read_raw_blocks(spark: SparkSession, data_dir: str) -> DataFrame:
    return stores.read_raw_blocks(spark, _enriched_store(spark, data_dir))


def _warehouse(spark: SparkSession, data_dir: str) -> str:
    warehouse = new_run_dir(spark, "warehouse")
    transform.transform_warehouse(spark, table_path(data_dir, "raw_swaps"), _enriched_store(spark, data_dir),
                                  warehouse)
    return warehouse


def transform_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(f"{_warehouse(spark, data_dir)}/trades")


def read_labelled_trades(spark: SparkSession, data_dir: str) -> DataFrame:
    return tables.read_labelled_trades(spark, f"{_warehouse(spark, data_dir)}/trades")


def stored_trades_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scorecard of the stored trades table, from the labels it carries."""
    return quality.qc_scorecard(read_labelled_trades(spark, data_dir), already_labelled=True)


def publish_marts(spark: SparkSession, data_dir: str) -> DataFrame:
    return publish.publish_snapshot(spark, trades_table(spark, data_dir), new_run_dir(spark, "snapshot"))


def _trades_from_logs(spark: SparkSession, data_dir: str, with_block_timestamp: bool = False) -> DataFrame:
    combined = history.combined_swap_store(read_table(spark, data_dir, "raw_swaps"),
                                           read_table(spark, data_dir, "swap_logs"),
                                           *_catalogue(spark, data_dir))
    return trades.canonical_trades(staging.stage_swaps(combined), staged_blocks_for_trades(spark, data_dir),
                                   with_block_timestamp=with_block_timestamp)


def trades_from_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    return _trades_from_logs(spark, data_dir)


def landing_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """How long swaps take from their block's time to landing, for contended blocks and the rest."""
    matched = decode.match_swap_logs(read_table(spark, data_dir, "swap_logs"), *_catalogue(spark, data_dir))
    landed = matched.where("malformed is null").select(
        "chain", F.col("transactionHash").alias("tx_hash"), hex_to_long(F.col("logIndex")).alias("log_index"),
        hex_to_long(F.col("blockNumber")).alias("block_number"), "landed_at")
    return latency.landing_delay(_trades_from_logs(spark, data_dir, with_block_timestamp=True), landed)


def restated_trades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored trades that the landed logs change, and how."""
    return history.restated_trades(canonical_trades(spark, data_dir), trades_from_logs(spark, data_dir))


def volume_regimes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Regimes of each pool's hourly volume."""
    return regimes.volume_regimes(_trades_from_logs(spark, data_dir, with_block_timestamp=True))


def sandwich_losses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sandwich attacks with every victim and its loss."""
    return manipulation.sandwich_losses(trades_table(spark, data_dir, builder=False))


def wash_trading_rings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rings of wallets that undo each other's trades."""
    return manipulation.wash_trading_rings(trades_table(spark, data_dir, builder=False))


def trade_markouts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each trade against its pool's price five minutes later."""
    labelled = trades.attach_fee_recipient(trades.label_staged_swaps(staged_swaps(spark, data_dir)),
                                           staged_blocks_for_trades(spark, data_dir), with_timestamp=True)
    return valuation.trade_markouts(materialize(labelled.select(
        *_KEY, "pool_address", "block_number", "block_timestamp", "direction", "amount_sold", "amount_bought",
        "quote_token", "volume_quote_stable", "is_clean", "price_token1_per_token0"), "timed-trades"))


def price_loops(spark: SparkSession, data_dir: str) -> DataFrame:
    """After each block, the most profitable loop through several pools."""
    labelled = trades.label_staged_swaps(staged_swaps(spark, data_dir)).select(
        *_KEY, "block_number", "pool_address", "token0_symbol", "token1_symbol", "price_token1_per_token0", "is_clean")
    return loops.price_loops(materialize(labelled.where("is_clean"), "clean-prices"))


def uncatalogued_pools(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed swaps of pools that the catalogue lacks."""
    return coverage.uncatalogued_pools(read_table(spark, data_dir, "swap_logs"),
                                       read_table(spark, data_dir, "raw_swaps"), *_catalogue(spark, data_dir))


def value_trades(spark: SparkSession, data_dir: str) -> DataFrame:
    """A stable-coin value for every trade, also in pools without a stable side."""
    labelled = trades.label_staged_swaps(staged_swaps(spark, data_dir)).select(
        *_KEY, "block_number", "is_clean", "quote_token", "token0_symbol", "token1_symbol", "token_sold",
        "token_bought", "amount_sold", "amount_bought", "amount0_abs", "amount1_abs", "volume_quote_stable")
    return valuation.value_trades(materialize(labelled, "priced-trades"))


# ---------------------------------------------------------------- incremental ingest

def _ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pending ranges, fixed for the run: one row per catalogue pool, so collected and re-created."""
    ranges = ingest.pending_ranges(*_catalogue(spark, data_dir), read_table(spark, data_dir, "checkpoints"),
                                   read_table(spark, data_dir, "block_headers"))
    return spark.createDataFrame(ranges.collect(), ranges.schema)


def pending_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    return _ranges(spark, data_dir).drop("family")


def chunk_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return ingest.chunk_counts(read_table(spark, data_dir, "swap_logs"), _ranges(spark, data_dir))


def logs_in_range(spark: SparkSession, data_dir: str) -> DataFrame:
    return ingest.logs_in_range(read_table(spark, data_dir, "swap_logs"), _ranges(spark, data_dir))


def advance_checkpoints(spark: SparkSession, data_dir: str) -> DataFrame:
    return ingest.advance_checkpoints(read_table(spark, data_dir, "checkpoints"), _ranges(spark, data_dir))


# ---------------------------------------------------------------- data tests

def check_pool_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    return checks.check_pool_catalog(*_catalogue(spark, data_dir))


def check_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """The fourteen not-null tests over staged swaps, trades and the two protocol marts."""
    table = materialize(trades_table(spark, data_dir), "trades")
    return checks.check_not_null({
        "staged_swaps": staged_swaps(spark, data_dir), "trades": table, "trades_mart": table,
        "volume_by_protocol": marts.volume_by_protocol(table), "orderflow_signals": marts.orderflow_signals(table),
    })


def check_accepted_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accepted protocols in staged swaps and trades."""
    return checks.check_accepted_values({"staged_swaps": staged_swaps(spark, data_dir),
                                         "trades": trades_table(spark, data_dir)})


# ---------------------------------------------------------------- listings and views

def trade_listing(spark: SparkSession, data_dir: str) -> DataFrame:
    return listings.trade_listing(trades_table(spark, data_dir))


def orderflow_trades(spark: SparkSession, data_dir: str) -> DataFrame:
    return listings.orderflow_trades(trades_table(spark, data_dir))


def flagged_trades(spark: SparkSession, data_dir: str) -> DataFrame:
    return listings.flagged_trades(listings.orderflow_trades(trades_table(spark, data_dir)))


def qc_views(spark: SparkSession, data_dir: str) -> DataFrame:
    table = materialize(trades_table(spark, data_dir), "trades")
    sweep_input = table.select("chain", "tx_hash", "pool_address", "trader", "direction", "amount_sold",
                               "amount_bought", "volume_quote_stable",
                               F.col("volume_quote_stable").isNotNull().alias("quote_is_stable"),
                               "block_number", "log_index", "fee_recipient")
    return listings.qc_views(quality.qc_kpis(table), inference.stat_tests(table),
                             quality.dust_threshold_sweep(sweep_input))


# ---------------------------------------------------------------- input health

def quarantine_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return coverage.quarantine_summary(read_table(spark, data_dir, "swap_logs"), *_catalogue(spark, data_dir))


def replay_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return coverage.replay_summary(read_table(spark, data_dir, "raw_swaps"))


def block_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    return coverage.block_coverage(read_table(spark, data_dir, "raw_swaps"),
                                   read_table(spark, data_dir, "block_headers"))


def pool_hourly_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    timed = trades.canonical_trades(staged_swaps(spark, data_dir), staged_blocks_for_trades(spark, data_dir),
                                    with_block_timestamp=True)
    return marts.pool_hourly_volume(timed)


def pool_price_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    timed = trades.canonical_trades(staged_swaps(spark, data_dir), staged_blocks_for_trades(spark, data_dir),
                                    with_block_timestamp=True)
    return marts.pool_price_drift(timed)


def builder_orderflow_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    return marts.builder_orderflow_rates(trades_table(spark, data_dir))


def trader_churn_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    return marts.trader_churn_ranking(trades_table(spark, data_dir, builder=False))


def transaction_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    return marts.transaction_routes(trades_table(spark, data_dir, builder=False))
