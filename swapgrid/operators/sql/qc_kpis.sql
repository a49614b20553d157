WITH g AS (
  SELECT count(*) AS n, count(*) FILTER (WHERE is_clean) AS k_clean, count(*) FILTER (WHERE is_dust) AS k_dust,
         count(*) FILTER (WHERE is_self_churn) AS k_churn, count(*) FILTER (WHERE is_orderflow_interesting) AS k_int,
         count(*) FILTER (WHERE is_potential_sandwich_leg) AS k_sand, count(*) FILTER (WHERE is_multi_swap_tx) AS k_multi,
         count(*) FILTER (WHERE is_same_block_pool_burst) AS k_burst,
         coalesce(sum(coalesce(volume_quote_stable, 0.0)), 0.0) AS t,
         coalesce(sum(coalesce(volume_quote_stable, 0.0)) FILTER (WHERE is_clean), 0.0) AS c,
         coalesce(sum(coalesce(volume_quote_stable, 0.0)) FILTER (WHERE is_orderflow_interesting), 0.0) AS i
  FROM trades
),
r AS (SELECT *, floor(t * 1000000 + 0.5) / 1000000 AS t6 FROM g)
SELECT CAST(position AS INTEGER) AS position, metric, CAST(value AS DOUBLE) AS value, unit, definition FROM (
  SELECT 1 AS position, 'trades' AS metric, CAST(n AS DOUBLE) AS value, 'count' AS unit, 'Rows in the trades table.' AS definition FROM r
  UNION ALL SELECT 2, 'clean_rate', CASE WHEN n > 0 THEN floor(k_clean / n * 10000 + 0.5) / 10000 ELSE 0.0 END, 'share', 'Share of trades that are neither dust nor self-churn.' FROM r
  UNION ALL SELECT 3, 'dust_rate', CASE WHEN n > 0 THEN floor(k_dust / n * 10000 + 0.5) / 10000 ELSE 0.0 END, 'share', 'Share of trades below the dust thresholds.' FROM r
  UNION ALL SELECT 4, 'self_churn_rate', CASE WHEN n > 0 THEN floor(k_churn / n * 10000 + 0.5) / 10000 ELSE 0.0 END, 'share', 'Share of trades where one trader swaps both ways in one pool and transaction.' FROM r
  UNION ALL SELECT 5, 'noise_share_of_volume', CASE WHEN t <> 0 THEN floor((t - c) / t * 10000 + 0.5) / 10000 ELSE 0.0 END, 'share', 'Share of stable volume carried by dust or self-churn trades.' FROM r
  UNION ALL SELECT 6, 'interesting_rate', CASE WHEN n > 0 THEN floor(k_int / n * 10000 + 0.5) / 10000 ELSE 0.0 END, 'share', 'Share of trades with any order-flow pattern.' FROM r
  UNION ALL SELECT 7, 'interesting_volume_share', CASE WHEN t6 <> 0 THEN floor(i / t6 * 10000 + 0.5) / 10000 ELSE 0.0 END, 'share', 'Stable volume of order-flow trades over total stable volume.' FROM r
  UNION ALL SELECT 8, 'sandwich_proxy_rate', CASE WHEN n > 0 THEN floor(k_sand / n * 10000 + 0.5) / 10000 ELSE 0.0 END, 'share', 'Share of trades in an A, B, A direction run within a block and pool.' FROM r
  UNION ALL SELECT 9, 'multi_swap_rate', CASE WHEN n > 0 THEN floor(k_multi / n * 10000 + 0.5) / 10000 ELSE 0.0 END, 'share', 'Share of trades whose transaction holds two or more swaps.' FROM r
  UNION ALL SELECT 10, 'burst_rate', CASE WHEN n > 0 THEN floor(k_burst / n * 10000 + 0.5) / 10000 ELSE 0.0 END, 'share', 'Share of trades in a block and pool with swaps from two or more transactions.' FROM r
  UNION ALL SELECT 11, 'total_volume_quote_stable', t6, 'usd', 'Total stable-quoted volume.' FROM r
  UNION ALL SELECT 12, 'clean_volume_quote_stable', floor(c * 1000000 + 0.5) / 1000000, 'usd', 'Stable-quoted volume of clean trades.' FROM r
) ORDER BY position
