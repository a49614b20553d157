WITH s AS ({staged_swaps}), t AS (SELECT * FROM trades), v AS ({volume_by_protocol}), o AS ({orderflow_signals})
SELECT table_name, column_name, CAST(null_rows AS BIGINT) AS null_rows, null_rows = 0 AS passed FROM (
  SELECT 'staged_swaps' AS table_name, 'chain' AS column_name, count(*) FILTER (WHERE chain IS NULL) AS null_rows FROM s
  UNION ALL SELECT 'staged_swaps', 'tx_hash', count(*) FILTER (WHERE tx_hash IS NULL) FROM s
  UNION ALL SELECT 'staged_swaps', 'log_index', count(*) FILTER (WHERE log_index IS NULL) FROM s
  UNION ALL SELECT 'trades', 'chain', count(*) FILTER (WHERE chain IS NULL) FROM t
  UNION ALL SELECT 'trades', 'tx_hash', count(*) FILTER (WHERE tx_hash IS NULL) FROM t
  UNION ALL SELECT 'trades', 'log_index', count(*) FILTER (WHERE log_index IS NULL) FROM t
  UNION ALL SELECT 'trades', 'is_clean', count(*) FILTER (WHERE is_clean IS NULL) FROM t
  UNION ALL SELECT 'trades', 'is_orderflow_interesting', count(*) FILTER (WHERE is_orderflow_interesting IS NULL) FROM t
  UNION ALL SELECT 'trades', 'is_potential_sandwich_leg', count(*) FILTER (WHERE is_potential_sandwich_leg IS NULL) FROM t
  UNION ALL SELECT 'trades_mart', 'chain', count(*) FILTER (WHERE chain IS NULL) FROM t
  UNION ALL SELECT 'trades_mart', 'is_clean', count(*) FILTER (WHERE is_clean IS NULL) FROM t
  UNION ALL SELECT 'volume_by_protocol', 'trade_count', count(*) FILTER (WHERE trade_count IS NULL) FROM v
  UNION ALL SELECT 'orderflow_signals', 'trade_count', count(*) FILTER (WHERE trade_count IS NULL) FROM o
  UNION ALL SELECT 'orderflow_signals', 'interesting_trade_rate', count(*) FILTER (WHERE interesting_trade_rate IS NULL) FROM o
)
