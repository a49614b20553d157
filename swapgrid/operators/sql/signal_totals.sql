SELECT CAST(sum(trade_count) AS BIGINT) AS trades, CAST(sum(interesting_trades) AS BIGINT) AS interesting_trades,
       CAST(sum(sandwich_proxy_trades) AS BIGINT) AS sandwich_proxy_trades,
       sum(interesting_volume_quote_stable) AS interesting_volume, sum(clean_volume_quote_stable) AS clean_volume,
       sum(total_volume_quote_stable) AS total_volume
FROM ({orderflow_signals})
