SELECT CAST(sum(trade_count) AS BIGINT) AS trades, CAST(sum(clean_trade_count) AS BIGINT) AS clean_trades,
       sum(volume_quote_stable) AS volume_stable, sum(clean_volume_quote_stable) AS clean_volume_stable
FROM ({volume_by_protocol})
