SELECT CAST(count(*) AS BIGINT) AS trade_rows, CAST(count(*) FILTER (WHERE is_clean) AS BIGINT) AS clean_rows,
       CAST(count(*) FILTER (WHERE is_dust) AS BIGINT) AS dust_rows,
       CAST(count(*) FILTER (WHERE is_self_churn) AS BIGINT) AS self_churn_rows,
       sum(volume_quote_stable) AS volume_stable,
       sum(CASE WHEN is_clean THEN volume_quote_stable END) AS clean_volume_stable
FROM trades
