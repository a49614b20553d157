SELECT * FROM (
  SELECT chain, trader, CAST(count(*) AS BIGINT) AS trades,
         CAST(count(*) FILTER (WHERE is_self_churn) AS BIGINT) AS self_churn_trades,
         CAST(count(*) FILTER (WHERE is_multi_swap_tx) AS BIGINT) AS multi_swap_trades,
         coalesce(sum(volume_quote_stable), 0.0) AS volume_quote_stable,
         CAST(row_number() OVER (PARTITION BY chain ORDER BY count(*) FILTER (WHERE is_self_churn) DESC,
                                 count(*) FILTER (WHERE is_multi_swap_tx) DESC, trader ASC) AS INTEGER) AS rank
  FROM trades GROUP BY chain, trader
) WHERE rank <= 10
