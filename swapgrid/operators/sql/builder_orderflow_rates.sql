SELECT *, floor(interesting_trades / trades * 10000 + 0.5) / 10000 AS interesting_rate,
       floor(sandwich_legs / trades * 10000 + 0.5) / 10000 AS sandwich_rate
FROM (
  SELECT chain, coalesce(fee_recipient, 'unknown') AS builder, CAST(count(*) AS BIGINT) AS trades,
         CAST(count(*) FILTER (WHERE is_orderflow_interesting) AS BIGINT) AS interesting_trades,
         CAST(count(*) FILTER (WHERE is_potential_sandwich_leg) AS BIGINT) AS sandwich_legs,
         coalesce(sum(volume_quote_stable), 0.0) AS volume_quote_stable
  FROM trades GROUP BY ALL
)
