WITH s AS ({staged_swaps}), t AS (SELECT * FROM trades)
SELECT table_name, 'protocol' AS column_name, CAST(offending_rows AS BIGINT) AS offending_rows,
       coalesce(offending_values, []) AS offending_values, offending_rows = 0 AS passed
FROM (
  SELECT 'staged_swaps' AS table_name,
         count(*) FILTER (WHERE protocol NOT IN ('uniswap_v2', 'uniswap_v3', 'camelot_v3', 'aerodrome_slipstream', 'pharaoh_v3')) AS offending_rows,
         list_sort(list(DISTINCT protocol) FILTER (WHERE protocol NOT IN ('uniswap_v2', 'uniswap_v3', 'camelot_v3', 'aerodrome_slipstream', 'pharaoh_v3'))) AS offending_values
  FROM s
  UNION ALL
  SELECT 'trades',
         count(*) FILTER (WHERE protocol NOT IN ('uniswap_v2', 'uniswap_v3', 'camelot_v3', 'aerodrome_slipstream', 'pharaoh_v3')),
         list_sort(list(DISTINCT protocol) FILTER (WHERE protocol NOT IN ('uniswap_v2', 'uniswap_v3', 'camelot_v3', 'aerodrome_slipstream', 'pharaoh_v3')))
  FROM t
)
