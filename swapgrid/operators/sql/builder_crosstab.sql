WITH t AS (SELECT coalesce(fee_recipient, 'unknown') AS b, is_orderflow_interesting AS i FROM trades),
top AS (SELECT b FROM t GROUP BY b ORDER BY count(*) DESC, b ASC LIMIT 4),
g AS (SELECT CASE WHEN b IN (SELECT b FROM top) THEN b ELSE 'other' END AS builder, i FROM t),
builders AS (SELECT DISTINCT builder FROM g),
interest AS (SELECT DISTINCT i FROM g)
SELECT builders.builder, interest.i AS is_orderflow_interesting,
       CAST((SELECT count(*) FROM g WHERE g.builder = builders.builder AND g.i = interest.i) AS BIGINT) AS trades
FROM builders, interest
