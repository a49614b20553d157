SELECT *, CAST(row_number() OVER (ORDER BY interesting_volume_quote_stable DESC NULLS LAST, chain, protocol) AS INTEGER) AS rank
FROM ({orderflow_signals}) ORDER BY rank
