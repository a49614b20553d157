SELECT *, CAST(row_number() OVER (ORDER BY clean_volume_quote_stable DESC NULLS LAST, chain, protocol) AS INTEGER) AS rank
FROM ({volume_by_protocol}) ORDER BY rank
