WITH keys AS (SELECT DISTINCT chain, block_number FROM raw_swaps WHERE block_number IS NOT NULL),
fetched AS (SELECT DISTINCT chain, CAST(number AS BIGINT) AS block_number FROM block_headers),
j AS (SELECT k.chain, f.block_number IS NOT NULL AS has_header FROM keys k
      LEFT JOIN fetched f ON f.chain = k.chain AND f.block_number = k.block_number)
SELECT chain, CAST(count(*) AS BIGINT) AS swap_blocks,
       CAST(count(*) FILTER (WHERE has_header) AS BIGINT) AS blocks_with_header,
       CAST(count(*) - count(*) FILTER (WHERE has_header) AS BIGINT) AS blocks_missing_header,
       round(count(*) FILTER (WHERE has_header) / count(*), 6) AS header_coverage
FROM j GROUP BY chain
