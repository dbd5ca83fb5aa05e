SELECT id AS source_id, CAST(0.0 AS DOUBLE) AS usd_price, true AS published FROM listings WHERE id IS NOT NULL
