SELECT id AS source_id, coalesce(currency, 'USD') AS currency FROM listings WHERE id IS NOT NULL
