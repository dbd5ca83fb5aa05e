SELECT id AS source_id, CAST(count(*) AS BIGINT) AS records
FROM listings l
WHERE id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM reviews r WHERE r.id = l.id)
GROUP BY id
