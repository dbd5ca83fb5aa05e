WITH c AS (SELECT id AS source_id, count(*) AS n FROM reviews WHERE id IS NOT NULL GROUP BY id)
SELECT source_id, n / (SELECT sum(n) FROM c) AS est_share FROM c WHERE n >= 0.01 * (SELECT sum(n) FROM c)
