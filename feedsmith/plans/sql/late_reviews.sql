SELECT id AS source_id, e['score'] AS score, e['posted_at'] AS posted_at, received_at,
       CAST((epoch_us(received_at) - epoch_us(e['posted_at'])) // 3600000000 AS BIGINT) AS lag_hours
FROM (SELECT id, received_at, unnest(reviews) AS e FROM reviews)
WHERE e['posted_at'] IS NOT NULL AND epoch_us(received_at) - epoch_us(e['posted_at']) > 14 * 86400000000
