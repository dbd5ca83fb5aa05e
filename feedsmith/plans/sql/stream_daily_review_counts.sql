SELECT id AS source_id, DATE '1970-01-01' + CAST(epoch_us(e['posted_at']) // 86400000000 AS INTEGER) AS day,
       CAST(count(*) AS BIGINT) AS reviews, CAST(count(e['score']) AS BIGINT) AS scored, sum(e['score']) AS score_sum
FROM (SELECT id, unnest(reviews) AS e FROM reviews WHERE id IS NOT NULL)
WHERE e['posted_at'] IS NOT NULL
GROUP BY 1, 2
