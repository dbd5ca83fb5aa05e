SELECT DATE '1970-01-01' + CAST(epoch_us(e['posted_at']) // 86400000000 AS INTEGER) AS day,
       CAST(count(*) AS BIGINT) AS reviews, CAST(count(e['score']) AS BIGINT) AS scored, avg(e['score']) AS avg_score
FROM (SELECT unnest(reviews) AS e FROM reviews)
GROUP BY 1
