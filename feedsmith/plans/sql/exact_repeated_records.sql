SELECT 'listings' AS source, CAST(count(*) AS BIGINT) AS rows,
       CAST((SELECT count(*) FROM (SELECT DISTINCT * FROM listings)) AS BIGINT) AS distinct_rows,
       CAST(count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM listings)) AS BIGINT) AS repeated_rows
FROM listings
UNION ALL
SELECT 'reviews', CAST(count(*) AS BIGINT),
       CAST((SELECT count(*) FROM (SELECT DISTINCT * FROM reviews)) AS BIGINT),
       CAST(count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM reviews)) AS BIGINT)
FROM reviews
UNION ALL
SELECT 'feed_lines', CAST(count(*) AS BIGINT),
       CAST((SELECT count(*) FROM (SELECT DISTINCT feed, body FROM feed_lines WHERE body IS NOT NULL)) AS BIGINT),
       CAST(count(*) - (SELECT count(*) FROM (SELECT DISTINCT feed, body FROM feed_lines WHERE body IS NOT NULL)) AS BIGINT)
FROM feed_lines WHERE body IS NOT NULL
