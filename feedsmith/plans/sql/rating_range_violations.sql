SELECT kind, source_id, value, CAST(count(*) AS BIGINT) AS rows FROM (
    SELECT 'stars' AS kind, id AS source_id, rating['stars'] AS value FROM listings
    WHERE rating['stars'] IS NOT NULL AND (rating['stars'] < 0 OR rating['stars'] > 5)
    UNION ALL
    SELECT 'score', id, e['score'] FROM (SELECT id, unnest(reviews) AS e FROM reviews)
    WHERE e['score'] IS NOT NULL AND (e['score'] < 0 OR e['score'] > 10)
) GROUP BY kind, source_id, value
