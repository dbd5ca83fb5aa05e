SELECT 'listings' AS feed, 'id' AS path, CAST(count(*) AS BIGINT) AS rows,
       CAST(count(*) FILTER (WHERE id IS NULL) AS BIGINT) AS null_rows, CAST(count(*) FILTER (WHERE id = '') AS BIGINT) AS empty_rows FROM listings
UNION ALL
SELECT 'listings' AS feed, 'name.en-us' AS path, CAST(count(*) AS BIGINT) AS rows,
       CAST(count(*) FILTER (WHERE name['en-us'] IS NULL) AS BIGINT) AS null_rows, CAST(count(*) FILTER (WHERE name['en-us'] = '') AS BIGINT) AS empty_rows FROM listings
UNION ALL
SELECT 'listings' AS feed, 'name.de' AS path, CAST(count(*) AS BIGINT) AS rows,
       CAST(count(*) FILTER (WHERE name['de'] IS NULL) AS BIGINT) AS null_rows, CAST(count(*) FILTER (WHERE name['de'] = '') AS BIGINT) AS empty_rows FROM listings
UNION ALL
SELECT 'listings' AS feed, 'name.fr' AS path, CAST(count(*) AS BIGINT) AS rows,
       CAST(count(*) FILTER (WHERE name['fr'] IS NULL) AS BIGINT) AS null_rows, CAST(count(*) FILTER (WHERE name['fr'] = '') AS BIGINT) AS empty_rows FROM listings
UNION ALL
SELECT 'listings' AS feed, 'name.es' AS path, CAST(count(*) AS BIGINT) AS rows,
       CAST(count(*) FILTER (WHERE name['es'] IS NULL) AS BIGINT) AS null_rows, CAST(count(*) FILTER (WHERE name['es'] = '') AS BIGINT) AS empty_rows FROM listings
UNION ALL
SELECT 'listings' AS feed, 'description.trader.address.city' AS path, CAST(count(*) AS BIGINT) AS rows,
       CAST(count(*) FILTER (WHERE description['trader']['address']['city'] IS NULL) AS BIGINT) AS null_rows, CAST(count(*) FILTER (WHERE description['trader']['address']['city'] = '') AS BIGINT) AS empty_rows FROM listings
UNION ALL
SELECT 'listings' AS feed, 'description.trader.address.country' AS path, CAST(count(*) AS BIGINT) AS rows,
       CAST(count(*) FILTER (WHERE description['trader']['address']['country'] IS NULL) AS BIGINT) AS null_rows, CAST(count(*) FILTER (WHERE description['trader']['address']['country'] = '') AS BIGINT) AS empty_rows FROM listings
UNION ALL
SELECT 'listings' AS feed, 'location.country' AS path, CAST(count(*) AS BIGINT) AS rows,
       CAST(count(*) FILTER (WHERE location['country'] IS NULL) AS BIGINT) AS null_rows, CAST(count(*) FILTER (WHERE location['country'] = '') AS BIGINT) AS empty_rows FROM listings
UNION ALL
SELECT 'listings' AS feed, 'currency' AS path, CAST(count(*) AS BIGINT) AS rows,
       CAST(count(*) FILTER (WHERE currency IS NULL) AS BIGINT) AS null_rows, CAST(count(*) FILTER (WHERE currency = '') AS BIGINT) AS empty_rows FROM listings
UNION ALL
SELECT 'listings' AS feed, 'rating.stars' AS path, CAST(count(*) AS BIGINT) AS rows,
       CAST(count(*) FILTER (WHERE rating['stars'] IS NULL) AS BIGINT) AS null_rows, CAST(0 AS BIGINT) AS empty_rows FROM listings
UNION ALL
SELECT 'listings' AS feed, 'price' AS path, CAST(count(*) AS BIGINT) AS rows,
       CAST(count(*) FILTER (WHERE price IS NULL) AS BIGINT) AS null_rows, CAST(0 AS BIGINT) AS empty_rows FROM listings
UNION ALL
SELECT 'reviews', 'id', CAST(count(*) AS BIGINT), CAST(count(*) FILTER (WHERE id IS NULL) AS BIGINT), CAST(count(*) FILTER (WHERE id = '') AS BIGINT) FROM reviews
UNION ALL
SELECT 'reviews', 'reviews', CAST(count(*) AS BIGINT), CAST(count(*) FILTER (WHERE reviews IS NULL) AS BIGINT), CAST(count(*) FILTER (WHERE len(reviews) = 0) AS BIGINT) FROM reviews
