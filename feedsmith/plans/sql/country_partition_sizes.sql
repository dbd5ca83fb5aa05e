WITH keyed AS (SELECT * FROM listings WHERE id IS NOT NULL),
scores AS (
    SELECT id AS source_id, avg(e.score) AS review_score
    FROM (SELECT id, unnest(reviews) AS e FROM reviews WHERE id IS NOT NULL)
    GROUP BY id
),
parts AS (
    SELECT k.*, s.review_score AS score,
           trim(coalesce(k.name['en-us'], k.name['de'], k.name['fr'], k.name['es']), ' ') AS n0,
           trim(k.description['trader']['address']['city'], ' ') AS c0
    FROM keyed k LEFT JOIN scores s ON k.id = s.source_id
),
named AS (
    SELECT *,
           CASE WHEN n0 IS NULL AND c0 IS NULL THEN NULL
                WHEN n0 IS NULL THEN c0
                WHEN c0 IS NULL THEN n0
                ELSE n0 || ' ' || c0 END AS pname
    FROM parts
),
std AS (
    SELECT 'GEN-' || id AS id,
           id AS feed_provider_id,
           pname AS property_name,
           trim(regexp_replace(lower(replace(pname, 'İ', 'i' || chr(775))), '[^a-z0-9]+', '-', 'g'), '-') AS property_slug,
           upper(coalesce(location['country'], description['trader']['address']['country'])) AS country_code,
           coalesce(currency, 'USD') AS currency,
           CAST(0.0 AS DOUBLE) AS usd_price,
           CAST(coalesce(rating['stars'], 0.0) AS DOUBLE) AS star_rating,
           CAST(score AS DOUBLE) AS review_score,
           true AS published
    FROM named
)
SELECT country_code, CAST(count(*) AS BIGINT) AS rows, count(*) / sum(count(*)) OVER () AS share
FROM std GROUP BY country_code
