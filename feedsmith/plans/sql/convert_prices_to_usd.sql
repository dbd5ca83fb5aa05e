WITH scores AS (
    SELECT id AS source_id, avg(e.score) AS review_score
    FROM (SELECT id, unnest(reviews) AS e FROM reviews WHERE id IS NOT NULL)
    GROUP BY id
),
parts AS (
    SELECT k.*, s.review_score AS score,
           trim(coalesce(k.name['en-us'], k.name['de'], k.name['fr'], k.name['es']), ' ') AS n0,
           trim(k.description['trader']['address']['city'], ' ') AS c0
    FROM listings k LEFT JOIN scores s ON k.id = s.source_id
    WHERE k.id IS NOT NULL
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
           true AS published,
           price, CAST(received_at AT TIME ZONE 'UTC' AS DATE) AS day
    FROM named
),
rates(code, valid_from, rate) AS (
    VALUES ('USD', DATE '2026-01-01', 1.0::DOUBLE), ('EUR', DATE '2026-01-01', 1.1), ('GBP', DATE '2026-01-01', 1.3),
           ('CHF', DATE '2026-01-01', 1.2), ('JPY', DATE '2026-01-01', 0.007), ('MXN', DATE '2026-01-01', 0.05),
           ('EUR', DATE '2026-02-01', 1.08), ('GBP', DATE '2026-02-01', 1.25), ('EUR', DATE '2026-03-01', 1.12)
)
SELECT id, feed_provider_id, property_name, property_slug, country_code, currency,
       coalesce(price * (SELECT max_by(r.rate, r.valid_from) FROM rates r
                         WHERE r.code = upper(regexp_replace(std.currency, '^[\t-\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t-\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'))
                           AND r.valid_from <= std.day), 0.0) AS usd_price,
       star_rating, review_score, published
FROM std
