WITH scores_earlier AS (
    SELECT id AS source_id, avg(e.score) AS review_score
    FROM (SELECT id, unnest(reviews) AS e FROM reviews WHERE id IS NOT NULL AND received_at < TIMESTAMPTZ '2026-03-01 00:00:00+00')
    GROUP BY id
),
parts_earlier AS (
    SELECT k.*, s.review_score AS score,
           trim(coalesce(k.name['en-us'], k.name['de'], k.name['fr'], k.name['es']), ' ') AS n0,
           trim(k.description['trader']['address']['city'], ' ') AS c0
    FROM listings k LEFT JOIN scores_earlier s ON k.id = s.source_id
    WHERE k.id IS NOT NULL AND received_at < TIMESTAMPTZ '2026-03-01 00:00:00+00'
),
named_earlier AS (
    SELECT *,
           CASE WHEN n0 IS NULL AND c0 IS NULL THEN NULL
                WHEN n0 IS NULL THEN c0
                WHEN c0 IS NULL THEN n0
                ELSE n0 || ' ' || c0 END AS pname
    FROM parts_earlier
),
std_earlier AS (
    SELECT 'GEN-' || id AS id,
           id AS feed_provider_id,
           pname AS property_name,
           trim(regexp_replace(lower(replace(pname, 'İ', 'i' || chr(775))), '[^a-z0-9]+', '-', 'g'), '-') AS property_slug,
           upper(coalesce(location['country'], description['trader']['address']['country'])) AS country_code,
           coalesce(currency, 'USD') AS currency,
           CAST(0.0 AS DOUBLE) AS usd_price,
           CAST(coalesce(rating['stars'], 0.0) AS DOUBLE) AS star_rating,
           CAST(score AS DOUBLE) AS review_score,
           true AS published, received_at
    FROM named_earlier
),
earlier AS (
    SELECT * EXCLUDE (received_at) FROM std_earlier
    QUALIFY row_number() OVER (
        PARTITION BY id ORDER BY received_at DESC, property_name DESC NULLS LAST, property_slug DESC NULLS LAST,
        country_code DESC NULLS LAST, currency DESC, star_rating DESC) = 1
),
scores_later AS (
    SELECT id AS source_id, avg(e.score) AS review_score
    FROM (SELECT id, unnest(reviews) AS e FROM reviews WHERE id IS NOT NULL)
    GROUP BY id
),
parts_later AS (
    SELECT k.*, s.review_score AS score,
           trim(coalesce(k.name['en-us'], k.name['de'], k.name['fr'], k.name['es']), ' ') AS n0,
           trim(k.description['trader']['address']['city'], ' ') AS c0
    FROM listings k LEFT JOIN scores_later s ON k.id = s.source_id
    WHERE k.id IS NOT NULL
),
named_later AS (
    SELECT *,
           CASE WHEN n0 IS NULL AND c0 IS NULL THEN NULL
                WHEN n0 IS NULL THEN c0
                WHEN c0 IS NULL THEN n0
                ELSE n0 || ' ' || c0 END AS pname
    FROM parts_later
),
std_later AS (
    SELECT 'GEN-' || id AS id,
           id AS feed_provider_id,
           pname AS property_name,
           trim(regexp_replace(lower(replace(pname, 'İ', 'i' || chr(775))), '[^a-z0-9]+', '-', 'g'), '-') AS property_slug,
           upper(coalesce(location['country'], description['trader']['address']['country'])) AS country_code,
           coalesce(currency, 'USD') AS currency,
           CAST(0.0 AS DOUBLE) AS usd_price,
           CAST(coalesce(rating['stars'], 0.0) AS DOUBLE) AS star_rating,
           CAST(score AS DOUBLE) AS review_score,
           true AS published, received_at
    FROM named_later
),
later AS (
    SELECT * EXCLUDE (received_at) FROM std_later
    QUALIFY row_number() OVER (
        PARTITION BY id ORDER BY received_at DESC, property_name DESC NULLS LAST, property_slug DESC NULLS LAST,
        country_code DESC NULLS LAST, currency DESC, star_rating DESC) = 1
)
SELECT CASE WHEN e.id IS NULL THEN 'insert' ELSE 'update' END AS change, l.*
FROM later l LEFT JOIN earlier e ON l.id = e.id
WHERE e.id IS NULL
   OR (l.property_name, l.property_slug, l.country_code, l.currency, l.star_rating)
      IS DISTINCT FROM (e.property_name, e.property_slug, e.country_code, e.currency, e.star_rating)
   OR (l.review_score IS DISTINCT FROM e.review_score
       AND NOT coalesce(abs(l.review_score - e.review_score) <= 1e-9 * abs(e.review_score), false))
