WITH l AS (
    SELECT *, trim(body, chr(32) || chr(9) || chr(10) || chr(13)) AS t FROM feed_lines
),
v AS (
    SELECT *,
           coalesce(CASE WHEN json_valid(t) AND NOT regexp_matches(t, ',[ \t\r\n]*[\]}]') THEN json_type(t) = 'OBJECT' END, false) AS ok
    FROM l
),
pl AS (
    SELECT CASE WHEN json_type(t, '$.id') = 'VARCHAR' THEN json_extract_string(t, '$.id') WHEN json_type(t, '$.id') IN ('UBIGINT', 'BIGINT', 'DOUBLE') THEN CAST(json_extract(t, '$.id') AS VARCHAR) END AS id,
           {'en-us': json_extract_string(t, '$.name."en-us"'), 'de': json_extract_string(t, '$.name.de'), 'fr': json_extract_string(t, '$.name.fr'), 'es': json_extract_string(t, '$.name.es')} AS name,
           {'trader': {'address': {'city': json_extract_string(t, '$.description.trader.address.city'), 'country': json_extract_string(t, '$.description.trader.address.country')}}} AS description,
           {'country': json_extract_string(t, '$.location.country')} AS location,
           json_extract_string(t, '$.currency') AS currency,
           {'stars': CASE WHEN json_type(t, '$.rating.stars') IN ('UBIGINT', 'BIGINT', 'DOUBLE') THEN CAST(json_extract(t, '$.rating.stars') AS DOUBLE) WHEN json_type(t, '$.rating.stars') = 'VARCHAR' AND regexp_full_match(json_extract_string(t, '$.rating.stars'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(json_extract_string(t, '$.rating.stars') AS DOUBLE) END} AS rating,
           CASE WHEN json_type(t, '$.price') IN ('UBIGINT', 'BIGINT', 'DOUBLE') THEN CAST(json_extract(t, '$.price') AS DOUBLE) WHEN json_type(t, '$.price') = 'VARCHAR' AND regexp_full_match(json_extract_string(t, '$.price'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(json_extract_string(t, '$.price') AS DOUBLE) END AS price
    FROM v WHERE ok AND feed = 'property'
),
rl AS (
    SELECT CASE WHEN json_type(t, '$.id') = 'VARCHAR' THEN json_extract_string(t, '$.id') WHEN json_type(t, '$.id') IN ('UBIGINT', 'BIGINT', 'DOUBLE') THEN CAST(json_extract(t, '$.id') AS VARCHAR) END AS id,
           list_transform(CASE WHEN json_type(t, '$.reviews') = 'ARRAY' THEN json_extract(t, '$.reviews[*]') END,
                          lambda e: {'score': CASE WHEN json_type(e, '$.score') IN ('UBIGINT', 'BIGINT', 'DOUBLE') THEN CAST(json_extract(e, '$.score') AS DOUBLE) WHEN json_type(e, '$.score') = 'VARCHAR' AND regexp_full_match(json_extract_string(e, '$.score'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(json_extract_string(e, '$.score') AS DOUBLE) END}) AS reviews
    FROM v WHERE ok AND feed = 'review'
),
keyed AS (SELECT * FROM pl WHERE id IS NOT NULL),
scores AS (
    SELECT id AS source_id, avg(e.score) AS review_score
    FROM (SELECT id, unnest(reviews) AS e FROM rl WHERE id IS NOT NULL)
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
SELECT * FROM std ORDER BY id
