WITH p AS (
    SELECT id, trim(coalesce(name['en-us'], name['de'], name['fr'], name['es']), ' ') AS n0,
           trim(description['trader']['address']['city'], ' ') AS c0
    FROM listings
)
SELECT id AS source_id, CASE WHEN n0 IS NULL AND c0 IS NULL THEN NULL
            WHEN n0 IS NULL THEN c0
            WHEN c0 IS NULL THEN n0
            ELSE n0 || ' ' || c0 END AS property_name
FROM p
