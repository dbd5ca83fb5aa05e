WITH v AS (
    SELECT id, received_at, count(*) AS n
    FROM listings WHERE id IS NOT NULL
    GROUP BY id, name, description, location, currency, rating, price, received_at
)
SELECT id AS source_id, CAST(sum(n) AS BIGINT) AS records, CAST(count(*) AS BIGINT) AS versions,
       min(received_at) AS first_received_at, max(received_at) AS last_received_at
FROM v GROUP BY id HAVING sum(n) > 1
