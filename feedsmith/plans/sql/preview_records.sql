WITH v AS (
    SELECT r.*, e.list_field, '$.' || e.list_field AS lp
    FROM api_responses r LEFT JOIN endpoints e ON r.endpoint_id = e.endpoint_id
    WHERE coalesce(CASE WHEN json_valid(r.body) THEN json_type(r.body) = 'OBJECT' END, false)
),
p AS (
    SELECT *,
           CAST(CASE WHEN json_type(body, lp) = 'ARRAY' THEN json_array_length(body, lp) ELSE 0 END AS INTEGER) AS products_rows,
           CASE WHEN json_type(body, '$.total') IN ('UBIGINT', 'BIGINT') THEN CAST(json_extract(body, '$.total') AS BIGINT) END AS total,
           CASE WHEN json_type(body, lp || '[0]') = 'OBJECT' THEN json_keys(body, lp || '[0]') ELSE CAST([] AS VARCHAR[]) END AS products_keys
    FROM v
),
el AS (
    SELECT response_id, endpoint_id, fetched_at, CAST(i - 1 AS INTEGER) AS pos, json_extract(body, lp || '[' || (i - 1) || ']') AS e
    FROM p, range(1, products_rows + 1) AS t(i)
    WHERE status = 200
),
ids AS (
    SELECT response_id, pos,
           CASE WHEN json_type(e, '$.id') IN ('UBIGINT', 'BIGINT') THEN CAST(json_extract(e, '$.id') AS BIGINT) END AS id
    FROM el WHERE pos < 3
)
SELECT p.response_id,
       CAST(count(ids.pos) AS INTEGER) AS preview_count,
       coalesce(list(ids.id ORDER BY ids.pos) FILTER (WHERE ids.pos IS NOT NULL), CAST([] AS BIGINT[])) AS preview_ids
FROM p LEFT JOIN ids ON p.response_id = ids.response_id
WHERE p.status = 200
GROUP BY p.response_id
