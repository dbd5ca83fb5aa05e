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
)
SELECT response_id, url AS api_url, products_rows, total, products_keys, CAST(least(products_rows, 3) AS INTEGER) AS preview_count
FROM p WHERE status = 200
