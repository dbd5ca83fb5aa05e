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
rec AS (
    SELECT response_id, fetched_at, pos,
           CASE WHEN json_type(e, '$.id') IN ('UBIGINT', 'BIGINT') THEN CAST(json_extract(e, '$.id') AS BIGINT) END AS id,
       CASE WHEN json_type(e, '$.title') = 'VARCHAR' THEN json_extract_string(e, '$.title') END AS title,
       CASE WHEN json_type(e, '$.brand') = 'VARCHAR' THEN json_extract_string(e, '$.brand') END AS brand,
       CASE WHEN json_type(e, '$.category') = 'VARCHAR' THEN json_extract_string(e, '$.category') END AS category,
       CASE WHEN json_type(e, '$.price') IN ('UBIGINT', 'BIGINT', 'DOUBLE') THEN CAST(json_extract(e, '$.price') AS DOUBLE)
            WHEN json_type(e, '$.price') = 'VARCHAR' AND regexp_full_match(json_extract_string(e, '$.price'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
                 THEN TRY_CAST(json_extract_string(e, '$.price') AS DOUBLE) END AS price
    FROM el
),
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY id ORDER BY fetched_at DESC, response_id DESC, pos ASC) AS rn,
           count(*) OVER (PARTITION BY id) AS seen
    FROM rec WHERE id IS NOT NULL
),
cat AS (
    SELECT id, title, brand, category, price, fetched_at, response_id, CAST(seen AS BIGINT) AS seen FROM ranked WHERE rn = 1
)
SELECT * FROM cat
