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
    SELECT endpoint_id,
           CASE WHEN json_type(e, '$.id') IN ('UBIGINT', 'BIGINT') THEN CAST(json_extract(e, '$.id') AS BIGINT) END AS id
    FROM el
),
tot AS (SELECT endpoint_id, max(total) AS declared_total FROM p WHERE status = 200 GROUP BY endpoint_id),
d AS (SELECT endpoint_id, count(DISTINCT id) AS distinct_ids FROM ids WHERE id IS NOT NULL GROUP BY endpoint_id)
SELECT tot.endpoint_id, CAST(tot.declared_total AS BIGINT) AS declared_total,
       CAST(coalesce(d.distinct_ids, 0) AS BIGINT) AS distinct_ids,
       CASE WHEN tot.declared_total > 0 THEN coalesce(d.distinct_ids, 0) / tot.declared_total END AS coverage
FROM tot LEFT JOIN d ON tot.endpoint_id = d.endpoint_id
