WITH r AS (
    SELECT endpoint_id, status, (coalesce(CASE WHEN json_valid(body) THEN json_type(body) = 'OBJECT' END, false)) AS valid FROM api_responses
)
SELECT e.endpoint_id, e.name,
       CAST(count(r.endpoint_id) AS BIGINT) AS requests,
       CAST(count(*) FILTER (WHERE r.status BETWEEN 200 AND 299 AND r.valid) AS BIGINT) AS ok,
       CAST(count(*) FILTER (WHERE r.status BETWEEN 200 AND 299 AND NOT coalesce(r.valid, false)) AS BIGINT) AS bad_body,
       CAST(count(*) FILTER (WHERE r.status IS NOT NULL AND NOT r.status BETWEEN 200 AND 299) AS BIGINT) AS http_errors,
       CAST(count(*) FILTER (WHERE r.endpoint_id IS NOT NULL AND r.status IS NULL) AS BIGINT) AS timeouts
FROM endpoints e LEFT JOIN r ON e.endpoint_id = r.endpoint_id
GROUP BY e.endpoint_id, e.name
