WITH l AS (
    SELECT *, trim(body, chr(32) || chr(9) || chr(10) || chr(13)) AS t FROM api_responses LEFT JOIN endpoints USING (endpoint_id)
),
v AS (
    SELECT *,
           coalesce(CASE WHEN json_valid(t) AND NOT regexp_matches(t, ',[ \t\r\n]*[\]}]') THEN json_type(t) = 'OBJECT' END, false) AS ok
    FROM l
),
seen AS (
    SELECT endpoint_id, url, status, fetched_at, response_id,
           regexp_extract(url, '^(.*?[?&]skip=)([0-9]+)(.*)$', 1) AS head,
           regexp_extract(url, '^(.*?[?&]skip=)([0-9]+)(.*)$', 3) AS tail,
           coalesce(CASE WHEN ok AND status = 200 THEN json_type(t, '$.' || list_field) = 'ARRAY' END, false) AS usable,
           CASE WHEN usable AND json_type(t, '$.total') IN ('UBIGINT', 'BIGINT') THEN CAST(json_extract(t, '$.total') AS BIGINT) END AS total
    FROM v
),
series AS (
    SELECT endpoint_id, head, tail, max(total) AS total,
           CAST(regexp_extract(head || tail, '[?&]limit=([0-9]+)', 1) AS BIGINT) AS size
    FROM seen GROUP BY endpoint_id, head, tail HAVING max(total) > 0
),
expected AS (
    SELECT endpoint_id, head || skip || tail AS url, skip
    FROM (SELECT *, unnest(range(0, total, size)) AS skip FROM series)
),
pages AS (
    SELECT endpoint_id, url, count(*) AS attempts, bool_or(usable) AS covered,
           first(status ORDER BY fetched_at DESC, response_id DESC) AS last_status
    FROM seen GROUP BY endpoint_id, url
)
SELECT e.endpoint_id, e.url, e.skip, coalesce(p.attempts, 0) AS attempts, p.last_status
FROM expected e LEFT JOIN pages p ON e.endpoint_id = p.endpoint_id AND e.url = p.url
WHERE p.covered IS NOT TRUE
