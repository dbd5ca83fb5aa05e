WITH l AS (
    SELECT *, trim(body, chr(32) || chr(9) || chr(10) || chr(13)) AS t FROM feed_lines
),
v AS (
    SELECT *,
           coalesce(CASE WHEN json_valid(t) AND NOT regexp_matches(t, ',[ \t\r\n]*[\]}]') THEN json_type(t) = 'OBJECT' END, false) AS ok
    FROM l
)
SELECT line_id, feed, file_name, line_no,
       CASE WHEN body IS NULL THEN 'null' WHEN t = '' THEN 'empty' ELSE 'malformed' END AS reason,
       body
FROM v WHERE NOT ok
