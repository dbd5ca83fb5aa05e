WITH l AS (
    SELECT *, trim(body, chr(32) || chr(9) || chr(10) || chr(13)) AS t FROM feed_lines
),
v AS (
    SELECT *,
           coalesce(CASE WHEN json_valid(t) AND NOT regexp_matches(t, ',[ \t\r\n]*[\]}]') THEN json_type(t) = 'OBJECT' END, false) AS ok
    FROM l
),
found AS (
    SELECT file_name, count(*) AS found_lines, count(*) FILTER (NOT ok) AS unreadable_lines,
           count(*) FILTER (CASE WHEN ok AND feed = 'property' THEN json_type(t, '$.id') IN ('VARCHAR', 'UBIGINT', 'BIGINT', 'DOUBLE') END) AS rows
    FROM v GROUP BY file_name
),
declared AS (
    SELECT file_name, line_count FROM feed_files WHERE stored_at IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY file_name ORDER BY stored_at DESC, landing_id DESC) = 1
),
names AS (SELECT file_name FROM feed_lines UNION SELECT file_name FROM feed_files),
states AS (
    SELECT n.file_name, d.line_count AS declared_lines, coalesce(f.found_lines, 0) AS found_lines,
           coalesce(f.unreadable_lines, 0) AS unreadable_lines, coalesce(f.rows, 0) AS rows
    FROM names n LEFT JOIN found f USING (file_name) LEFT JOIN declared d USING (file_name)
)
SELECT file_name, declared_lines, found_lines, unreadable_lines,
       CASE WHEN declared_lines IS NULL THEN 'undeclared' WHEN found_lines < declared_lines THEN 'short'
            WHEN found_lines > declared_lines THEN 'long' ELSE 'loaded' END AS outcome,
       CASE WHEN found_lines = declared_lines THEN rows ELSE 0 END AS standardized_rows
FROM states
