WITH l AS (
    SELECT *, trim(body, chr(32) || chr(9) || chr(10) || chr(13)) AS t FROM feed_lines
),
v AS (
    SELECT *,
           coalesce(CASE WHEN json_valid(t) AND NOT regexp_matches(t, ',[ \t\r\n]*[\]}]') THEN json_type(t) = 'OBJECT' END, false) AS ok
    FROM l
)
SELECT line_id, CASE WHEN json_type(t, '$.id') = 'VARCHAR' THEN json_extract_string(t, '$.id') WHEN json_type(t, '$.id') IN ('UBIGINT', 'BIGINT', 'DOUBLE') THEN CAST(json_extract(t, '$.id') AS VARCHAR) END AS source_id,
       CASE WHEN json_type(t, '$.name."en-us"') = 'VARCHAR' THEN json_extract_string(t, '$.name."en-us"') END AS name_en_us,
       CASE WHEN json_type(t, '$.name.de') = 'VARCHAR' THEN json_extract_string(t, '$.name.de') END AS name_de,
       CASE WHEN json_type(t, '$.name.fr') = 'VARCHAR' THEN json_extract_string(t, '$.name.fr') END AS name_fr,
       CASE WHEN json_type(t, '$.name.es') = 'VARCHAR' THEN json_extract_string(t, '$.name.es') END AS name_es,
       CASE WHEN json_type(t, '$.description.trader.address.city') = 'VARCHAR' THEN json_extract_string(t, '$.description.trader.address.city') END AS city,
       CASE WHEN json_type(t, '$.description.trader.address.country') = 'VARCHAR' THEN json_extract_string(t, '$.description.trader.address.country') END AS trader_country,
       CASE WHEN json_type(t, '$.location.country') = 'VARCHAR' THEN json_extract_string(t, '$.location.country') END AS location_country,
       CASE WHEN json_type(t, '$.currency') = 'VARCHAR' THEN json_extract_string(t, '$.currency') END AS currency,
       CASE WHEN json_type(t, '$.rating.stars') IN ('UBIGINT', 'BIGINT', 'DOUBLE') THEN CAST(json_extract(t, '$.rating.stars') AS DOUBLE) WHEN json_type(t, '$.rating.stars') = 'VARCHAR' AND regexp_full_match(json_extract_string(t, '$.rating.stars'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(json_extract_string(t, '$.rating.stars') AS DOUBLE) END AS stars,
       CASE WHEN json_type(t, '$.price') IN ('UBIGINT', 'BIGINT', 'DOUBLE') THEN CAST(json_extract(t, '$.price') AS DOUBLE) WHEN json_type(t, '$.price') = 'VARCHAR' AND regexp_full_match(json_extract_string(t, '$.price'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(json_extract_string(t, '$.price') AS DOUBLE) END AS price
FROM v WHERE ok AND feed = 'property'
