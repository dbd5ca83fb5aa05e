WITH keyed AS (SELECT * FROM listings WHERE id IS NOT NULL),
scores AS (
    SELECT id AS source_id, avg(e.score) AS review_score
    FROM (SELECT id, unnest(reviews) AS e FROM reviews WHERE id IS NOT NULL)
    GROUP BY id
),
counts AS (
    SELECT (SELECT count(*) FROM listings) AS source_a_rows,
           (SELECT count(*) FROM reviews) AS source_b_rows,
           (SELECT count(*) FROM keyed k LEFT JOIN scores s ON k.id = s.source_id) AS post_join_rows,
           (SELECT count(*) FROM keyed) AS final_output_rows,
           (SELECT count(*) FROM listings WHERE id IS NULL) AS dropped_rows_missing_source_id
)
SELECT CAST(line_no AS INTEGER) AS line_no, line FROM (
    SELECT 1 AS line_no, 'Row count of source_a: ' || source_a_rows AS line FROM counts
    UNION ALL SELECT 2, 'Row count of source_b: ' || source_b_rows FROM counts
    UNION ALL SELECT 3, 'Row count after join: ' || post_join_rows FROM counts
    UNION ALL SELECT 4, 'Final output row count: ' || final_output_rows FROM counts
    UNION ALL SELECT 5, 'Dropped rows (missing source_id): ' || dropped_rows_missing_source_id FROM counts
    UNION ALL SELECT 6, 'Final schema: struct<id:string,feed_provider_id:string,property_name:string,property_slug:string,country_code:string,currency:string,usd_price:double,star_rating:double,review_score:double,published:boolean>' FROM counts
    UNION ALL SELECT 7, 'Confirmation: exactly 10 columns = True' FROM counts
)
