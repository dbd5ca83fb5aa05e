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
SELECT CAST(source_a_rows AS BIGINT) AS source_a_rows, CAST(source_b_rows AS BIGINT) AS source_b_rows,
       CAST(post_join_rows AS BIGINT) AS post_join_rows, CAST(final_output_rows AS BIGINT) AS final_output_rows
FROM counts
