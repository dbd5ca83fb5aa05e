WITH keyed AS (SELECT * FROM listings WHERE id IS NOT NULL),
scores AS (
    SELECT id AS source_id, avg(e.score) AS review_score
    FROM (SELECT id, unnest(reviews) AS e FROM reviews WHERE id IS NOT NULL)
    GROUP BY id
)
SELECT k.id AS source_id, k.received_at, s.review_score
FROM keyed k LEFT JOIN scores s ON k.id = s.source_id
