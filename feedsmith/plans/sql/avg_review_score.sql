SELECT source_id, avg(e['score']) AS review_score
FROM (SELECT id AS source_id, unnest(CASE WHEN len(reviews) > 0 THEN reviews
                   ELSE [NULL::STRUCT(score DOUBLE, posted_at TIMESTAMP WITH TIME ZONE)] END) AS e FROM reviews)
GROUP BY source_id
