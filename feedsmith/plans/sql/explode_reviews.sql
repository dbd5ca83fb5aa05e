SELECT source_id, e['score'] AS score, e['posted_at'] AS posted_at, received_at
FROM (SELECT id AS source_id, received_at, unnest(CASE WHEN len(reviews) > 0 THEN reviews
                   ELSE [NULL::STRUCT(score DOUBLE, posted_at TIMESTAMP WITH TIME ZONE)] END) AS e FROM reviews)
