-- Mean score per listing over the 30 days up to each day with reviews.
WITH e AS (
  SELECT id AS source_id, unnest(reviews) AS r FROM reviews WHERE id IS NOT NULL
), s AS (
  SELECT source_id, CAST(r.posted_at AS DATE) AS day, r.score AS score
  FROM e WHERE r.score IS NOT NULL AND r.posted_at IS NOT NULL
), d AS (
  SELECT source_id, day, count(*) AS n, sum(score) AS total FROM s GROUP BY ALL
)
SELECT a.source_id, a.day, CAST(sum(b.n) AS BIGINT) AS scored, sum(b.total) / sum(b.n) AS review_score
FROM d a JOIN d b ON a.source_id = b.source_id AND b.day BETWEEN a.day - 29 AND a.day
GROUP BY a.source_id, a.day
