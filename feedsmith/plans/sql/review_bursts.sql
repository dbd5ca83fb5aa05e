WITH elements AS (
    SELECT id AS source_id, received_at, unnest(reviews) AS e
    FROM (SELECT DISTINCT * FROM reviews) WHERE id IS NOT NULL
),
used AS (
    SELECT source_id, e.posted_at AS t, e.score AS score
    FROM elements WHERE e.posted_at >= received_at - INTERVAL 14 DAYS
),
starts AS (
    SELECT *, coalesce(t > lag(t) OVER (PARTITION BY source_id ORDER BY t) + INTERVAL 6 HOURS, true) AS first
    FROM used
),
runs AS (
    SELECT *, sum(first::INT) OVER (PARTITION BY source_id ORDER BY t) AS run FROM starts
)
SELECT source_id, min(t) AS burst_start, max(t) AS burst_end, count(*) AS reviews, count(score) AS scored,
       avg(score) AS review_score
FROM runs GROUP BY source_id, run HAVING count(*) >= 5
