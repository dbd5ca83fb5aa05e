WITH r AS (SELECT id, count(*) AS records FROM reviews WHERE id IS NOT NULL GROUP BY id),
s AS (SELECT id, count(e['score']) AS scored, sum(e['score']) AS score_sum
      FROM (SELECT id, unnest(reviews) AS e FROM reviews WHERE id IS NOT NULL) GROUP BY id)
SELECT r.id AS source_id, CAST(r.records AS BIGINT) AS records, CAST(coalesce(s.scored, 0) AS BIGINT) AS scored,
       CAST(s.score_sum AS DOUBLE) AS score_sum,
       CASE WHEN coalesce(s.scored, 0) > 0 THEN s.score_sum / s.scored END AS review_score
FROM r LEFT JOIN s ON r.id = s.id
