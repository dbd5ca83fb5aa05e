WITH t AS (
    SELECT id AS source_id, CAST(count(e['score']) AS BIGINT) AS scored, avg(e['score']) AS review_score
    FROM (SELECT id, unnest(reviews) AS e FROM reviews WHERE id IS NOT NULL)
    GROUP BY id
    HAVING count(e['score']) > 0
),
r AS (SELECT *, rank() OVER (ORDER BY scored DESC) AS rnk FROM t)
SELECT source_id, scored, review_score, CAST(rnk AS INTEGER) AS rank FROM r WHERE rnk <= 100
