WITH valid AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY review_id ORDER BY ingested_at DESC) AS rn
        FROM reviews) c
    WHERE rn = 1 AND user_id IS NOT NULL AND business_id IS NOT NULL AND stars BETWEEN 1 AND 5
),
stats AS (SELECT user_id, sum(stars) AS total, count(*) AS n FROM valid GROUP BY user_id)
SELECT t.user_id, t.business_id, t.stars,
       CASE WHEN s.n > 1 THEN t.stars - (s.total - t.stars) / (s.n - 1) ELSE t.stars END AS deviation
FROM (SELECT DISTINCT user_id, business_id, stars FROM valid) t JOIN stats s USING (user_id)
