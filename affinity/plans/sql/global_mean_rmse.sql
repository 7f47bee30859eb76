WITH valid AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY review_id ORDER BY ingested_at DESC) AS rn
        FROM reviews) c
    WHERE rn = 1 AND user_id IS NOT NULL AND business_id IS NOT NULL AND stars BETWEEN 1 AND 5
),
m AS (SELECT avg(stars) AS mean_stars FROM valid)
SELECT m.mean_stars, count(h.stars) AS n, sqrt(avg((h.stars - m.mean_stars) ^ 2)) AS rmse,
       max(abs(h.stars - m.mean_stars)) AS max_abs_error
FROM m LEFT JOIN heldout_ratings h ON true GROUP BY m.mean_stars
