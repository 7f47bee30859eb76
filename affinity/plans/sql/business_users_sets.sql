WITH valid AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY review_id ORDER BY ingested_at DESC) AS rn
        FROM reviews) c
    WHERE rn = 1 AND user_id IS NOT NULL AND business_id IS NOT NULL AND stars BETWEEN 1 AND 5
)
SELECT business_id, list_sort(list(DISTINCT user_id)) AS users, count(DISTINCT user_id) AS size
FROM valid GROUP BY business_id
