WITH valid AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY review_id ORDER BY ingested_at DESC) AS rn
        FROM reviews) c
    WHERE rn = 1 AND user_id IS NOT NULL AND business_id IS NOT NULL AND stars BETWEEN 1 AND 5
),
last AS (
    SELECT user_id, business_id, stars FROM (
        SELECT *, row_number() OVER (PARTITION BY user_id, business_id ORDER BY created_at DESC, stars DESC) AS r
        FROM valid) t
    WHERE r = 1
),
placed AS (SELECT *, row_number() OVER (PARTITION BY business_id ORDER BY user_id) - 1 AS place FROM last)
SELECT business_id, (place // 1000)::INT AS chunk, list(row(user_id, stars) ORDER BY place) AS ratings
FROM placed GROUP BY ALL
