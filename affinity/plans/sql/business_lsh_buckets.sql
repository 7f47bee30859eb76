WITH valid AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY review_id ORDER BY ingested_at DESC) AS rn
        FROM reviews) c
    WHERE rn = 1 AND user_id IS NOT NULL AND business_id IS NOT NULL AND stars BETWEEN 1 AND 5
),
coef AS (
    SELECT k::INT AS k,
           1 + ('0x' || substr(md5('a:42:' || k), 1, 8))::BIGINT % 1000000008 AS a,
           ('0x' || substr(md5('b:42:' || k), 1, 8))::BIGINT % 1000000009 AS b
    FROM range(70) t(k)
),
members AS (SELECT DISTINCT business_id, ('0x' || substr(md5(user_id), 1, 8))::BIGINT AS x FROM valid)
SELECT business_id, k AS band, min((a * x + b) % 1000000009)::VARCHAR AS bucket FROM members, coef GROUP BY 1, 2
