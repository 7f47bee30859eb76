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
members AS (
    SELECT DISTINCT user_id, ('0x' || substr(md5(business_id), 1, 8))::BIGINT AS x FROM valid
    WHERE user_id IN (SELECT user_id FROM valid GROUP BY user_id HAVING count(*) >= 3)
),
sig AS (SELECT user_id, k, min((a * x + b) % 1000000009) AS h FROM members, coef GROUP BY 1, 2)
SELECT a.user_id AS u1, b.user_id AS u2, count(*) AS n_bands
FROM sig a JOIN sig b ON a.k = b.k AND a.h = b.h AND a.user_id < b.user_id
GROUP BY 1, 2
