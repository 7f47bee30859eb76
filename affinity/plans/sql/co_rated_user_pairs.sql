WITH valid AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY review_id ORDER BY ingested_at DESC) AS rn
        FROM reviews) c
    WHERE rn = 1 AND user_id IS NOT NULL AND business_id IS NOT NULL AND stars BETWEEN 1 AND 5
),
kept AS (
    SELECT * FROM valid
    WHERE user_id IN (SELECT user_id FROM valid GROUP BY user_id HAVING count(*) >= 3)
),
last AS (
    SELECT user_id, business_id, stars FROM (
        SELECT *, row_number() OVER (PARTITION BY user_id, business_id ORDER BY created_at DESC, stars DESC) AS r
        FROM kept) t
    WHERE r = 1
),
sizes AS (SELECT user_id, count(*) AS s FROM last GROUP BY user_id),
pairs AS (
    SELECT a.user_id AS u1, b.user_id AS u2, count(*)::DOUBLE AS n,
           sum(a.stars) AS sx, sum(b.stars) AS sy, sum(a.stars * b.stars) AS sxy,
           sum(a.stars * a.stars) AS sxx, sum(b.stars * b.stars) AS syy
    FROM last a JOIN last b ON a.business_id = b.business_id AND a.user_id < b.user_id
    GROUP BY 1, 2 HAVING count(*) >= 3
),
scored AS (
    SELECT p.*, p.n / (s1.s + s2.s - p.n) AS jaccard,
           (n * sxy - sx * sy) AS num, (n * sxx - sx * sx) * (n * syy - sy * sy) AS den2
    FROM pairs p JOIN sizes s1 ON s1.user_id = p.u1 JOIN sizes s2 ON s2.user_id = p.u2
),
umodel AS (
    SELECT u1, u2, num / sqrt(den2) AS sim FROM scored WHERE num > 0 AND den2 > 0 AND jaccard >= 1e-2
)
SELECT u1, u2, n::BIGINT AS n, jaccard FROM scored WHERE jaccard >= 1e-2
