WITH valid AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY review_id ORDER BY ingested_at DESC) AS rn
        FROM reviews) c
    WHERE rn = 1 AND user_id IS NOT NULL AND business_id IS NOT NULL AND stars BETWEEN 1 AND 5
),
supported AS (
    SELECT * FROM valid
    WHERE business_id IN (SELECT business_id FROM valid GROUP BY business_id HAVING count(*) >= 3)
),
last AS (
    SELECT user_id, business_id, stars FROM (
        SELECT *, row_number() OVER (PARTITION BY user_id, business_id ORDER BY created_at DESC, stars DESC) AS r
        FROM supported) t
    WHERE r = 1
),
pairs AS (
    SELECT a.business_id AS b1, b.business_id AS b2, count(*)::DOUBLE AS n,
           sum(a.stars) AS sx, sum(b.stars) AS sy, sum(a.stars * b.stars) AS sxy,
           sum(a.stars * a.stars) AS sxx, sum(b.stars * b.stars) AS syy
    FROM last a JOIN last b ON a.user_id = b.user_id AND a.business_id < b.business_id
    GROUP BY 1, 2 HAVING count(*) >= 3
),
model AS (
    SELECT b1, b2, (n * sxy - sx * sy) / sqrt((n * sxx - sx * sx) * (n * syy - sy * sy)) AS sim
    FROM pairs
    WHERE n * sxy - sx * sy > 0 AND (n * sxx - sx * sx) * (n * syy - sy * sy) > 0
),
req AS (SELECT DISTINCT user_id, business_id FROM score_requests),
hist AS (SELECT user_id, business_id, avg(stars) AS stars FROM valid GROUP BY 1, 2),
edges AS (SELECT b1 AS b, b2 AS nb, sim FROM model UNION ALL SELECT b2, b1, sim FROM model),
cand AS (
    SELECT r.user_id, r.business_id, h.business_id AS neighbor, h.stars, e.sim
    FROM req r
    JOIN hist h ON h.user_id = r.user_id AND h.business_id <> r.business_id
    JOIN edges e ON e.b = r.business_id AND e.nb = h.business_id
),
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY user_id, business_id
                                 ORDER BY floor(sim * 1e9 + 0.5) DESC, neighbor) AS rank
    FROM cand
),
pred AS (
    SELECT user_id, business_id, sum(sim * stars) / sum(abs(sim)) AS stars
    FROM ranked WHERE rank <= 10 GROUP BY 1, 2 HAVING sum(sim * stars) / sum(abs(sim)) > 0
)
SELECT 'item' AS kind, q.request_id, q.user_id, q.business_id, p.stars
FROM score_requests q JOIN pred p USING (user_id, business_id)
