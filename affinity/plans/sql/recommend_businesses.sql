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
hist AS (SELECT user_id, business_id, avg(stars) AS stars FROM valid GROUP BY 1, 2),
edges AS (SELECT b1 AS b, b2 AS nb, sim FROM model UNION ALL SELECT b2, b1, sim FROM model),
ranked AS (
    SELECT h.user_id, e.b AS business_id, h.stars, e.sim,
           row_number() OVER (PARTITION BY h.user_id, e.b ORDER BY floor(e.sim * 1e9 + 0.5) DESC, e.nb) AS r
    FROM hist h JOIN edges e ON e.nb = h.business_id
),
scored AS (
    SELECT user_id, business_id, sum(sim * stars) / sum(sim) AS stars, sum(sim) AS weight
    FROM ranked WHERE r <= 10 GROUP BY 1, 2
),
lists AS (
    SELECT user_id, business_id, stars,
           row_number() OVER (PARTITION BY user_id ORDER BY floor(stars * 1e9 + 0.5) DESC,
                                                            floor(weight * 1e9 + 0.5) DESC, business_id)::INT AS rank
    FROM scored ANTI JOIN hist USING (user_id, business_id)
)
SELECT user_id, business_id, rank, stars FROM lists WHERE rank <= 10
