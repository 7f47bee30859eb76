-- Trains on the rows known at the beginning of each year, all years side by side.
WITH years AS (SELECT DISTINCT year(created_at) AS y FROM reviews),
known AS (
    SELECT y, r.*, row_number() OVER (PARTITION BY y, review_id ORDER BY ingested_at DESC) AS rn
    FROM years JOIN reviews r ON r.ingested_at < make_timestamp(y, 1, 1, 0, 0, 0.0)
),
valid AS (
    SELECT * FROM known WHERE rn = 1 AND user_id IS NOT NULL AND business_id IS NOT NULL AND stars BETWEEN 1 AND 5
),
last AS (
    SELECT y, user_id, business_id, stars FROM (
        SELECT *, row_number() OVER (PARTITION BY y, user_id, business_id ORDER BY created_at DESC, stars DESC) AS r FROM valid) t
    WHERE r = 1
),
pairs AS (
    SELECT a.y, a.business_id AS b1, b.business_id AS b2, count(*)::DOUBLE AS n,
           sum(a.stars) AS sx, sum(b.stars) AS sy, sum(a.stars * b.stars) AS sxy,
           sum(a.stars * a.stars) AS sxx, sum(b.stars * b.stars) AS syy
    FROM last a JOIN last b ON a.y = b.y AND a.user_id = b.user_id AND a.business_id < b.business_id
    GROUP BY ALL HAVING count(*) >= 3
),
model AS (
    SELECT y, b1, b2, (n * sxy - sx * sy) / sqrt((n * sxx - sx * sx) * (n * syy - sy * sy)) AS sim
    FROM pairs
    WHERE n * sxy - sx * sy > 0 AND (n * sxx - sx * sx) * (n * syy - sy * sy) > 0
),
edges AS (SELECT y, b1 AS b, b2 AS nb, sim FROM model UNION ALL SELECT y, b2, b1, sim FROM model),
hist AS (SELECT y, user_id, business_id, avg(stars) AS stars FROM valid GROUP BY ALL),
means AS (SELECT y, avg(stars) AS mean FROM valid GROUP BY y),
newest AS (SELECT *, row_number() OVER (PARTITION BY review_id ORDER BY ingested_at DESC) AS rn FROM reviews),
tests AS (
    SELECT year(created_at) AS y, user_id, business_id, stars
    FROM newest n
    WHERE rn = 1 AND user_id IS NOT NULL AND business_id IS NOT NULL AND stars BETWEEN 1 AND 5
      AND NOT EXISTS (SELECT 1 FROM known k WHERE k.y = year(n.created_at) AND k.review_id = n.review_id)
),
ranked AS (
    SELECT t.y, t.user_id, t.business_id, h.stars, e.sim,
           row_number() OVER (PARTITION BY t.y, t.user_id, t.business_id ORDER BY floor(e.sim * 1e9 + 0.5) DESC, e.nb) AS r
    FROM (SELECT DISTINCT y, user_id, business_id FROM tests) t
    JOIN hist h ON h.y = t.y AND h.user_id = t.user_id AND h.business_id <> t.business_id
    JOIN edges e ON e.y = t.y AND e.b = t.business_id AND e.nb = h.business_id
),
pred AS (SELECT y, user_id, business_id, sum(sim * stars) / sum(sim) AS p FROM ranked WHERE r <= 10 GROUP BY ALL)
SELECT y::INT AS year, count(*) AS n, count(p) AS n_matched,
       sqrt(avg((stars - coalesce(p, 0)) ** 2)) AS rmse_missing_zero,
       sqrt(avg((stars - p) ** 2)) AS rmse_matched,
       sqrt(avg(CASE WHEN p IS NOT NULL THEN (stars - mean) ** 2 END)) AS rmse_known_mean
FROM tests LEFT JOIN pred USING (y, user_id, business_id) LEFT JOIN means USING (y)
GROUP BY y
