SELECT 'global_mean' AS method, count(*) AS n, count(*) FILTER (WHERE matched) AS n_matched,
       sqrt(avg(error * error)) AS rmse_missing_zero,
       sqrt(avg(error * error) FILTER (WHERE matched)) AS rmse_matched
FROM (
    WITH valid AS (
        SELECT * EXCLUDE (rn) FROM (
            SELECT *, row_number() OVER (PARTITION BY review_id ORDER BY ingested_at DESC) AS rn
            FROM reviews) c
        WHERE rn = 1 AND user_id IS NOT NULL AND business_id IS NOT NULL AND stars BETWEEN 1 AND 5
    ),
    m AS (SELECT avg(stars) AS mean_stars FROM valid)
    SELECT h.*, m.mean_stars AS predicted, true AS matched, h.stars - m.mean_stars AS error
    FROM heldout_ratings h CROSS JOIN m
) e
UNION ALL
SELECT 'item_cf' AS method, count(*) AS n, count(*) FILTER (WHERE matched) AS n_matched,
       sqrt(avg(error * error)) AS rmse_missing_zero,
       sqrt(avg(error * error) FILTER (WHERE matched)) AS rmse_matched
FROM (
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
    req AS (SELECT DISTINCT user_id, business_id FROM heldout_ratings),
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
    ),
    errors AS (
        SELECT h.user_id, h.business_id, h.stars, h.rated_at, coalesce(p.stars, 0.0) AS predicted,
               p.stars IS NOT NULL AS matched, h.stars - coalesce(p.stars, 0.0) AS error
        FROM heldout_ratings h LEFT JOIN pred p USING (user_id, business_id)
    )
    SELECT * FROM errors
) e
UNION ALL
SELECT 'user_cf' AS method, count(*) AS n, count(*) FILTER (WHERE matched) AS n_matched,
       sqrt(avg(error * error)) AS rmse_missing_zero,
       sqrt(avg(error * error) FILTER (WHERE matched)) AS rmse_matched
FROM (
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
    ),
    req AS (SELECT DISTINCT user_id, business_id FROM heldout_ratings),
    stats AS (SELECT user_id, sum(stars) AS total, count(*) AS n, sum(stars) / count(*) AS mean FROM valid GROUP BY 1),
    trip AS (SELECT DISTINCT user_id, business_id, stars FROM valid),
    uedges AS (SELECT u1 AS u, u2 AS v, sim FROM umodel UNION ALL SELECT u2, u1, sim FROM umodel),
    sreq AS (
        SELECT * FROM req
        WHERE user_id IN (SELECT user_id FROM stats) AND business_id IN (SELECT business_id FROM valid)
    ),
    cand AS (
        SELECT r.user_id, r.business_id, t.user_id AS neighbor, t.stars, e.sim
        FROM sreq r JOIN uedges e ON e.u = r.user_id
        JOIN trip t ON t.user_id = e.v AND t.business_id = r.business_id
    ),
    ranked AS (
        SELECT *, row_number() OVER (PARTITION BY user_id, business_id
                                     ORDER BY floor(sim * 1e9 + 0.5) DESC, neighbor, stars) AS rank
        FROM cand
    ),
    offs AS (
        SELECT k.user_id, k.business_id,
               sum(k.sim * CASE WHEN st.n > 1 THEN k.stars - (st.total - k.stars) / (st.n - 1) ELSE k.stars END)
                 / sum(abs(k.sim)) AS off
        FROM ranked k JOIN stats st ON st.user_id = k.neighbor
        WHERE k.rank <= 10 GROUP BY 1, 2
    ),
    pred AS (
        SELECT r.user_id, r.business_id, s.mean + coalesce(o.off, 0.0) AS stars
        FROM sreq r JOIN stats s USING (user_id) LEFT JOIN offs o USING (user_id, business_id)
        WHERE s.mean + coalesce(o.off, 0.0) <> 0
    ),
    errors AS (
        SELECT h.user_id, h.business_id, h.stars, h.rated_at, coalesce(p.stars, 0.0) AS predicted,
               p.stars IS NOT NULL AS matched, h.stars - coalesce(p.stars, 0.0) AS error
        FROM heldout_ratings h LEFT JOIN pred p USING (user_id, business_id)
    )
    SELECT * FROM errors
) e
