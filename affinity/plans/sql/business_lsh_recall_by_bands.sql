WITH valid AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY review_id ORDER BY ingested_at DESC) AS rn
        FROM reviews) c
    WHERE rn = 1 AND user_id IS NOT NULL AND business_id IS NOT NULL AND stars BETWEEN 1 AND 5
),
ent AS (SELECT DISTINCT business_id, user_id FROM valid),
bsize AS (SELECT business_id, count(*) AS s FROM ent GROUP BY 1),
co AS (
    SELECT a.business_id AS b1, b.business_id AS b2, count(*) AS n
    FROM ent a JOIN ent b ON a.user_id = b.user_id AND a.business_id < b.business_id GROUP BY 1, 2
),
exact AS (
    SELECT b1, b2, n, n::DOUBLE / (s1.s + s2.s - n) AS sim
    FROM co JOIN bsize s1 ON s1.business_id = b1 JOIN bsize s2 ON s2.business_id = b2
),
coef AS (
    SELECT k::INT AS k,
           1 + ('0x' || substr(md5('a:42:' || k), 1, 8))::BIGINT % 1000000008 AS a,
           ('0x' || substr(md5('b:42:' || k), 1, 8))::BIGINT % 1000000009 AS b
    FROM range(70) t(k)
),
members AS (SELECT DISTINCT business_id, ('0x' || substr(md5(user_id), 1, 8))::BIGINT AS x FROM valid),
sig AS (SELECT business_id, k, min((a * x + b) % 1000000009) AS h FROM members, coef GROUP BY 1, 2),
found AS (
    -- Bands of each width in which the two signatures agree everywhere, for each expected pair.
    SELECT b1, b2, width, max(same::INT) AS found FROM (
        SELECT e.b1, e.b2, w.width, s1.k // w.width AS band, bool_and(s1.h = s2.h) AS same
        FROM exact e JOIN sig s1 ON s1.business_id = e.b1 JOIN sig s2 ON s2.business_id = e.b2 AND s2.k = s1.k,
             (VALUES (1), (2), (3), (5)) w(width)
        WHERE e.sim >= 5e-2 GROUP BY ALL) x
    GROUP BY ALL
)
SELECT w.width, ceil(70 / w.width)::INT AS bands, coalesce(sum(found), 0)::BIGINT AS tp,
       count(found) - coalesce(sum(found), 0)::BIGINT AS fn, sum(found) / nullif(count(found), 0) AS recall
FROM (VALUES (1), (2), (3), (5)) w(width) LEFT JOIN found USING (width)
GROUP BY w.width
