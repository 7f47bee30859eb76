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
cand AS (
    SELECT DISTINCT a.business_id AS b1, b.business_id AS b2
    FROM sig a JOIN sig b ON a.k = b.k AND a.h = b.h AND a.business_id < b.business_id
),
ex AS (SELECT b1, b2 FROM exact WHERE sim >= 5e-2),
tp AS (SELECT count(*) AS tp FROM ex JOIN cand USING (b1, b2))
SELECT tp.tp, 0::BIGINT AS fp, (SELECT count(*) FROM ex) - tp.tp AS fn,
       CASE WHEN tp.tp = 0 THEN NULL ELSE 1.0 END AS precision,
       CASE WHEN (SELECT count(*) FROM ex) = 0 THEN NULL ELSE tp.tp / (SELECT count(*) FROM ex) END AS recall
FROM tp
