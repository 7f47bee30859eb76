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
)
SELECT b1, b2, n, sim AS jaccard FROM exact WHERE n >= 3
