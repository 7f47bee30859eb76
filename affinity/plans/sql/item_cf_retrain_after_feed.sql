WITH lines AS (
    SELECT feed_offset, received_at, payload,
           CASE WHEN json_valid(payload) AND json_type(payload) = 'OBJECT' THEN payload END AS p
    FROM review_feed
),
cls AS (
    SELECT *,
           CASE WHEN p IS NULL THEN 'malformed'
                WHEN coalesce(json_type(p, '$.review_id'), '') <> 'VARCHAR'
                  OR coalesce(json_type(p, '$.user_id'), '') <> 'VARCHAR'
                  OR coalesce(json_type(p, '$.business_id'), '') <> 'VARCHAR' THEN 'missing_id'
                WHEN coalesce(json_type(p, '$.stars'), '') NOT IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'HUGEINT')
                  OR NOT (json_extract(p, '$.stars')::DOUBLE BETWEEN 1 AND 5) THEN 'bad_stars'
                WHEN coalesce(json_type(p, '$.date'), '') <> 'VARCHAR'
                  OR NOT regexp_full_match(json_extract_string(p, '$.date'), '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
                  OR try_strptime(json_extract_string(p, '$.date'), '%Y-%m-%d %H:%M:%S') IS NULL THEN 'bad_date'
           END AS reason
    FROM lines
),
acc AS (
    SELECT json_extract_string(p, '$.review_id') AS review_id, json_extract_string(p, '$.user_id') AS user_id,
           json_extract_string(p, '$.business_id') AS business_id, json_extract(p, '$.stars')::DOUBLE AS stars,
           json_extract_string(p, '$.text') AS text,
           strptime(json_extract_string(p, '$.date'), '%Y-%m-%d %H:%M:%S')::TIMESTAMP AS created_at,
           received_at, feed_offset
    FROM cls WHERE reason IS NULL
),
cur AS (
    SELECT * EXCLUDE (r) FROM (
        SELECT *, row_number() OVER (PARTITION BY review_id ORDER BY feed_offset DESC) AS r FROM acc) t
    WHERE r = 1
),
valid AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY review_id ORDER BY ingested_at DESC) AS rn
        FROM reviews) c
    WHERE rn = 1 AND user_id IS NOT NULL AND business_id IS NOT NULL AND stars BETWEEN 1 AND 5
),
merged AS (
    SELECT coalesce(b.review_id, u.review_id) AS review_id,
           CASE WHEN u.review_id IS NOT NULL AND (b.review_id IS NULL OR u.received_at >= b.ingested_at) THEN u.user_id ELSE b.user_id END AS user_id,
           CASE WHEN u.review_id IS NOT NULL AND (b.review_id IS NULL OR u.received_at >= b.ingested_at) THEN u.business_id ELSE b.business_id END AS business_id,
           CASE WHEN u.review_id IS NOT NULL AND (b.review_id IS NULL OR u.received_at >= b.ingested_at) THEN u.stars ELSE b.stars END AS stars,
           CASE WHEN u.review_id IS NOT NULL AND (b.review_id IS NULL OR u.received_at >= b.ingested_at) THEN u.text ELSE b.text END AS text,
           coalesce(b.useful, 0) AS useful,
           CASE WHEN u.review_id IS NOT NULL AND (b.review_id IS NULL OR u.received_at >= b.ingested_at) THEN u.created_at ELSE b.created_at END AS created_at,
           CASE WHEN u.review_id IS NOT NULL AND (b.review_id IS NULL OR u.received_at >= b.ingested_at) THEN u.received_at ELSE b.ingested_at END AS ingested_at
    FROM valid b FULL OUTER JOIN cur u ON b.review_id = u.review_id
),
supported AS (
    SELECT * FROM merged
    WHERE business_id IN (SELECT business_id FROM merged GROUP BY business_id HAVING count(*) >= 3)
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
)
SELECT b1, b2, (n * sxy - sx * sy) / sqrt((n * sxx - sx * sx) * (n * syy - sy * sy)) AS sim
FROM pairs
WHERE n * sxy - sx * sy > 0 AND (n * sxx - sx * sx) * (n * syy - sy * sy) > 0
