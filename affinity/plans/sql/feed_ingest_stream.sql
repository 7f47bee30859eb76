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
)
SELECT review_id, user_id, business_id, stars, text, created_at, received_at, feed_offset FROM cur
