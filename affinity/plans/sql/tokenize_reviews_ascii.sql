WITH valid AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY review_id ORDER BY ingested_at DESC) AS rn
        FROM reviews) c
    WHERE rn = 1 AND user_id IS NOT NULL AND business_id IS NOT NULL AND stars BETWEEN 1 AND 5
),
t AS (
    SELECT review_id, business_id,
           list_filter(regexp_split_to_array(regexp_replace(lower(text), '[[:punct:]]', '', 'g'),
                                             '[\p{Z}\t-\r\x1c-\x1f\x{85}]+'), lambda x: regexp_full_match(x, '[a-z]+')) AS toks
    FROM valid
)
SELECT review_id, business_id, (generate_subscripts(toks, 1) - 1)::INT AS position, unnest(toks) AS token FROM t
