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
kept AS (
    SELECT * FROM valid
    WHERE user_id IN (SELECT user_id FROM valid GROUP BY user_id HAVING count(*) >= 3)
),
ulast AS (
    SELECT user_id, business_id, stars FROM (
        SELECT *, row_number() OVER (PARTITION BY user_id, business_id ORDER BY created_at DESC, stars DESC) AS r
        FROM kept) t
    WHERE r = 1
),
sizes AS (SELECT user_id, count(*) AS s FROM ulast GROUP BY user_id),
upairs AS (
    SELECT a.user_id AS u1, b.user_id AS u2, count(*)::DOUBLE AS n,
           sum(a.stars) AS sx, sum(b.stars) AS sy, sum(a.stars * b.stars) AS sxy,
           sum(a.stars * a.stars) AS sxx, sum(b.stars * b.stars) AS syy
    FROM ulast a JOIN ulast b ON a.business_id = b.business_id AND a.user_id < b.user_id
    GROUP BY 1, 2 HAVING count(*) >= 3
),
scored AS (
    SELECT p.*, p.n / (s1.s + s2.s - p.n) AS jaccard,
           (n * sxy - sx * sy) AS num, (n * sxx - sx * sx) * (n * syy - sy * sy) AS den2
    FROM upairs p JOIN sizes s1 ON s1.user_id = p.u1 JOIN sizes s2 ON s2.user_id = p.u2
),
umodel AS (
    SELECT u1, u2, num / sqrt(den2) AS sim FROM scored WHERE num > 0 AND den2 > 0 AND jaccard >= 1e-2
),
req AS (SELECT DISTINCT user_id, business_id FROM score_requests),
hist AS (SELECT user_id, business_id, avg(stars) AS stars FROM merged GROUP BY 1, 2),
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
stats AS (SELECT user_id, sum(stars) AS total, count(*) AS n, sum(stars) / count(*) AS mean FROM merged GROUP BY 1),
trip AS (SELECT DISTINCT user_id, business_id, stars FROM merged),
uedges AS (SELECT u1 AS u, u2 AS v, sim FROM umodel UNION ALL SELECT u2, u1, sim FROM umodel),
sreq AS (
    SELECT * FROM req
    WHERE user_id IN (SELECT user_id FROM stats) AND business_id IN (SELECT business_id FROM merged)
),
ucand AS (
    SELECT r.user_id, r.business_id, t.user_id AS neighbor, t.stars, e.sim
    FROM sreq r JOIN uedges e ON e.u = r.user_id
    JOIN trip t ON t.user_id = e.v AND t.business_id = r.business_id
),
uranked AS (
    SELECT *, row_number() OVER (PARTITION BY user_id, business_id
                                 ORDER BY floor(sim * 1e9 + 0.5) DESC, neighbor, stars) AS rank
    FROM ucand
),
offs AS (
    SELECT k.user_id, k.business_id,
           sum(k.sim * CASE WHEN st.n > 1 THEN k.stars - (st.total - k.stars) / (st.n - 1) ELSE k.stars END)
             / sum(abs(k.sim)) AS off
    FROM uranked k JOIN stats st ON st.user_id = k.neighbor
    WHERE k.rank <= 10 GROUP BY 1, 2
),
upred AS (
    SELECT r.user_id, r.business_id, s.mean + coalesce(o.off, 0.0) AS stars
    FROM sreq r JOIN stats s USING (user_id) LEFT JOIN offs o USING (user_id, business_id)
    WHERE s.mean + coalesce(o.off, 0.0) <> 0
),
sw AS (
    SELECT DISTINCT regexp_replace(word, '^[\p{Z}\t-\r\x1c-\x1f\x{85}]+|[\p{Z}\t-\r\x1c-\x1f\x{85}]+$', '', 'g') AS word
    FROM stop_words
),
toks AS (
    SELECT business_id, unnest(list_filter(regexp_split_to_array(lower(text), '[[:punct:]\p{Nd}\p{Z}\t-\r\x1c-\x1f\x{85}]+'), lambda x: x <> '')) AS term
    FROM valid
),
ckept AS (SELECT * FROM toks WHERE term NOT IN (SELECT word FROM sw WHERE word <> '')),
counts AS (SELECT business_id, term, count(*) AS count FROM ckept GROUP BY 1, 2),
tf AS (SELECT business_id, term, count, count / max(count) OVER (PARTITION BY business_id) AS tf FROM counts),
idf AS (
    SELECT term, count(*) AS df, log2((SELECT count(DISTINCT business_id) FROM valid) / count(*)) AS idf
    FROM tf GROUP BY term
),
weights AS (SELECT tf.business_id, tf.term, tf.tf * idf.idf AS weight FROM tf JOIN idf USING (term)),
prof AS (
    SELECT business_id, rank::INT AS rank, term AS word FROM (
        SELECT *, row_number() OVER (PARTITION BY business_id ORDER BY floor(weight * 1e9 + 0.5) DESC, term) AS rank
        FROM weights) w
    WHERE rank <= 200
),
psize AS (SELECT business_id, count(*) AS sz FROM prof GROUP BY 1),
visits AS (
    SELECT v.user_id, v.business_id,
           coalesce(sum(p.sz) OVER (PARTITION BY v.user_id ORDER BY v.business_id
                                    ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS off
    FROM (SELECT DISTINCT user_id, business_id FROM valid) v JOIN psize p USING (business_id)
),
uprof AS (
    SELECT v.user_id, (v.off + p.rank)::INT AS position, p.word
    FROM visits v JOIN prof p USING (business_id) WHERE v.off + p.rank <= 500
),
uw AS (SELECT DISTINCT user_id, word FROM uprof),
bw AS (SELECT DISTINCT business_id, word FROM prof),
us AS (SELECT user_id, count(*) AS nu FROM uw GROUP BY 1),
bs AS (SELECT business_id, count(*) AS nb FROM bw GROUP BY 1),
inter AS (
    SELECT r.user_id, r.business_id, count(*) AS ni
    FROM req r JOIN uw ON uw.user_id = r.user_id JOIN bw ON bw.business_id = r.business_id AND bw.word = uw.word
    GROUP BY 1, 2
),
scores AS (
    SELECT r.user_id, r.business_id, coalesce(ni / (sqrt(nu) * sqrt(nb)), 0.0) AS sim
    FROM req r LEFT JOIN us USING (user_id) LEFT JOIN bs USING (business_id) LEFT JOIN inter USING (user_id, business_id)
)
SELECT q.request_id, q.user_id, q.business_id, i.stars AS item_stars, u.stars AS user_stars, s.sim
FROM score_requests q JOIN scores s USING (user_id, business_id)
LEFT JOIN pred i USING (user_id, business_id) LEFT JOIN upred u USING (user_id, business_id)
