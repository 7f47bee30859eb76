WITH valid AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY review_id ORDER BY ingested_at DESC) AS rn
        FROM reviews) c
    WHERE rn = 1 AND user_id IS NOT NULL AND business_id IS NOT NULL AND stars BETWEEN 1 AND 5
),
sw AS (
    SELECT DISTINCT regexp_replace(word, '^[\p{Z}\t-\r\x1c-\x1f\x{85}]+|[\p{Z}\t-\r\x1c-\x1f\x{85}]+$', '', 'g') AS word
    FROM stop_words
),
toks AS (
    SELECT business_id, unnest(list_filter(regexp_split_to_array(lower(text), '[[:punct:]\p{Nd}\p{Z}\t-\r\x1c-\x1f\x{85}]+'), lambda x: x <> '')) AS term
    FROM valid
),
kept AS (SELECT * FROM toks WHERE term NOT IN (SELECT word FROM sw WHERE word <> '')),
counts AS (SELECT business_id, term, count(*) AS count FROM kept GROUP BY 1, 2),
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
req AS (SELECT DISTINCT user_id, business_id FROM score_requests),
inter AS (
    SELECT r.user_id, r.business_id, count(*) AS ni
    FROM req r JOIN uw ON uw.user_id = r.user_id JOIN bw ON bw.business_id = r.business_id AND bw.word = uw.word
    GROUP BY 1, 2
),
scores AS (
    SELECT r.user_id, r.business_id, coalesce(ni / (sqrt(nu) * sqrt(nb)), 0.0) AS sim
    FROM req r LEFT JOIN us USING (user_id) LEFT JOIN bs USING (business_id) LEFT JOIN inter USING (user_id, business_id)
),
all_scores AS (
    SELECT q.request_id, q.user_id, q.business_id, s.sim FROM score_requests q JOIN scores s USING (user_id, business_id)
)
SELECT business_id, term, count, tf FROM tf
