WITH cur AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY review_id ORDER BY ingested_at DESC) AS rn FROM reviews) c
    WHERE rn = 1
)
SELECT review_id, user_id, business_id, stars,
       CASE WHEN user_id IS NULL THEN 'missing_user'
            WHEN business_id IS NULL THEN 'missing_business'
            WHEN stars IS NULL THEN 'missing_stars'
            ELSE 'stars_out_of_range' END AS reason
FROM cur
WHERE user_id IS NULL OR business_id IS NULL OR stars IS NULL OR NOT (stars BETWEEN 1 AND 5)
