SELECT DISTINCT w AS word FROM (
    SELECT regexp_replace(word, '^[\p{Z}\t-\r\x1c-\x1f\x{85}]+|[\p{Z}\t-\r\x1c-\x1f\x{85}]+$', '', 'g') AS w
    FROM stop_words) t
WHERE w <> ''
