-- The leading terms in equal samples of negative and positive tweets.
WITH records AS (
    SELECT sentiment, tweet_id, regexp_replace(tweet_text, '[^\x00-\xff]', '?', 'g') AS tweet_text FROM tweets
),
drawn AS (
    SELECT sentiment, tweet_text
    FROM records
    WHERE sentiment IN (0, 4)
    QUALIFY row_number() OVER (PARTITION BY sentiment ORDER BY md5(concat('42:', tweet_id, ':', tweet_text))) <= 1000
),
used AS (
    SELECT CASE sentiment WHEN 0 THEN 'negative' WHEN 2 THEN 'neutral' ELSE 'positive' END AS label,
        unnest(regexp_extract_all(lower(tweet_text), '\pL+')) AS term
    FROM drawn
),
counts AS (
    SELECT label, term, count(*) AS occurrences
    FROM used
    WHERE length(term) > 1 AND term NOT IN ('the', 'to', 'and', 'of', 'in', 'is', 'it', 'my', 'for', 'on')
    GROUP BY 1, 2
)
SELECT *, (row_number() OVER (PARTITION BY label ORDER BY occurrences DESC, term))::INTEGER AS term_rank,
    occurrences / max(occurrences) OVER (PARTITION BY label) AS weight
FROM counts
QUALIFY term_rank <= 200
