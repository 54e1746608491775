-- Word and sentiment totals of the tweets.
WITH emitted AS (
    SELECT 'words' AS job, unnest(regexp_extract_all(tweet_text, '[^\t-\r\x{85}\pZ\x1c-\x1f]+')) AS map_key FROM tweets
    UNION ALL
    SELECT 'sentiment', CASE sentiment WHEN 0 THEN 'negative' WHEN 2 THEN 'neutral' ELSE 'positive' END FROM tweets
)
SELECT job, map_key, count(*) AS total FROM emitted GROUP BY 1, 2
