-- A seeded sample of 1,000 negative and 1,000 positive tweets.
SELECT sentiment, (row_number() OVER (PARTITION BY sentiment ORDER BY md5('42:' || row_no)))::INTEGER AS draw_no,
    row_no, tweet_text
FROM tweets
WHERE sentiment IN (0, 4)
QUALIFY draw_no <= 1000
