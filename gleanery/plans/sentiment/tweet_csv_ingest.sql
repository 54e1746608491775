-- The sentiment and text of each tweet, as Latin-1 files can hold them.
SELECT sentiment, nullif(regexp_replace(tweet_text, '[^\x00-\xff]', '?', 'g'), '') AS tweet_text FROM tweets
