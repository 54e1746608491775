-- Tweets per label.
SELECT CASE sentiment WHEN 0 THEN 'negative' WHEN 2 THEN 'neutral' ELSE 'positive' END AS label, count(*) AS tweets
FROM tweets
GROUP BY 1
