-- Each forum's posts per day and so far.
WITH stamped AS (
    SELECT *,
        CASE WHEN forum = 'forum_a' THEN try_strptime(regexp_extract(date_text, '\d{4}\.\d\d\.\d\d'), '%Y.%m.%d')
            WHEN regexp_full_match(date_text, '\d{4}-\d\d?-\d\d? \d\d:\d\d:\d\d')
                THEN try_strptime(date_text, '%Y-%m-%d %H:%M:%S') END AS stamp
    FROM forum_posts
),
dated AS (
    SELECT *, CASE WHEN year(stamp) > 0 THEN stamp::DATE END AS post_date FROM stamped
)
SELECT forum, post_date, count(*) AS posts,
    (sum(count(*)) OVER (PARTITION BY forum ORDER BY post_date))::BIGINT AS cumulative_posts
FROM dated
WHERE post_date IS NOT NULL
GROUP BY forum, post_date
