-- All posts numbered from the oldest.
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
SELECT row_number() OVER (ORDER BY post_date NULLS LAST, row_no) AS post_id, row_no, nullif(forum, '') AS forum,
    post_date, nullif(time_text, '') AS time_text, nullif(title, '') AS title, nullif(body, '') AS body,
    nullif(comments, '') AS comments
FROM dated
