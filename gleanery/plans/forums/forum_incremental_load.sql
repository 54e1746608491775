-- All posts numbered by delivery, and within it from the oldest.
WITH stamped AS (
    SELECT *,
        CASE WHEN forum = 'forum_a' THEN try_strptime(regexp_extract(date_text, '\d{4}\.\d\d\.\d\d'), '%Y.%m.%d')
            WHEN regexp_full_match(date_text, '\d{4}-\d\d?-\d\d? \d\d:\d\d:\d\d')
                THEN try_strptime(date_text, '%Y-%m-%d %H:%M:%S') END AS stamp
    FROM forum_posts
),
dated AS (
    SELECT *, CASE WHEN year(stamp) > 0 THEN stamp::DATE END AS post_date FROM stamped
),
delivered AS (
    SELECT *, if(collected_at < TIMESTAMP '2024-02-01', 1, 2) AS load_no FROM dated
)
SELECT row_number() OVER (ORDER BY load_no, post_date NULLS LAST, row_no) AS post_id, load_no, row_no, forum,
    post_date, title
FROM delivered
