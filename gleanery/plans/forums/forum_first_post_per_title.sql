-- The earliest post of each title among those that mention the watched defect.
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
earliest AS (
    SELECT DISTINCT ON (title) *
    FROM dated
    WHERE contains(title, '누수') OR contains(body, '누수')
    ORDER BY post_date NULLS FIRST, row_no
)
SELECT row_no, row_number() OVER (ORDER BY post_date NULLS FIRST, row_no) AS date_order, forum, post_date, time_text,
    title, body
FROM earliest
