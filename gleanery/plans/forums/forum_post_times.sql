-- Each post's date, time and calendar fields.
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
timed AS (
    SELECT row_no, post_date,
        CASE WHEN forum <> 'forum_a' THEN post_date + stamp::TIME
            WHEN regexp_full_match(time_text, '([01]\d|2[0-3]):[0-5]\d')
                THEN post_date + (time_text || ':00')::TIME END AS posted_at
    FROM dated
)
SELECT *, hour(posted_at)::INTEGER AS post_hour, date_trunc('month', post_date)::DATE AS month_start,
    last_day(post_date) AS month_end
FROM timed
