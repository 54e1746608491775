-- Daily and cumulative mentions of each model and defect, without gaps.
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
searched AS (
    SELECT post_date, unnest(['아이오닉', '가람EV', '누벨GT']) AS model,
        translate(concat_ws(' ', title, body), 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ') AS content
    FROM dated
    WHERE post_date IS NOT NULL
),
daily AS (
    SELECT model, defect, post_date, count(*) AS posts
    FROM (SELECT *, unnest(['누수', '소음', '방전', '진동']) AS defect FROM searched)
    WHERE contains(content, model) AND contains(content, defect)
    GROUP BY 1, 2, 3
),
calendar AS (
    SELECT model, defect, unnest(generate_series(min(post_date), max(post_date), INTERVAL 1 DAY))::DATE AS post_date
    FROM daily
    GROUP BY 1, 2
)
SELECT model, defect, post_date, coalesce(posts, 0) AS posts,
    (sum(posts) OVER (PARTITION BY model, defect ORDER BY post_date))::BIGINT AS cumulative_posts
FROM calendar LEFT JOIN daily USING (model, defect, post_date)
