-- The collected posts, with empty texts as null.
SELECT row_no, nullif(forum, '') AS forum, collected_at, nullif(date_text, '') AS date_text,
    nullif(time_text, '') AS time_text, nullif(title, '') AS title, nullif(body, '') AS body,
    nullif(comments, '') AS comments
FROM forum_posts
