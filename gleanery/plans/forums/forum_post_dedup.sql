-- The first collected row of each post, with its number of copies.
SELECT *, count(*) OVER same_post AS copies
FROM forum_posts
WINDOW same_post AS (PARTITION BY forum, date_text, time_text, title, body)
QUALIFY row_no = min(row_no) OVER same_post
