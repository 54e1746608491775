-- The posts that mention the watched model or defect.
SELECT row_no, forum, date_text, time_text, title, body, comments
FROM forum_posts
WHERE regexp_matches(title, '아이오닉|누수') OR regexp_matches(body, '아이오닉|누수')
