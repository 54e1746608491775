-- Each product's number of ratings and mean rating.
WITH lines AS (
    SELECT *,
        CASE WHEN regexp_full_match(rtrim(line, chr(13)) || ',', '(("([^"]|"")*"|[^",]*),){4,}') THEN [
            if(field LIKE '"%', replace(field[2:-2], '""', '"'), field)
            FOR field IN regexp_extract_all(rtrim(line, chr(13)) || ',', '("(?:[^"]|"")*"|[^",]*),', 1)
        ] END AS fields
    FROM file_lines
    WHERE dataset = 'products'
),
rated AS (
    SELECT *, fields[2] AS item,
        try_cast(regexp_extract(
            fields[3], '^[\t-\r\x{85}\pZ]*([+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?)[\t-\r\x{85}\pZ]*$', 1
        ) AS DOUBLE) AS rating
    FROM lines
)
SELECT item AS prod_id, count(*) AS ratings, avg(rating) AS mean_rating
FROM rated
WHERE item <> '' AND isfinite(rating)
GROUP BY 1
