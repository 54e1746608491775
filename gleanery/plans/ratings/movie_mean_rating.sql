-- Each movie's mean rating to one decimal.
WITH lines AS (
    SELECT *, CASE WHEN len(string_split(line, ',')) = 4 THEN string_split(line, ',') END AS fields
    FROM file_lines
    WHERE dataset = 'movies'
),
rated AS (
    SELECT *, fields[2] AS item,
        try_cast(regexp_extract(
            fields[3], '^[\t-\r\x{85}\pZ]*([+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?)[\t-\r\x{85}\pZ]*$', 1
        ) AS DOUBLE) AS rating
    FROM lines
)
SELECT item AS movie_id, printf('%.1f', fsum(rating) / count(*))::DOUBLE AS mean_rating
FROM rated
WHERE item <> '' AND isfinite(rating)
GROUP BY 1
