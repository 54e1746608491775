-- The rejected rating lines with their reasons.
WITH lines AS (
    SELECT *, CASE WHEN len(string_split(line, ',')) = 4 THEN string_split(line, ',') END AS fields
    FROM file_lines
    WHERE dataset = 'movies'
    UNION ALL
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
SELECT line_id, dataset, file_name, line,
    CASE WHEN regexp_full_match(line, '[\t-\r\x{85}\pZ]*') THEN 'blank' WHEN fields IS NULL THEN 'fields'
        WHEN item = '' THEN 'key' ELSE 'rating' END AS reason
FROM rated
WHERE (item <> '' AND isfinite(rating)) IS NOT TRUE
