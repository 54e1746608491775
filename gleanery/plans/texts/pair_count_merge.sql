-- The total of the partial counts of each key.
WITH lines AS (
    SELECT regexp_replace(line, '^[\t-\r\x{85}\pZ]+|[\t-\r\x{85}\pZ]+$', '', 'g') AS line
    FROM file_lines
    WHERE dataset = 'pairs'
),
sides AS (
    SELECT line[:strpos(line, chr(9)) - 1] AS pair_key,
        regexp_replace(line[strpos(line, chr(9)):], '^[\t-\r\x{85}\pZ]+|[\t-\r\x{85}\pZ]+$', '', 'g') AS amount
    FROM lines
    WHERE contains(line, chr(9))
)
SELECT pair_key, sum(amount::BIGINT)::BIGINT AS total, count(*) AS line_count
FROM sides
WHERE regexp_full_match(amount, '[+-]?[0-9]+') AND try_cast(amount AS BIGINT) IS NOT NULL
GROUP BY pair_key
