-- The first and the last five records.
WITH sides AS (
    (SELECT 'head' AS side, * FROM cars ORDER BY row_no LIMIT 5)
    UNION ALL
    (SELECT 'tail' AS side, * FROM cars ORDER BY row_no DESC LIMIT 5)
)
SELECT side, (row_number() OVER (PARTITION BY side ORDER BY row_no))::INTEGER AS side_pos, * EXCLUDE (side) FROM sides
