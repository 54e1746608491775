-- Cars and different names in every gear and transmission cell.
WITH known AS (
    SELECT row_no, car_name, gear, CASE am WHEN 0 THEN 'Auto' ELSE 'Manual' END AS transmission
    FROM cars
    WHERE gear IS NOT NULL AND am IS NOT NULL
),
grid AS (
    SELECT gear, unnest(['Auto', 'Manual']) AS transmission FROM (SELECT gear FROM known UNION SELECT unnest([3, 4, 5]))
)
SELECT gear, transmission, count(row_no) AS cars, count(DISTINCT car_name) AS distinct_names
FROM grid LEFT JOIN known USING (gear, transmission)
GROUP BY 1, 2
