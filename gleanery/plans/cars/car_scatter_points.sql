-- The points of the two scatter charts, with the number of cars at each.
WITH points AS (
    SELECT 'cyl' AS x_col, 'hp' AS y_col, cyl::DOUBLE AS x, hp::DOUBLE AS y FROM cars
    UNION ALL
    SELECT 'mpg', 'hp', mpg, hp FROM cars
)
SELECT *, count(*) AS cars FROM points WHERE isfinite(x) AND isfinite(y) GROUP BY ALL
