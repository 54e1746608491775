-- Each column's type and number of filled values.
WITH described(column_name, column_pos, data_type, filled) AS (
    SELECT 'car_name', 1, 'string', count(car_name) FROM cars
    UNION ALL SELECT 'mpg', 2, 'double', count(mpg) FILTER (WHERE NOT isnan(mpg)) FROM cars
    UNION ALL SELECT 'cyl', 3, 'bigint', count(cyl) FROM cars
    UNION ALL SELECT 'disp', 4, 'double', count(disp) FILTER (WHERE NOT isnan(disp)) FROM cars
    UNION ALL SELECT 'hp', 5, 'bigint', count(hp) FROM cars
    UNION ALL SELECT 'drat', 6, 'double', count(drat) FILTER (WHERE NOT isnan(drat)) FROM cars
    UNION ALL SELECT 'wt', 7, 'double', count(wt) FILTER (WHERE NOT isnan(wt)) FROM cars
    UNION ALL SELECT 'qsec', 8, 'double', count(qsec) FILTER (WHERE NOT isnan(qsec)) FROM cars
    UNION ALL SELECT 'vs', 9, 'bigint', count(vs) FROM cars
    UNION ALL SELECT 'am', 10, 'bigint', count(am) FROM cars
    UNION ALL SELECT 'gear', 11, 'bigint', count(gear) FROM cars
    UNION ALL SELECT 'carb', 12, 'bigint', count(carb) FROM cars
)
SELECT *, (SELECT count(*) FROM cars) AS row_count, 12 AS column_count FROM described
