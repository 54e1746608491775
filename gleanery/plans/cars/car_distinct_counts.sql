-- The number of different values in each column.
WITH counted(column_name, distinct_values) AS (
    SELECT 'car_name', count(DISTINCT car_name) FROM cars
    UNION ALL SELECT 'mpg', count(DISTINCT mpg) FILTER (WHERE NOT isnan(mpg)) FROM cars
    UNION ALL SELECT 'cyl', count(DISTINCT cyl) FROM cars
    UNION ALL SELECT 'disp', count(DISTINCT disp) FILTER (WHERE NOT isnan(disp)) FROM cars
    UNION ALL SELECT 'hp', count(DISTINCT hp) FROM cars
    UNION ALL SELECT 'drat', count(DISTINCT drat) FILTER (WHERE NOT isnan(drat)) FROM cars
    UNION ALL SELECT 'wt', count(DISTINCT wt) FILTER (WHERE NOT isnan(wt)) FROM cars
    UNION ALL SELECT 'qsec', count(DISTINCT qsec) FILTER (WHERE NOT isnan(qsec)) FROM cars
    UNION ALL SELECT 'vs', count(DISTINCT vs) FROM cars
    UNION ALL SELECT 'am', count(DISTINCT am) FROM cars
    UNION ALL SELECT 'gear', count(DISTINCT gear) FROM cars
    UNION ALL SELECT 'carb', count(DISTINCT carb) FROM cars
)
SELECT * FROM counted
