-- Automatic and manual cars per number of gears.
SELECT gear, count(*) FILTER (WHERE am = 0) AS auto_cars, count(*) FILTER (WHERE am <> 0) AS manual_cars
FROM cars
WHERE gear IS NOT NULL AND am IS NOT NULL
GROUP BY gear
