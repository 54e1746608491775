-- Summary statistics of every measure.
WITH measures AS (
    SELECT unnest(['mpg', 'cyl', 'disp', 'hp', 'drat', 'wt', 'qsec', 'vs', 'am', 'gear', 'carb']) AS measure,
        unnest(range(11)) AS pos
),
cells AS (
    SELECT row_no, unnest([mpg, cyl, disp, hp, drat, wt, qsec, vs, am, gear, carb]) AS x, unnest(range(11)) AS pos
    FROM cars
),
present AS (
    SELECT row_no, measure, x FROM cells JOIN measures USING (pos) WHERE isfinite(x)
)
SELECT measure, count(x) AS n, avg(x) AS mean, stddev_samp(x) AS stddev, min(x) AS minimum,
    quantile_cont(x, 0.25) AS p25, quantile_cont(x, 0.5) AS p50, quantile_cont(x, 0.75) AS p75, max(x) AS maximum
FROM measures LEFT JOIN present USING (measure)
GROUP BY measure
