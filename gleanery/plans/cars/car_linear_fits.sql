-- Least-squares lines of the strongly correlated pairs.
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
),
pairs AS (
    SELECT a.measure AS col_a, b.measure AS col_b, count(*) AS n,
        CASE WHEN min(a.x) < max(a.x) AND min(b.x) < max(b.x) THEN corr(a.x, b.x) END AS r,
        regr_slope(b.x, a.x) AS slope, regr_intercept(b.x, a.x) AS intercept
    FROM present a JOIN present b USING (row_no)
    GROUP BY 1, 2
)
SELECT col_a AS x_col, col_b AS y_col, n, slope, intercept, r * r AS r2
FROM pairs
WHERE abs(r) >= 0.7 AND abs(r) < 1 - 1e-12
