-- Ten equal-width bins per measure.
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
bounds AS (
    SELECT measure, min(x) - if(min(x) = max(x), 0.5, 0) AS lo, max(x) + if(min(x) = max(x), 0.5, 0) AS hi
    FROM present
    GROUP BY 1
),
binned AS (
    SELECT measure, x, least(9, floor((x - lo) * 10 / (hi - lo)))::INTEGER AS bin
    FROM present JOIN bounds USING (measure)
),
bins AS (
    SELECT *, unnest(range(10))::INTEGER AS bin FROM bounds
)
SELECT measure, bin, lo + bin * (hi - lo) / 10 AS bin_start, lo + (bin + 1) * (hi - lo) / 10 AS bin_end, count(x) AS n
FROM bins LEFT JOIN binned USING (measure, bin)
GROUP BY 1, 2, 3, 4
