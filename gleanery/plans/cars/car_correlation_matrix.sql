-- Pairwise correlations of the measures, and of that matrix's own columns.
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
        CASE WHEN min(a.x) < max(a.x) AND min(b.x) < max(b.x) THEN corr(a.x, b.x) END AS r
    FROM present a JOIN present b USING (row_no)
    GROUP BY 1, 2
),
second AS (
    SELECT a.col_b AS col_a, b.col_b AS col_b,
        CASE WHEN min(a.r) < max(a.r) AND min(b.r) < max(b.r) THEN corr(a.r, b.r) END AS r_of_r
    FROM pairs a JOIN pairs b ON a.col_a = b.col_a
    WHERE a.r IS NOT NULL AND b.r IS NOT NULL
    GROUP BY 1, 2
),
grid AS (
    SELECT measure AS col_a, unnest((SELECT list(measure) FROM measures)) AS col_b FROM measures
)
SELECT col_a, col_b, coalesce(n, 0) AS n, r, r_of_r
FROM grid LEFT JOIN pairs USING (col_a, col_b) LEFT JOIN second USING (col_a, col_b)
