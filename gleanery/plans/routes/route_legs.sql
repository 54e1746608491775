-- Each route's legs with their straight-line lengths.
WITH schools AS (
    SELECT * FROM places WHERE kind = 'school' QUALIFY row_no = min(row_no) OVER (PARTITION BY place_id)
),
stops AS MATERIALIZED (
    SELECT *, (row_number() OVER (PARTITION BY path_id ORDER BY row_no))::INTEGER AS stop_no
    FROM bus_stops
    WHERE abs(latitude) <= 90 AND abs(longitude) <= 180
),
last_stops AS (
    SELECT * FROM stops QUALIFY stop_no = max(stop_no) OVER (PARTITION BY path_id)
),
targets AS (
    SELECT path_id, stop_no - 1 AS stop_no, 'stop' AS to_kind, row_no, latitude, longitude FROM stops
    UNION ALL
    SELECT path_id, stop_no, 'school', d.row_no, d.latitude, d.longitude
    FROM last_stops JOIN schools d ON d.place_id = school_id
    WHERE abs(d.latitude) <= 90 AND abs(d.longitude) <= 180
)
SELECT path_id, stop_no AS leg_no, s.row_no AS from_row, to_kind, t.row_no AS to_row,
    2 * 6371 * asin(least(1, sqrt(
        pow(sin(radians(t.latitude - s.latitude) / 2), 2)
        + cos(radians(s.latitude)) * cos(radians(t.latitude)) * pow(sin(radians(t.longitude - s.longitude) / 2), 2)
    ))) AS straight_km
FROM stops s JOIN targets t USING (path_id, stop_no)
