-- Each route's last stop and its school.
WITH schools AS (
    SELECT * FROM places WHERE kind = 'school' QUALIFY row_no = min(row_no) OVER (PARTITION BY place_id)
),
stops AS MATERIALIZED (
    SELECT *, (row_number() OVER (PARTITION BY path_id ORDER BY row_no))::INTEGER AS stop_no
    FROM bus_stops
    WHERE abs(latitude) <= 90 AND abs(longitude) <= 180
)
SELECT path_id, stop_no::BIGINT AS stops, s.row_no AS last_stop_row, school_id, d.row_no IS NOT NULL AS school_found,
    place_name AS school_name, d.latitude AS school_latitude, d.longitude AS school_longitude
FROM stops s LEFT JOIN schools d ON d.place_id = s.school_id
QUALIFY stop_no = max(stop_no) OVER (PARTITION BY path_id)
