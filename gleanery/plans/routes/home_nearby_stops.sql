-- The stops within 0.5 km of each home, by brute force.
WITH homes AS MATERIALIZED (
    SELECT * FROM (SELECT * FROM places WHERE kind = 'home' QUALIFY row_no = min(row_no) OVER (PARTITION BY place_id))
    WHERE abs(latitude) <= 90 AND abs(longitude) <= 180
),
stops AS MATERIALIZED (
    SELECT *, (row_number() OVER (PARTITION BY path_id ORDER BY row_no))::INTEGER AS stop_no
    FROM bus_stops
    WHERE abs(latitude) <= 90 AND abs(longitude) <= 180
),
distances AS (
    SELECT h.place_id AS house_id, s.row_no AS stop_row, path_id, stop_no,
        2 * 6371 * asin(least(1, sqrt(
            pow(sin(radians(s.latitude - h.latitude) / 2), 2)
            + cos(radians(h.latitude)) * cos(radians(s.latitude)) * pow(sin(radians(s.longitude - h.longitude) / 2), 2)
        ))) AS distance_km
    FROM homes h, stops s
)
SELECT house_id, stop_row, path_id, distance_km FROM distances WHERE distance_km <= 0.5
