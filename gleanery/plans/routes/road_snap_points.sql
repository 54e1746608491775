-- The nearest road node of each stop and place, by brute force.
WITH points AS MATERIALIZED (
    SELECT *
    FROM (
        SELECT 'stop' AS kind, row_no, latitude, longitude FROM bus_stops
        UNION ALL
        SELECT kind, row_no, latitude, longitude FROM places
    )
    WHERE abs(latitude) <= 90 AND abs(longitude) <= 180
),
distances AS (
    SELECT kind, row_no, node_id,
        2 * 6371 * asin(least(1, sqrt(
            pow(sin(radians(n.latitude - p.latitude) / 2), 2)
            + cos(radians(p.latitude)) * cos(radians(n.latitude)) * pow(sin(radians(n.longitude - p.longitude) / 2), 2)
        ))) AS distance_km
    FROM points p, (SELECT * FROM road_nodes WHERE abs(latitude) <= 90 AND abs(longitude) <= 180) n
),
nearest AS (
    SELECT kind, row_no, min({'distance_km': distance_km, 'node_id': node_id}) AS best FROM distances GROUP BY 1, 2
)
SELECT kind, row_no, best.node_id AS node_id, best.distance_km AS distance_km
FROM points LEFT JOIN nearest USING (kind, row_no)
