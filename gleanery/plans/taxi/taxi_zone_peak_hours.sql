-- Each pick-up zone's busiest hour and mean trip.
WITH clean AS (
    SELECT *,
        (epoch(date_trunc('second', tpep_dropoff_datetime)) - epoch(date_trunc('second', tpep_pickup_datetime))) / 60
            AS minutes
    FROM taxi_trips
    WHERE vendorid IS NOT NULL AND tpep_pickup_datetime IS NOT NULL AND tpep_dropoff_datetime IS NOT NULL
        AND passenger_count IS NOT NULL AND store_and_fwd_flag IS NOT NULL AND pulocationid IS NOT NULL
        AND dolocationid IS NOT NULL AND payment_type IS NOT NULL
        AND NOT isnan(trip_distance) AND NOT isnan(fare_amount) AND NOT isnan(tip_amount)
        AND NOT isnan(congestion_surcharge) AND NOT isnan(total_amount)
        AND trip_distance > 0 AND tpep_dropoff_datetime > tpep_pickup_datetime
),
hours AS (
    SELECT pulocationid, hour(tpep_pickup_datetime)::INTEGER AS peak_hour, count(*) AS peak_trips
    FROM clean
    GROUP BY 1, 2
),
zones AS (
    SELECT pulocationid, count(*) AS trip_count, avg(minutes) AS mean_minutes, avg(trip_distance) AS mean_miles
    FROM clean
    GROUP BY 1
)
SELECT pulocationid, trip_count, peak_hour, peak_trips, mean_minutes, mean_miles
FROM zones JOIN hours USING (pulocationid)
QUALIFY row_number() OVER (PARTITION BY pulocationid ORDER BY peak_trips DESC, peak_hour) = 1
