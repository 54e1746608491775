-- Clean trips per hour of the day, the peak hour and the overall means.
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
    SELECT hour(tpep_pickup_datetime)::INTEGER AS pickup_hour, count(*) AS trip_count FROM clean GROUP BY 1
)
SELECT pickup_hour, trip_count, row_number() OVER (ORDER BY trip_count DESC, pickup_hour) = 1 AS is_peak,
    (SELECT avg(minutes) FROM clean) AS overall_minutes, (SELECT avg(trip_distance) FROM clean) AS overall_miles
FROM hours
