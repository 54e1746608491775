-- Clean trips per date and part of the day.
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
)
SELECT tpep_pickup_datetime::DATE AS trip_date,
    count(*) FILTER (WHERE hour(tpep_pickup_datetime) BETWEEN 0 AND 5) AS night_trips,
    count(*) FILTER (WHERE hour(tpep_pickup_datetime) BETWEEN 6 AND 11) AS morning_trips,
    count(*) FILTER (WHERE hour(tpep_pickup_datetime) BETWEEN 12 AND 17) AS day_trips,
    count(*) FILTER (WHERE hour(tpep_pickup_datetime) BETWEEN 18 AND 23) AS evening_trips
FROM clean
GROUP BY 1
