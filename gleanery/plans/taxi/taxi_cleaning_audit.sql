-- Trips per monthly file and outcome of cleaning.
WITH checked AS (
    SELECT *, vendorid IS NOT NULL AND tpep_pickup_datetime IS NOT NULL AND tpep_dropoff_datetime IS NOT NULL
        AND passenger_count IS NOT NULL AND store_and_fwd_flag IS NOT NULL AND pulocationid IS NOT NULL
        AND dolocationid IS NOT NULL AND payment_type IS NOT NULL
        AND NOT isnan(trip_distance) AND NOT isnan(fare_amount) AND NOT isnan(tip_amount)
        AND NOT isnan(congestion_surcharge) AND NOT isnan(total_amount) AS complete
    FROM taxi_trips
),
outcomes AS (
    SELECT file_month,
        CASE WHEN complete IS NOT TRUE THEN 'missing' WHEN trip_distance <= 0 THEN 'distance'
            WHEN tpep_dropoff_datetime <= tpep_pickup_datetime THEN 'time' ELSE 'clean' END AS outcome,
        count(*) AS trips
    FROM checked
    GROUP BY 1, 2
)
SELECT *, trips / sum(trips) OVER (PARTITION BY file_month) AS share FROM outcomes
