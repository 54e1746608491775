-- Usable trips in the files of December 2023 to February 2024.
SELECT file_month, tpep_pickup_datetime AS pickup_datetime, trip_distance AS trip_miles, fare_amount AS fare
FROM taxi_trips
WHERE file_month IN ('2023-12', '2024-01', '2024-02') AND tpep_pickup_datetime IS NOT NULL
    AND trip_distance > 0 AND NOT isnan(trip_distance) AND fare_amount > 0 AND NOT isnan(fare_amount)
