"""Taxi demand joined with one city's weather.

``daily_temps`` is the output of ``extract_city_temperatures`` for that city. Trips are aggregated by date before
the join, so the size of both sides depends on the number of dates rather than the number of trips.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import array_position, col, lit, to_date

from gleanery.functions.numbers import to_celsius
from gleanery.functions.times import DAY_PARTS
from gleanery.operators.correlation import correlation_matrix, to_correlation_matrix
from gleanery.plans.taxi.trips import (
    DAY_PART_TRIP_COLS,
    PICKUP_COL,
    count_trips_by_day_part,
    aggregate_trips_by_hour,
)
from gleanery.plans.weather.readings import (
    extract_city_temperatures,
    expand_to_hours,
    expand_to_day_parts,
)
from gleanery.scratch import checkpoint
from gleanery.sources.csv_files import write_csv

DAY_PART_TEMP_COLS = [f"{part.lower()}_temp" for part in DAY_PARTS]


def join_trips_by_day_part(daily_temps: DataFrame, trips: DataFrame) -> DataFrame:
    """Left join temperature readings to valid trip counts on date and day part, filling missing counts with 0."""
    pivoted_counts = count_trips_by_day_part(trips).toDF("weather_date", *DAY_PARTS)
    trip_counts = pivoted_counts.unpivot("weather_date", None, "day_part", "trip_count")
    readings = expand_to_day_parts(daily_temps).select(
        "weather_date", "day_part", "temp_c"
    )
    return readings.join(trip_counts, ["weather_date", "day_part"], "left").fillna(
        {"trip_count": 0}
    )


def join_trips_by_hour(daily_temps: DataFrame, trips: DataFrame) -> DataFrame:
    """Left join hourly temperatures to valid trip counts on date and hour, filling missing counts with 0."""
    join_keys = ["weather_date", "pickup_hour"]
    trip_counts = aggregate_trips_by_hour(
        trips, to_date(PICKUP_COL).alias("weather_date")
    ).select(*join_keys, "trip_count")
    return (
        expand_to_hours(daily_temps)
        .drop("city")
        .join(trip_counts, join_keys, "left")
        .fillna({"trip_count": 0})
    )


def build_weather_demand_report(
    fetches: DataFrame, trips: DataFrame, city: str, matrix_path: str
) -> DataFrame:
    """Correlate the city's day-part temperatures and trip counts, and write the labeled matrix as CSV."""
    temp_cols = [
        to_celsius(col("temps_f")[index]).alias(name)
        for index, name in enumerate(DAY_PART_TEMP_COLS)
    ]
    daily_temps = extract_city_temperatures(fetches, city).select(
        col("weather_date").alias("trip_date"), *temp_cols
    )
    observations = daily_temps.join(
        count_trips_by_day_part(trips), "trip_date", "left"
    ).fillna(0, DAY_PART_TRIP_COLS)
    variables = [*DAY_PART_TEMP_COLS, *DAY_PART_TRIP_COLS]
    correlations = checkpoint(correlation_matrix(observations, variables))
    matrix = to_correlation_matrix(correlations.coalesce(1), variables).orderBy(
        array_position(lit(variables), col("col_a"))
    )
    write_csv(matrix.withColumnRenamed("col_a", "variable"), matrix_path)
    return correlations.withColumnsRenamed({"col_a": "var_a", "col_b": "var_b"})
