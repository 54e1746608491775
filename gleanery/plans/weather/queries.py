"""Queries over the weather pages and ``taxi_trips``."""

from pyspark.sql import DataFrame, SparkSession

from gleanery.operators.correlation import fit_per_group
from gleanery.plans.weather.demand import (
    join_trips_by_day_part,
    join_trips_by_hour,
    build_weather_demand_report,
)
from gleanery.plans.weather.readings import (
    extract_city_temperatures,
    extract_daily_temperatures,
    expand_to_day_parts,
)
from gleanery.scratch import new_scratch_path
from gleanery.sources.landing import read_fetches, read_table

TAXI_CITY = "port-velmar"


def weather_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the night, morning, day and evening temperatures for every city and date."""
    return expand_to_day_parts(
        extract_daily_temperatures(read_fetches(spark, data_dir, "weather"))
    )


def weather_day_part_demand(
    spark: SparkSession, data_dir: str, city: str = TAXI_CITY
) -> DataFrame:
    """Return the city's temperature and taxi trip count for each date and day part."""
    daily_temps = extract_city_temperatures(
        read_fetches(spark, data_dir, "weather"), city
    )
    return join_trips_by_day_part(
        daily_temps, read_table(spark, data_dir, "taxi_trips")
    )


def weather_hourly_demand(
    spark: SparkSession, data_dir: str, city: str = TAXI_CITY
) -> DataFrame:
    """Return the city's hourly temperature and taxi trip count for each date in the weather data."""
    daily_temps = extract_city_temperatures(
        read_fetches(spark, data_dir, "weather"), city
    )
    return join_trips_by_hour(daily_temps, read_table(spark, data_dir, "taxi_trips"))


def weather_demand_correlation(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    city: str = TAXI_CITY,
) -> DataFrame:
    """Return pairwise correlations of day-part temperatures and trip counts, and write the matrix as CSV."""
    out_dir = out_dir or new_scratch_path(spark, "weather")
    fetches = read_fetches(spark, data_dir, "weather")
    trips = read_table(spark, data_dir, "taxi_trips")
    return build_weather_demand_report(
        fetches, trips, city, f"{out_dir}/correlation_matrix"
    )


def weather_demand_fit(
    spark: SparkSession, data_dir: str, city: str = TAXI_CITY
) -> DataFrame:
    """Fit a least-squares linear regression of taxi trip count on temperature for each day part."""
    return fit_per_group(
        weather_day_part_demand(spark, data_dir, city),
        ["day_part"],
        "temp_c",
        "trip_count",
    )
