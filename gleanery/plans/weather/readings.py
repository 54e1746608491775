"""Extract daily temperatures by following links from each city's monthly index pages to daily detail pages."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    array_repeat,
    coalesce,
    col,
    explode,
    format_string,
    get,
    lit,
    posexplode,
    regexp_extract,
    sequence,
)

from gleanery.functions.numbers import parse_digits, parse_temperature, to_celsius
from gleanery.functions.times import DAY_PARTS, parse_date
from gleanery.functions.urls import resolve_url
from gleanery.operators.fields import attribute, every, record, text, trimmed
from gleanery.operators.joins import join_dimension
from gleanery.operators.pages import extract_latest
from gleanery.operators.ranking import last_per_key
from gleanery.scratch import materialize

INDEX_URL_PATTERN = r"/forecast/([^/]+)/([0-9]{4}-[0-9]{2})/\z"

# The "foreacast" typo is intentional: it matches the site's markup.
DAY_LINKS_EXTRACTOR = every(
    "ul.ww-month li.foreacast-archive a",
    record(day=text("div", trimmed), href=attribute("", "href")),
)
READINGS_EXTRACTOR = record(
    **{
        part: text(f"tr.{part.lower()} td.weather-temperature span", trimmed)
        for part in DAY_PARTS
    }
)


def extract_daily_temperatures(fetches: DataFrame) -> DataFrame:
    """Return ``city``, ``weather_date`` and ``temps_f``, an array of the four readings in day-part order.

    Every date listed on an index page gets a row. A reading is null if its page, element or numeric value is
    missing. Links to the same date are deduplicated by keeping the first link on the latest index page.
    """
    pages = materialize(
        extract_latest(fetches, links=DAY_LINKS_EXTRACTOR, readings=READINGS_EXTRACTOR)
    )
    return _join_readings(
        _extract_day_links(pages.where(col("url").rlike(INDEX_URL_PATTERN))), pages
    )


def extract_city_temperatures(fetches: DataFrame, city: str) -> DataFrame:
    """Like :func:`extract_daily_temperatures`, but parse only one city's index pages and the pages they link to."""
    index_fetches = fetches.where(
        col("url").contains(f"/{city}/")
        & (regexp_extract("url", INDEX_URL_PATTERN, 1) == city)
    )
    day_links = materialize(
        _extract_day_links(extract_latest(index_fetches, links=DAY_LINKS_EXTRACTOR))
    )
    detail_fetches = fetches.join(
        day_links.selectExpr("detail_url AS url"), "url", "left_semi"
    )
    return _join_readings(
        day_links, extract_latest(detail_fetches, readings=READINGS_EXTRACTOR)
    )


def _extract_day_links(index_pages: DataFrame) -> DataFrame:
    links = index_pages.select(
        "url", "fetched_at", "fetch_id", posexplode("links").alias("position", "link")
    )
    date_str = format_string(
        "%s-%02d",
        regexp_extract("url", INDEX_URL_PATTERN, 2),
        parse_digits(col("link.day")),
    )
    dated_links = links.withColumns(
        {
            "city": regexp_extract("url", INDEX_URL_PATTERN, 1),
            "weather_date": parse_date(date_str),
        }
    )
    deduped_links = last_per_key(
        dated_links.where("weather_date IS NOT NULL"),
        ["city", "weather_date"],
        ["fetched_at", "fetch_id", -col("position")],
    )
    return deduped_links.select(
        "city",
        "weather_date",
        resolve_url(col("url"), col("link.href")).alias("detail_url"),
    )


def _join_readings(day_links: DataFrame, pages: DataFrame) -> DataFrame:
    parsed_temps = array(
        *(parse_temperature(col("readings")[part]) for part in DAY_PARTS)
    )
    details = pages.select(
        col("url").alias("detail_url"), parsed_temps.alias("temps_f")
    )
    temps = coalesce("temps_f", array_repeat(lit(None).cast("int"), len(DAY_PARTS)))
    return join_dimension(day_links, details, "detail_url").select(
        "city", "weather_date", temps.alias("temps_f")
    )


def expand_to_day_parts(daily_temps: DataFrame) -> DataFrame:
    """Explode the output of :func:`extract_daily_temperatures` to one row per day part, in Fahrenheit and Celsius."""
    exploded = daily_temps.select(
        "city", "weather_date", posexplode("temps_f").alias("part", "temp_f")
    )
    return exploded.select(
        "city",
        "weather_date",
        get(lit(list(DAY_PARTS)), "part").alias("day_part"),
        "temp_f",
        to_celsius(col("temp_f")).alias("temp_c"),
    )


def expand_to_hours(daily_temps: DataFrame) -> DataFrame:
    """Explode the output of :func:`extract_daily_temperatures` to one row per hour, using its day part's reading."""
    exploded = daily_temps.withColumn("pickup_hour", explode(sequence(lit(0), lit(23))))
    temp_f = get("temps_f", (col("pickup_hour") / 6).cast("int"))
    return exploded.select(
        "city", "weather_date", "pickup_hour", to_celsius(temp_f).alias("temp_c")
    )
