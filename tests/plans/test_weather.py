from datetime import date

import pytest

from gleanery.operators import pages
from gleanery.plans.weather import queries
from tests.plans.test_taxi import make_trip
from tests.support import assert_rows_equal, make_fetch, collect_tuples, read_output_csv


def index(host, fetched_at, *day_links):
    items = "".join(
        f"<li class='foreacast-archive'><a href='{href}'><div>{day}</div></a>"
        for day, href in day_links
    )
    return make_fetch(
        "weather",
        f"https://{host}/forecast/port-velmar/2024-02/",
        f"<ul class=ww-month>{items}</ul>",
        fetched_at,
    )


def make_detail_page(name, **readings):
    rows = [
        f"<tr class={day_part}><td class=weather-temperature><span>{text}</span>"
        for day_part, text in readings.items()
    ]
    return make_fetch(
        "weather", f"https://new/{name}", f"<table>{''.join(rows)}</table>"
    )


@pytest.fixture(scope="module")
def tables(land):
    fetches = [
        index(
            "new",
            "2024-03-02T00:00",
            (" 1 ", "/first"),
            (1, "/other"),
            (30, "/other"),
            ("x", "/other"),
        ),
        index("old", "2024-03-01T00:00", (1, "//new/other"), (29, "/never-fetched")),
        make_detail_page("first", night="&minus;4&deg;", morning="+41°", day="n/a"),
        make_detail_page("other", night="99"),
    ]
    return land(
        crawl_pages=fetches,
        taxi_trips=[
            make_trip(f"2024-02-{time}")
            for time in ("01 05:59", "29 06:00", "02 06:00")
        ],
    )


def test_joins_trips_to_weather_by_date(spark, tables):
    first_day = date(2024, 2, 1)
    last_day = date(2024, 2, 29)
    expected = [
        (first_day, "Night", -20.0, 1),
        (first_day, "Morning", 5.0, 0),
        (last_day, "Night", None, 0),
        (last_day, "Morning", None, 1),
    ]
    expected += [
        (day, day_part, None, 0)
        for day in (first_day, last_day)
        for day_part in ("Day", "Evening")
    ]
    assert_rows_equal(queries.weather_day_part_demand(spark, tables), expected)


def test_correlation_matrix_has_matching_row_and_column_labels(spark, tables, tmp_path):
    queries.weather_demand_correlation(spark, tables, str(tmp_path))
    matrix = read_output_csv(tmp_path / "correlation_matrix")
    assert len(matrix) == 8 and ["variable"] + [
        row["variable"] for row in matrix
    ] == list(matrix[0])
    assert (matrix[4]["morning_trips"], matrix[0]["night_temp"]) == ("-1.0", "")


def test_parses_only_pages_for_target_city(spark, land, monkeypatch):
    other_city_index = index("new", "2024-03-01T00:00", (1, "/abroad"))
    other_city_index["url"] = other_city_index["url"].replace(
        "port-velmar", "elsewhere"
    )
    target_pages = [
        index("new", "2024-03-01T00:00", (1, "/first")),
        make_detail_page("first", night="32"),
    ]
    parsed_urls, original_extract = [], pages.extract

    def spy_extract(fetches, **kwargs):
        parsed_urls.extend(url for (url,) in collect_tuples(fetches.select("url")))
        return original_extract(fetches, **kwargs)

    monkeypatch.setattr(pages, "extract", spy_extract)
    demand = queries.weather_day_part_demand(
        spark,
        land(
            crawl_pages=[
                *target_pages,
                other_city_index,
                make_detail_page("abroad", night="1"),
            ]
        ),
    )
    assert collect_tuples(demand.select("temp_c").dropna()) == [
        (0.0,)
    ] and parsed_urls == [page["url"] for page in target_pages]
