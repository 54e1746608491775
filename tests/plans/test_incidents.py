import json
from datetime import date, datetime

import pytest

from gleanery.plans.incidents import queries
from gleanery.plans.incidents.collect import scan_collected_reports
from tests.support import (
    assert_rows_equal,
    make_fetch,
    with_row_numbers,
    list_part_files,
    collect_tuples,
    read_output_csv,
    read_output_json,
)

VIEW_INCIDENT_LINK = "<a href='/incident/1'>View\n Incident</a>"


def row(incident_id, killed=0, address="1 Elm St", links=VIEW_INCIDENT_LINK):
    cells = [
        incident_id,
        "January 5, 2024",
        "State",
        "Town",
        address,
        killed,
        0,
        0,
        0,
        0,
        links,
    ]
    return "<tr>" + "".join(f"<td>{cell}</td>" for cell in cells)


def make_results_page(query_string, *rows, at="2024-01-06T00:00", last_page=None):
    pager = f"<a title='Go to last page' href='?page={last_page}'>" if last_page else ""
    html = (
        f"<table class='responsive x'><tr><th>Incident ID{''.join(rows)}</table>{pager}"
    )
    return make_fetch("incidents", f"https://site/query/t?{query_string}", html, at)


def geocodes(*requests):
    """Build geocode rows one minute apart from ``(address, response)`` pairs. A ``(lat, lng)`` tuple becomes a successful response."""

    def build_response(result):
        if isinstance(result, tuple):
            return json.dumps(
                [{"geometry": {"location": dict(zip(("lat", "lng"), result))}}]
            )
        return result

    rows = [
        {
            "address": address,
            "response": build_response(result),
            "requested_at": datetime(2024, 1, 1, 0, minute),
        }
        for minute, (address, result) in enumerate(requests)
    ]
    return with_row_numbers(rows[::-1], "request_id")


@pytest.fixture(scope="module")
def crawl(land):
    row_with_source = row(
        1, 1, links=VIEW_INCIDENT_LINK + "<a href='//news/a?b=1&amp;c'>View Source</a>"
    )
    pages = [
        make_results_page(
            "day=2024-01-05",
            row_with_source,
            "<tr><td>short",
            row(2, links="none"),
            row("N/A", address=" "),
            row(1, "N/A"),
        ),
        make_results_page(
            "day=2023-12-31", row(1, 7), row(3, 1), at="2023-12-31T23:59"
        ),
        make_results_page("day=2023-11-01", row(3, 9), row(4), at="2023-11-02T00:00"),
    ]
    return land(
        crawl_pages=pages,
        geocodes=geocodes(
            ("1 Elm St, Town, State", (1, 2.5)), (", Town, State", (3, 4))
        ),
    )


def test_extract_records_skipped_rows_and_preserves_row_positions(
    spark, crawl, tmp_path
):
    incidents_df = queries.incident_extract(
        spark, crawl, str(tmp_path), month="2024-01"
    )
    expected_links = [
        (1, "https://site/incident/1", "https://news/a?b=1&c"),
        *[(n, "https://site/incident/1", "") for n in (4, 5)],
    ]
    assert_rows_equal(
        incidents_df.select("row_pos", "incident_link", "source_link"), expected_links
    )
    skipped_rows = [
        (record["row_pos"], record["reason"])
        for record in read_output_json(tmp_path / "skipped_rows")
    ]
    assert skipped_rows == [(2, "cell_count"), (3, "incident_link")]
    assert len(read_output_csv(tmp_path / "collected")) == 3


def test_date_range_is_inclusive_and_empty_result_writes_no_file(
    spark, crawl, tmp_path
):
    assert (
        queries.incident_extract(
            spark, crawl, start="2023-11-01", end="2023-12-31"
        ).count()
        == 4
    )
    assert queries.incident_extract(
        spark, crawl, str(tmp_path), start="2024-01-06"
    ).isEmpty()
    assert not (tmp_path / "collected").exists()


def test_empty_result_clears_output_of_previous_run(spark, crawl, tmp_path):
    for month in ("2024-01", "2024-02"):
        queries.incident_extract(spark, crawl, str(tmp_path), month=month)
    assert list_part_files(tmp_path / "collected") == []
    assert scan_collected_reports(spark, str(tmp_path / "collected")).isEmpty()


def test_table_load_is_idempotent_and_writes_typed_geocoded_rows(
    spark, crawl, tmp_path
):
    for _ in range(2):
        loaded_df = queries.incident_table_load(spark, crawl, str(tmp_path))
    assert loaded_df.count() == 7
    null_id_df = loaded_df.where("incident_id IS NULL").select(
        "incident_date", "address", "latitude", "longitude"
    )
    assert collect_tuples(null_id_df) == [(date(2024, 1, 5), "", 3.0, 4.0)]


def test_hotspots_cluster_across_antimeridian_and_deduplicate_incidents(spark, land):
    # At the equator, 0.004 degrees of longitude is 445 m.
    coords_by_address = {
        "west": (0, 179.996),
        "line": (0, -180),
        "east": (0, -179.996),
        "fringe": (0, -179.992),
    }
    coords_by_address |= {"lone": (50, 8), "sparse": (10, 10), "nowhere": (91, 0)}
    addresses = [
        "east",
        "west",
        "west",
        "line",
        "fringe",
        *["lone"] * 3,
        *["sparse"] * 2,
        *["nowhere"] * 3,
    ]
    reports = [
        row(incident_id, killed=1, address=address)
        for incident_id, address in enumerate(addresses, 1)
    ]
    updated_reports = [
        row(2, killed=5, address="west"),
        row(6, killed="N/A", address="lone"),
        row(9, address="sparse"),
    ]
    pages = [
        make_results_page("a", *reports, row("N/A", address="sparse")),
        make_results_page("b", *updated_reports, at="2024-02-01T00:00"),
    ]
    stops = [
        (1, 179.992),
        (1, 179.992),
        (1, 180.0),
        (2, -179.9925),
        (3, -179.99),
        (4, None),
    ]
    tables = land(
        crawl_pages=pages,
        geocodes=geocodes(
            *[
                (f"{address}, Town, State", coords)
                for address, coords in coords_by_address.items()
            ]
        ),
        bus_stops=[
            {"path_id": path_id, "latitude": 0.0, "longitude": longitude}
            for path_id, longitude in stops
        ],
    )
    expected = [(1, 4, 0.0, -180.0, 8, 0, 2), (6, 3, 50.0, 8.0, 2, 0, 0)]
    assert_rows_equal(
        queries.incident_hotspot_report(spark, tables, min_incidents=3), expected
    )


def test_upsert_replaces_entire_row_with_latest_report_and_is_idempotent(
    spark, crawl, tmp_path
):
    for _ in range(2):
        current_df = queries.incident_upsert(spark, crawl, str(tmp_path))
        assert_rows_equal(
            current_df.select("incident_id", "victims_killed"),
            [(1, None), (3, 1), (4, 0)],
        )
    assert_rows_equal(
        spark.read.parquet(str(tmp_path / "without_id")).select("incident_id"),
        [("N/A",)],
    )


def test_crawl_coverage_counts_only_pages_within_pagination_range(spark, land):
    pages = [
        make_results_page("day=2024-01-01", row(1), last_page=4),
        *(
            make_results_page(f"day=2024-01-01&page={page}", row(1))
            for page in (1, 1, "02", 4, 5)
        ),
        make_fetch("incidents", "https://site/query/t?day=2024-01-01&page=3", None),
        make_results_page("day=2024-01-03", "<tr><td> No Available Data "),
        make_results_page("x=1&day=2024-01-03", row(1)),
        make_results_page("day=2024-01-04", row(1), last_page=999_999_999),
        make_results_page("day=2024-01-05", row(1), last_page=10**9),
        *(
            make_results_page(f"x={search_id}&day=2024-01-06", row(1), last_page=10**40)
            for search_id in range(2)
        ),
        make_results_page("day=2024-02-30", row(1)),
    ]
    daily_counts = [
        (1, 5, 2),
        (0, 0, 0),
        (2, 1, 0),
        (1, 10**9, 10**9 - 1),
        (1, 10**9 + 1, 10**9),
        (2, 2**63 - 1, 2**63 - 1),
    ]
    expected = [
        (date(2024, 1, day), *counts) for day, counts in enumerate(daily_counts, 1)
    ]
    assert_rows_equal(
        queries.incident_crawl_coverage(spark, land(crawl_pages=pages)), expected
    )
