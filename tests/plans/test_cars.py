import math

import pytest

from gleanery.registry import get_all_queries
from tests.support import with_row_numbers, read_output_csv, read_output_lines

QUERIES = {
    name: query for name, query in get_all_queries().items() if name.startswith("car_")
}


@pytest.fixture(scope="module")
def tables(land):
    columns = ("car_name", "mpg", "cyl", "disp", "hp", "wt", "vs", "am", "gear")
    cars = [
        ("Aria", 21.0, 6, 160.0, 110, 0.0, 1, 0, 4),
        ("Aria", 21.0, 6, 160.0, 110, 0.0, 1, 0, 4),
        ("aria ", 33.5, 4, math.inf, 60, -0.0, 1, 0, 4),
        ('Bolt, "GT"\n', 12.0, 8, 400.0, None, 5.0, 1, 2, 6),
        ("", math.nan, 8, 350.0, 250, math.nan, 1, None, 7),
        (None, 18.0, None, 250.0, 140, None, 1, 1, None),
    ]
    return land(cars=with_row_numbers([dict(zip(columns, car)) for car in cars])[::-1])


def test_profile_report_writes_all_tables_from_csv_with_unnamed_column(
    spark, tables, tmp_path
):
    QUERIES["car_profile_report"](spark, tables, str(tmp_path))
    assert read_output_lines(tmp_path / "cars")[0].startswith(",mpg,")
    report = {
        table_dir.name: read_output_csv(table_dir)
        for table_dir in (tmp_path / "report").iterdir()
    }
    assert report.keys() == {
        "summary",
        "schema",
        "crosstab",
        "histograms",
        "correlations",
        "fitted_lines",
    }
    assert all(report.values()) and report["schema"][0]["column_name"] == "car_name"
