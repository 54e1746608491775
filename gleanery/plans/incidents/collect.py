"""Extract incident reports from the result pages of single-day searches."""

import calendar
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    element_at,
    lit,
    posexplode,
    size,
    transform,
)

from gleanery.functions.arrays import find_first
from gleanery.functions.times import parse_date
from gleanery.functions.urls import get_query_parameter, resolve_url
from gleanery.operators.cleaning import first_failed_check
from gleanery.operators.fields import attribute, collapsed, every, first, record, text
from gleanery.operators.pages import extract_latest
from gleanery.parallel import run_concurrently
from gleanery.scratch import materialize
from gleanery.sources.csv_files import scan_csv, write_csv
from gleanery.sources.json_files import write_json_lines
from gleanery.sources.parquet_files import create_empty_df
from gleanery.sources.storage import exists

# The result table's data columns, and the labels of the two links in the final column that follows them.
COUNT_COLUMNS = (
    "victims_killed",
    "victims_injured",
    "suspects_killed",
    "suspects_injured",
    "suspects_arrested",
)
CELL_COLUMNS = (
    "incident_id",
    "incident_date",
    "state",
    "city_or_county",
    "address",
    *COUNT_COLUMNS,
)
LINK_LABELS = {"incident_link": "View Incident", "source_link": "View Source"}

CSV_SCHEMA = "fetch_id bigint, row_pos int, " + ", ".join(
    f"{name} string" for name in (*CELL_COLUMNS, *LINK_LABELS)
)

_LINK_FIELD = record(text=text(style=collapsed), href=attribute("", "href"))
_CELL_FIELD = record(text=text(style=collapsed), links=every("a[href]", _LINK_FIELD))
RESULT_ROWS_FIELD = first(
    "table.responsive",
    every("tr", every("td", _CELL_FIELD, nested=False), nested=False),
)


def parse_search_date(url: Column) -> Column:
    return parse_date(get_query_parameter(url, "day"))


def validate_rows(pages: DataFrame) -> DataFrame:
    """Explode pages extracted with ``rows=RESULT_ROWS_FIELD`` into data rows, setting ``reason`` on invalid ones."""
    data_rows = F.filter("rows", lambda cells: size(cells) > 0)
    exploded_df = pages.select(
        "fetch_id", "fetched_at", "url", posexplode(data_rows).alias("index", "row")
    )
    links = element_at("row", -1)["links"]

    def get_href(label: str) -> Column:
        return find_first(links, lambda link: link["text"] == label)["href"]

    parsed_df = exploded_df.select(
        "fetch_id",
        "fetched_at",
        "url",
        (col("index") + 1).alias("row_pos"),
        col("row.text").alias("cells"),
        *(get_href(label).alias(name) for name, label in LINK_LABELS.items()),
    )
    checks = {
        "cell_count": size("cells") == len(CELL_COLUMNS) + 1,
        "incident_link": col("incident_link").isNotNull(),
    }
    return parsed_df.withColumn("reason", first_failed_check(checks))


def select_valid_reports(rows: DataFrame) -> DataFrame:
    """Return the rows that passed :func:`validate_rows`, with one string column per cell and absolute link URLs."""
    urls = transform(
        array(*LINK_LABELS),
        lambda href: coalesce(resolve_url(col("url"), href), lit("")),
    )
    valid_df = rows.where("reason IS NULL").withColumn("urls", urls)
    return valid_df.selectExpr(
        "fetch_id",
        "fetched_at",
        "row_pos",
        *(f"get(cells, {index}) AS {name}" for index, name in enumerate(CELL_COLUMNS)),
        *(f"urls[{index}] AS {name}" for index, name in enumerate(LINK_LABELS)),
    )


def collect_incidents(
    fetches: DataFrame,
    csv_path: str,
    skipped_path: str,
    start: str | None = None,
    end: str | None = None,
    month: str | None = None,
) -> DataFrame:
    """Write the reports from the latest result pages as CSV, record the skipped rows, and return the reports.

    ``start`` and ``end`` (``yyyy-MM-dd``, inclusive) or ``month`` (``yyyy-MM``) filter by search date before any
    page is parsed. If there are no reports, no CSV file is written and any file from an earlier run is removed.
    """
    rows = materialize(
        validate_rows(
            extract_latest(
                _filter_by_search_date(fetches, start, end, month),
                rows=RESULT_ROWS_FIELD,
            )
        )
    )
    skipped_df = rows.where("reason IS NOT NULL").select(
        "fetch_id", "url", "row_pos", "reason", "cells"
    )
    reports = select_valid_reports(rows).drop("fetched_at")

    def write_reports() -> None:
        if not reports.isEmpty():
            write_csv(reports, csv_path)
        elif exists(fetches.sparkSession, csv_path):
            # An empty partitioned write creates no file, whereas an unpartitioned one would leave a header-only file.
            writer = reports.write.partitionBy("fetch_id").option(
                "partitionOverwriteMode", "static"
            )
            writer.csv(csv_path, mode="overwrite")

    run_concurrently(
        fetches.sparkSession,
        write_reports,
        lambda: write_json_lines(skipped_df, skipped_path),
    )
    return reports


def _filter_by_search_date(
    fetches: DataFrame, start: str | None, end: str | None, month: str | None
) -> DataFrame:
    if month:
        if start or end:
            raise ValueError("give either a month or a range of days")
        first_day = date.fromisoformat(f"{month}-01")
        last_day = first_day.replace(
            day=calendar.monthrange(first_day.year, first_day.month)[1]
        )
    elif start or end:
        first_day = date.fromisoformat(start) if start else date.min
        last_day = date.fromisoformat(end) if end else date.max
    else:
        return fetches
    if first_day > last_day:
        raise ValueError(f"the range from {first_day} to {last_day} has no days")
    return fetches.where(
        parse_search_date(col("url")).between(
            first_day.isoformat(), last_day.isoformat()
        )
    )


def scan_collected_reports(spark: SparkSession, csv_path: str) -> DataFrame:
    """Read the reports written by :func:`collect_incidents`. Return an empty DataFrame if the path does not exist."""
    if not exists(spark, csv_path):
        return create_empty_df(spark, CSV_SCHEMA)
    return scan_csv(spark, csv_path, CSV_SCHEMA).fillna("")
