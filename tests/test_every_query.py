"""Tests for behavior common to all queries."""

from concurrent.futures import ThreadPoolExecutor

from gleanery.cli import build_parser, main
from gleanery.registry import get_all_queries
from tests.support import read_output_csv

# These reports describe columns rather than rows, so their row count is fixed.
EMPTY_INPUT_ROW_COUNTS = {
    "car_correlation_matrix": 121,
    "car_distinct_counts": 12,
    "car_gear_grid": 6,
    "car_profile_report": 11,
    "car_schema_profile": 12,
    "weather_demand_correlation": 64,
}


def test_all_queries_accept_empty_tables_and_can_share_a_session(spark, land):
    queries = get_all_queries()
    empty_data_dir = land()
    initial_conf = spark.conf.getAll
    with ThreadPoolExecutor(6) as pool:
        row_counts = pool.map(
            lambda query: len(query(spark, empty_data_dir).collect()), queries.values()
        )
    assert (
        dict(zip(queries, row_counts))
        == dict.fromkeys(queries, 0) | EMPTY_INPUT_ROW_COUNTS
    )
    assert spark.conf.getAll == initial_conf


def test_each_query_has_a_cli_subcommand():
    parser = build_parser()
    for name, query in get_all_queries().items():
        assert parser.parse_args([name, "tables"]).job is query


def test_cli_passes_options_and_saves_result(spark, land, tmp_path):
    input_dir = land(
        forum_posts=[
            {"row_no": 1, "title": "Brakes"},
            {"row_no": 2, "body": "brakes"},
            {"row_no": 3},
        ]
    )
    options = [
        "--keywords",
        "brake",
        "tyre",
        "--columns",
        "title",
        "--save",
        str(tmp_path),
        "--format",
        "csv",
    ]
    main(["forum_keyword_search", input_dir, *options])
    assert [row["row_no"] for row in read_output_csv(tmp_path)] == ["1"]


def test_file_jobs_run_on_raw_files(spark, tmp_path):
    # Synthetic tweets written for this test.
    (tmp_path / "tweets.csv").write_bytes(
        b'"0","1","","","","so so sad"\n"4","2","","","","caf\xe9"\n'
    )
    output_dir = str(tmp_path / "result")
    main(
        [
            "sample_terms",
            str(tmp_path / "tweets.csv"),
            "--terms",
            "1",
            "--save",
            output_dir,
            "--format",
            "csv",
        ]
    )
    assert {row["label"]: row["term"] for row in read_output_csv(output_dir)} == {
        "negative": "so",
        "positive": "café",
    }
