"""Command-line interface: one subcommand per query or file job, with arguments derived from its signature."""

import argparse
import inspect
import logging
from collections.abc import Mapping, Sequence

from gleanery.plans.cars.profile import profile_report
from gleanery.plans.ratings.summaries import (
    summarize_movie_files,
    summarize_product_files,
)
from gleanery.plans.sentiment.tweets import count_sentiments, sample_terms
from gleanery.plans.taxi.trips import merge_months
from gleanery.plans.texts.counts import count_words, merge_counts
from gleanery.registry import Query, get_all_queries
from gleanery.session import build_session
from gleanery.sources.csv_files import write_csv
from gleanery.sources.exports import write_parquet
from gleanery.sources.json_files import write_json_lines

FILE_JOBS = (
    count_sentiments,
    count_words,
    merge_counts,
    merge_months,
    profile_report,
    sample_terms,
    summarize_movie_files,
    summarize_product_files,
)
WRITERS = {
    "parquet": write_parquet,
    "csv": write_csv,
    "json": write_json_lines,
}


def build_parser(jobs: Sequence[Query] | None = None) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="gleanery", description="Run a query on landed tables, or a job on files."
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for job in jobs or (*get_all_queries().values(), *FILE_JOBS):
        description = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            job.__name__, help=description.splitlines()[0], description=description
        )
        subparser.set_defaults(job=job)
        for parameter in list(inspect.signature(job).parameters.values())[1:]:
            _add_argument(subparser, parameter)
        subparser.add_argument(
            "--save",
            metavar="PATH",
            help="store the result here instead of showing its first rows",
        )
        subparser.add_argument(
            "--format", choices=WRITERS, default="parquet", help="the format for --save"
        )
    return parser


def _add_argument(
    parser: argparse.ArgumentParser, parameter: inspect.Parameter
) -> None:
    flag = "--" + parameter.name.replace("_", "-")
    default = parameter.default
    if default is parameter.empty:
        parser.add_argument(parameter.name)
    elif default is None:
        parser.add_argument(flag)
    elif isinstance(default, bool):
        parser.add_argument(
            flag, action=argparse.BooleanOptionalAction, default=default
        )
    elif isinstance(default, tuple):
        parser.add_argument(
            flag, nargs="*", default=default, help="default: " + " ".join(default)
        )
    elif not isinstance(default, Mapping):
        parser.add_argument(
            flag, type=type(default), default=default, help=f"default: {default}"
        )


def main(
    argv: Sequence[str] | None = None, jobs: Sequence[Query] | None = None
) -> None:
    options = vars(build_parser(jobs).parse_args(argv))
    job, output_path, file_format = (
        options.pop(name) for name in ("job", "save", "format")
    )
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("gleanery").setLevel(logging.INFO)
    result = job(build_session(f"gleanery {job.__name__}"), **options)
    if output_path:
        WRITERS[file_format](result, output_path)
    else:
        result.show()
