"""Command-line interface. Each subcommand is generated from a job function's signature."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from types import NoneType, UnionType
from typing import Literal, get_args, get_origin

from pyspark.sql import SparkSession

from linemill import commands
from linemill.jobs import links, posts, ranks, suite, titles, visits
from linemill.settings import build_session

JOBS = (
    titles.word_count,
    titles.top_words,
    titles.top_word_stats,
    links.orphan_pages,
    links.top_linked_pages,
    links.popularity_league,
    suite.title_and_link_reports,
    ranks.pagerank,
    posts.tag_answer_stats,
    visits.sample_visits,
    visits.hourly_punctuality,
    visits.visitor_history,
    visits.top_meetings,
    commands.query,
    commands.load,
    commands.merge,
    commands.export,
    commands.stream,
    commands.fit,
    commands.score,
    commands.count_quarters,
    commands.merge_quarters,
    commands.pagerank_summary,
    commands.refresh_ranks,
    commands.prune_dead_ends,
)

logger = logging.getLogger("linemill")


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    """Run one command and return the exit status: 0 for success, 1 for a failed job."""
    arguments = vars(build_parser().parse_args(argv))
    job = arguments.pop("job")
    try:
        job(spark or build_session(), **arguments)
    except Exception:
        logger.exception("%s failed", job.__name__)
        return 1
    return 0


def build_parser() -> argparse.ArgumentParser:
    """Build an argument parser with one subcommand per job."""
    parser = argparse.ArgumentParser("linemill")
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for job in JOBS:
        description = inspect.getdoc(job).replace("``", "")
        summary = description.splitlines()[0]
        subparser = subparsers.add_parser(
            job.__name__, help=summary, description=description
        )
        subparser.set_defaults(job=job)
        _add_arguments(subparser, job)
    return parser


def _add_arguments(parser: argparse.ArgumentParser, job: Callable) -> None:
    """Add ``output`` and required job parameters as positional arguments, the rest as options."""
    _, *parameters = inspect.signature(job).parameters.values()
    for parameter in parameters:
        param_type = parameter.annotation
        if get_origin(param_type) is UnionType:
            (param_type,) = set(get_args(param_type)) - {NoneType}

        if param_type is bool:
            kwargs = {"action": argparse.BooleanOptionalAction}
        elif get_origin(param_type) is Literal:
            choices = get_args(param_type)
            kwargs = {
                "choices": choices,
                "metavar": parameter.name,
                "help": ", ".join(choices),
            }
        elif get_origin(param_type) is Sequence:
            kwargs = {"nargs": "+"}
        else:
            kwargs = {"type": param_type}

        if parameter.default is parameter.empty:
            parser.add_argument(parameter.name, **kwargs)
        elif parameter.name == "output":
            parser.add_argument(parameter.name, nargs="?", **kwargs)
        else:
            kwargs["help"] = f"{kwargs.get('help', '')} (default: {parameter.default})"
            flag = "--" + parameter.name.replace("_", "-")
            parser.add_argument(flag, default=parameter.default, **kwargs)
