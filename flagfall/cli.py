"""Run the taxi trip warehouse. Cluster settings come from spark-submit or Spark's configuration."""

import logging
import re
from argparse import ArgumentParser, ArgumentTypeError
from collections.abc import Callable, Iterable, Sequence
from datetime import date

from flagfall import commands
from flagfall.functions.periods import Period
from flagfall.operators.dimensions import CALENDAR_START, CALENDAR_END
from flagfall.plans.quality import CheckFailure
from flagfall.plans.reports import TRAINERS, REPORTS
from flagfall.queries import get_named_queries
from flagfall.session import create_session

log = logging.getLogger(__name__)


def main(arguments: Sequence[str] | None = None) -> int:
    """Run one command. The exit status is 1 if a check fails, and 2 if a location is unusable."""
    options = _build_parser().parse_args(arguments)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("flagfall").setLevel(logging.INFO)
    try:
        return options.command(create_session(), options) or 0
    except (CheckFailure, FileNotFoundError, FileExistsError) as problem:
        log.error("%s", problem)
        return 1 if isinstance(problem, CheckFailure) else 2


def _period(text: str) -> Period:
    if match := re.fullmatch(r"([0-9]{4})-([0-9]{2})", text):
        return match.groups()
    raise ArgumentTypeError(f"{text!r} is not YYYY-MM")


def _choice_kwargs(names: Iterable[str]) -> dict[str, object]:
    return {"choices": sorted(names), "metavar": "name", "help": "%(choices)s"}


_DATE_KWARGS = {"type": date.fromisoformat, "metavar": "YYYY-MM-DD"}
_MONTH_KWARGS = {"type": _period, "metavar": "YYYY-MM"}

# The arguments that several commands take.
_SHARED_OPTIONS = {
    "--warehouse": {"required": True, "help": "folder of the warehouse"},
    "--target": {"default": "dev", "help": "prefix of its namespaces (default: dev)"},
    "--bronze": {"help": "folder of Bronze, if it lies outside the warehouse"},
    "--landing": {"required": True, "help": "folder where monthly files arrive"},
    "--seeds": {"required": True, "help": "folder with the four CSV lookups"},
    "--full-refresh": {"action": "store_true", "help": "rebuild the fact from scratch"},
    "--keep-going": {"action": "store_true", "help": "build on despite failed checks"},
    "--calendar": {
        **_DATE_KWARGS,
        "nargs": 2,
        "default": (CALENDAR_START, CALENDAR_END),
        "help": f"first and last day of the date dimension (default: {CALENDAR_START} {CALENDAR_END})",
    },
    "--out": {
        "help": "new folder for the whole result; without it, the first rows are shown"
    },
}
_WAREHOUSE_OPTIONS = ("--warehouse", "--target")
_BRONZE_OPTIONS = (*_WAREHOUSE_OPTIONS, "--bronze")
_BUILD_OPTIONS = (
    *_BRONZE_OPTIONS,
    "--seeds",
    "--full-refresh",
    "--keep-going",
    "--calendar",
)


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="flagfall", description=__doc__)
    parsers = parser.add_subparsers(required=True, metavar="command")

    def command(action: Callable, *shared: str) -> ArgumentParser:
        own = parsers.add_parser(
            action.__name__, help=action.__doc__, description=action.__doc__
        )
        own.set_defaults(command=action)
        for flag in shared:
            own.add_argument(flag, **_SHARED_OPTIONS[flag])
        return own

    command(commands.run, "--landing", *_BUILD_OPTIONS)
    command(commands.ingest, "--landing", *_BRONZE_OPTIONS)
    command(commands.load, "--landing", *_BRONZE_OPTIONS)
    command(commands.seed, "--seeds", *_WAREHOUSE_OPTIONS)
    command(commands.build, *_BUILD_OPTIONS)
    command(commands.check, *_BRONZE_OPTIONS)
    command(commands.repair, *_BRONZE_OPTIONS)

    own = command(commands.promote, *_BRONZE_OPTIONS)
    own.add_argument("delivery", help="Parquet file or folder")
    own.add_argument(
        "--add-columns", action="store_true", help="let Bronze gain its new columns"
    )

    own = command(commands.admit, *_WAREHOUSE_OPTIONS)
    own.add_argument(
        "--messages", required=True, help="folder where notifications arrive"
    )
    own.add_argument(
        "--objects", required=True, help="inventory of the buckets, as Parquet"
    )

    own = command(commands.backfill, *_BRONZE_OPTIONS)
    own.add_argument(
        "--first", **_MONTH_KWARGS, help="first month (default: the earliest)"
    )
    own.add_argument("--last", **_MONTH_KWARGS, help="last month (default: the latest)")

    own = command(commands.reload, *_BRONZE_OPTIONS)
    own.add_argument("months", nargs="+", **_MONTH_KWARGS)
    own.add_argument(
        "--keep-withdrawn", action="store_true", help="merge by key; delete nothing"
    )
    own.add_argument(
        "--late", action="store_true", help="also load rows of earlier months"
    )
    own.add_argument(
        "--months-late", type=int, help="as --late, but at most so many months back"
    )

    own = command(commands.stream, *_BRONZE_OPTIONS)
    own.add_argument(
        "name", **_choice_kwargs(["uploads", "marts", *commands.TRIP_STREAMS])
    )
    own.add_argument("--source", required=True, help="folder to follow")
    own.add_argument(
        "--every", help='keep running, with a batch every "1 minute" or so'
    )
    own.add_argument(
        "--batch-bytes", type=int, help="take a backlog in batches of about this size"
    )
    own.add_argument(
        "--state-partitions", type=int, help="parts of its state; fixed once started"
    )

    command(commands.report, *_BRONZE_OPTIONS).add_argument(
        "names", nargs="+", **_choice_kwargs(REPORTS)
    )

    own = command(commands.train, *_BRONZE_OPTIONS)
    own.add_argument("name", **_choice_kwargs(TRAINERS))
    own.add_argument(
        "--before", required=True, **_DATE_KWARGS, help="first day that is held out"
    )

    command(commands.sql, *_BRONZE_OPTIONS, "--out").add_argument("statement")

    own = command(commands.query, "--out")
    own.add_argument("name", **_choice_kwargs(get_named_queries()))
    own.add_argument("--data", required=True, help="folder with the source tables")

    command(commands.tidy, *_WAREHOUSE_OPTIONS)
    return parser
