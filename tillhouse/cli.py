"""Command-line interface that exposes each job and report as a subcommand, with its parameters as arguments."""

import argparse
import inspect
import json
import logging
from collections.abc import Callable, Collection, Mapping, Sequence
from datetime import date, datetime
from decimal import Decimal
from pathlib import Path

from pyspark.sql import SparkSession

from tillhouse.catalogue import discover_jobs
from tillhouse.functions.dates import Period
from tillhouse.model.classes import CLASS_RULES, ClassRule
from tillhouse.model.dimensions import FULL_HISTORY, LEAN_HISTORY, DimensionSet
from tillhouse.runtime import build_session
from tillhouse.sources.databases import Database
from tillhouse.streaming.batches import StreamTrigger


def period(text: str) -> Period:
    start, end = text.split("..")
    return Period(date.fromisoformat(start), date.fromisoformat(end))


def history(name: str) -> DimensionSet:
    if name not in (dimension_sets := {"full": FULL_HISTORY, "lean": LEAN_HISTORY}):
        raise ValueError(name)
    return dimension_sets[name]


def class_rule(name: str) -> ClassRule:
    if name not in CLASS_RULES:
        raise ValueError(name)
    return CLASS_RULES[name]


def databases(path: str) -> dict[str, Database]:
    """Load connection settings from a JSON file, which keeps passwords out of the process list."""
    return {
        subsystem: Database(**config)
        for subsystem, config in json.loads(Path(path).read_text()).items()
    }


# argparse options for each parameter type. Parameters of other types can only be set from Python.
ARGPARSE_OPTIONS_BY_TYPE = {
    str: {},
    str | None: {},
    int: {"type": int},
    int | None: {"type": int},
    bool: {"action": argparse.BooleanOptionalAction},
    Decimal: {"type": Decimal},
    date: {"type": date.fromisoformat, "metavar": "DATE"},
    datetime: {"type": datetime.fromisoformat, "metavar": "TIME"},
    Sequence[datetime]: {
        "type": datetime.fromisoformat,
        "metavar": "TIME",
        "nargs": "+",
    },
    Collection[str]: {"nargs": "+"},
    Period: {"type": period, "metavar": "FIRST..LAST"},
    DimensionSet: {"type": history, "metavar": "full|lean"},
    ClassRule: {"type": class_rule, "metavar": "|".join(CLASS_RULES)},
    StreamTrigger: {
        "type": lambda interval: StreamTrigger(every=interval),
        "metavar": "INTERVAL",
    },
    Mapping[str, Database]: {"type": databases, "metavar": "CONNECTIONS.json"},
}


def _add_job_subcommand(subparsers, name: str, job: Callable) -> None:
    description = inspect.getdoc(job)
    subparser = subparsers.add_parser(
        name, help=description.splitlines()[0], description=description
    )
    subparser.set_defaults(job=job)
    signature = inspect.signature(job)
    for parameter in list(signature.parameters.values())[1:]:
        if parameter.default is parameter.empty:
            subparser.add_argument(
                parameter.name, **ARGPARSE_OPTIONS_BY_TYPE[parameter.annotation]
            )
        elif parameter.annotation in ARGPARSE_OPTIONS_BY_TYPE:
            flag = "--" + parameter.name.replace("_", "-")
            subparser.add_argument(
                flag,
                default=argparse.SUPPRESS,
                **ARGPARSE_OPTIONS_BY_TYPE[parameter.annotation],
            )
    if signature.return_annotation is not None:
        subparser.add_argument(
            "--output",
            help="write the result to this new Parquet folder instead of showing it",
        )


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="tillhouse", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for name, job in sorted(discover_jobs().items()):
        _add_job_subcommand(subparsers, name, job)
    return parser


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    options = vars(build_parser().parse_args(argv))
    job = options.pop("job")
    output_dir = options.pop("output", None)
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("tillhouse").setLevel(logging.INFO)
    result_df = job(spark or build_session(), **options)
    if output_dir:
        result_df.write.parquet(output_dir)
    elif result_df is not None:
        result_df.show(50, truncate=60)
