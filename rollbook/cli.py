"""Command-line interface for listing jobs, running them and inspecting stored tables."""

from __future__ import annotations

import argparse
import inspect
import json
from collections.abc import Sequence

from pyspark.errors import AnalysisException

from rollbook import catalog
from rollbook.session import build_session
from rollbook.sources.inputs import InputError
from rollbook.sources.tables import Table


def _parse_setting(text: str) -> tuple[str, object]:
    name, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError(f"expected NAME=VALUE, not {text!r}")
    try:
        return name, json.loads(value)
    except ValueError:
        return name, value


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="rollbook", description="Rebuild and check county school-finance figures."
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")

    list_parser = subparsers.add_parser(
        "list", help="name the jobs and say what each does"
    )
    list_parser.add_argument(
        "--steps", action="store_true", help="list the single steps instead"
    )
    list_parser.set_defaults(handler=_list_command)

    run_parser = subparsers.add_parser("run", help="run a job or a single step")
    run_parser.add_argument("job")
    run_parser.add_argument(
        "--input", required=True, help="the folder of delivered tables"
    )
    run_parser.add_argument(
        "--output",
        help="the folder for stored tables; the result goes to results/<job> inside it",
    )
    run_parser.add_argument(
        "--set",
        type=_parse_setting,
        action="append",
        default=[],
        metavar="NAME=VALUE",
        help="a job parameter",
    )
    run_parser.set_defaults(handler=_run_command)

    show_parser = subparsers.add_parser("show", help="print rows of a stored table")
    show_parser.add_argument("table", help="the table's folder")
    show_parser.add_argument(
        "--quarantine", action="store_true", help="print what was set aside instead"
    )
    show_parser.set_defaults(handler=_show_command)

    locate_parser = subparsers.add_parser(
        "locate",
        help="print the folder in which other tools find a table's current rows",
    )
    locate_parser.add_argument("table", help="the table's folder")
    locate_parser.set_defaults(handler=_locate_command)

    for subparser in (run_parser, show_parser):
        subparser.add_argument(
            "--rows", type=int, default=20, help="how many rows to print"
        )
    for subparser in (run_parser, show_parser, locate_parser):
        subparser.add_argument(
            "--master", help="the Spark master, unless spark-submit sets it"
        )
    return parser


def _list_command(options: argparse.Namespace) -> None:
    for name, job in (catalog.steps() if options.steps else catalog.jobs()).items():
        print(f"{name:30}{inspect.getdoc(job).splitlines()[0]}")


def _run_command(options: argparse.Namespace) -> None:
    job = {**catalog.jobs(), **catalog.steps()}.get(options.job)
    if job is None:
        raise SystemExit(
            f"rollbook: no job is named {options.job!r}; see 'rollbook list'"
        )
    parameters = list(inspect.signature(job).parameters)[2:]
    settings = dict(options.set)
    if unknown := sorted(set(settings) - set(parameters)):
        raise SystemExit(
            f"rollbook: {options.job} has no parameter {unknown[0]!r}; it has {parameters or 'none'}"
        )
    if options.output and "output_dir" in parameters:
        settings["output_dir"] = options.output

    spark = build_session(options.master)
    result = job(spark, options.input, **settings)
    if options.output:
        result = (
            Table(spark, f"{options.output}/results/{options.job}")
            .replace(result)
            .read()
        )
    result.show(options.rows, truncate=False)


def _show_command(options: argparse.Namespace) -> None:
    table = Table(build_session(options.master), options.table)
    (table.quarantine() if options.quarantine else table.read()).show(
        options.rows, truncate=False
    )


def _locate_command(options: argparse.Namespace) -> None:
    print(Table(build_session(options.master), options.table).current_folder())


def main(argv: Sequence[str] | None = None) -> None:
    options = _build_parser().parse_args(argv)
    try:
        options.handler(options)
    except (InputError, FileNotFoundError) as error:
        raise SystemExit(f"rollbook: {error}") from error
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        raise SystemExit(
            f"rollbook: {error.getMessageParameters()['path']} does not exist"
        ) from error
