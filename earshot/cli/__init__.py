"""Command-line interface with one subcommand per job, for use with a scheduler or ``spark-submit``."""

import argparse
import inspect
import logging
from collections.abc import Sequence

from pyspark.sql import SparkSession

from earshot.cli import batch, readers, streams
from earshot.cli.commands import Call, Command
from earshot.queries.registry import get_all_queries
from earshot.session import build_session

COMMANDS = {
    member.name: member
    for module in (readers, batch, streams)
    for member in vars(module).values()
    if isinstance(member, Command)
}


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "earshot", description="Social listening on Apache Spark."
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="command")
    subparsers.add_parser("list", help="List the ready-made queries.")
    for name, command in COMMANDS.items():
        command.declare(
            subparsers.add_parser(
                name, help=command.run.__doc__, description=command.run.__doc__
            )
        )
    return parser


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    args = build_parser().parse_args(argv)
    if args.command == "list":
        for name, query in sorted(get_all_queries().items()):
            print(f"{name:32}{inspect.getdoc(query)}")
        return
    logging.basicConfig()
    logging.getLogger("earshot").setLevel(logging.INFO)
    COMMANDS[args.command].run(Call(spark or build_session(), args))
