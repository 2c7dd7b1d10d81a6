"""Command-line interface with one subcommand per job."""

import logging
from argparse import ArgumentParser, Namespace
from collections.abc import Iterable, Sequence

from fareloom.commands import batch, models, quality, reports, streams, upkeep
from fareloom.commands.options import Command
from fareloom.period import Period
from fareloom.session import build_session


def build_parser(
    program: str, description: str, commands: Iterable[Command]
) -> ArgumentParser:
    parser = ArgumentParser(prog=program, description=description)
    parser.add_argument(
        "--local-cores", type=int, help="run on this machine instead of a cluster"
    )
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for command in commands:
        job = command.job
        subparser = subparsers.add_parser(
            job.__name__.replace("_", "-"), help=job.__doc__, description=job.__doc__
        )
        subparser.set_defaults(job=job)
        for add_option in command.options:
            add_option(subparser)
    return parser


def parse_arguments(argv: Sequence[str] | None = None) -> Namespace:
    """Parse command-line arguments, rejecting invalid dates before a Spark session is started."""
    commands = (
        command
        for module in (batch, quality, upkeep, reports, models, streams)
        for command in module.COMMANDS
    )
    parser = build_parser(
        "fareloom", "Clean, store and analyse taxi trip records with Spark.", commands
    )
    args = parser.parse_args(argv)
    if "first_day" in args:
        try:
            args.period = Period.parse(args.first_day, args.last_day)
        except ValueError as error:
            parser.error(str(error))
    return args


def run_job(args: Namespace) -> None:
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("fareloom").setLevel(logging.INFO)
    with build_session(f"fareloom {args.job.__name__}", args.local_cores) as spark:
        args.job(spark, args)


def main(argv: Sequence[str] | None = None) -> None:
    run_job(parse_arguments(argv))
