"""Parse command-line arguments and run the selected command."""

from __future__ import annotations

import argparse
import logging
import sys
from collections.abc import Sequence

from pyspark.errors import AnalysisException

import millrace
from millrace.audit.reconcile import VerificationError
from millrace.cli import loading, reporting
from millrace.cli.options import Command, Context, pair
from millrace.session import build_session

CHECK_FAILED, BAD_INPUT = 1, 2


def build_parser() -> argparse.ArgumentParser:
    """Build a parser with a subcommand for each command in the ``loading`` and ``reporting`` modules."""
    parser = argparse.ArgumentParser(prog="millrace", description=millrace.__doc__)
    parser.add_argument(
        "--conf",
        help="Spark setting",
        type=pair,
        action="append",
        default=[],
        metavar="KEY=VALUE",
    )
    subparsers = parser.add_subparsers(dest="name", required=True, metavar="command")
    for name, command in (*vars(loading).items(), *vars(reporting).items()):
        if isinstance(command, Command):
            summary = command.run.__doc__
            subparser = subparsers.add_parser(
                name.replace("_", "-"), help=summary, description=summary
            )
            subparser.set_defaults(run=command.run)
            for flag, kwargs in command.options:
                subparser.add_argument(flag, **kwargs)
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command and return the exit code: 0 for success, 1 for a failed check or 2 for invalid input."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger(millrace.__name__).setLevel(logging.INFO)
    try:
        args.run(Context(build_session(f"millrace {args.name}", dict(args.conf)), args))
    except (VerificationError, ValueError, OSError, AnalysisException) as error:
        print(f"millrace {args.name}: {error}", file=sys.stderr)
        return CHECK_FAILED if isinstance(error, VerificationError) else BAD_INPUT
    return 0
