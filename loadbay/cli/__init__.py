"""Command-line interface with one subcommand per job, each a thin wrapper around a library function."""

from __future__ import annotations

import logging
import sys
from collections.abc import Sequence

from pyspark.errors import AnalysisException

from loadbay.cli.commands import create_session
from loadbay.cli.options import build_parser
from loadbay.errors import LoadError


def main(argv: Sequence[str] | None = None) -> int:
    """Run a subcommand and return the process exit code."""
    options = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("loadbay").setLevel(logging.INFO)
    try:
        options.run(create_session(options), options)
    except (LoadError, AnalysisException) as error:
        print(f"loadbay: {error}", file=sys.stderr)
        return 1
    return 0
