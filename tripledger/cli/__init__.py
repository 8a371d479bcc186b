"""The ``tripledger`` CLI entry point, with one subcommand per operational job."""

from __future__ import annotations

import logging
from collections.abc import Sequence

from tripledger.cli.arguments import build_parser
from tripledger.session import build_session


def main(argv: Sequence[str] | None = None) -> None:
    """Run a subcommand in the active Spark session, creating one if needed."""
    options = vars(build_parser().parse_args(argv))
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("tripledger").setLevel(logging.INFO)
    command = options.pop("command")
    spark_conf = dict(options.pop("conf"))
    command(build_session(spark_conf), **options)
