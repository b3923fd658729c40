"""The ``sensorlake`` command-line interface."""

from __future__ import annotations

from collections.abc import Sequence

from sensorlake.cli.options import build_parser
from sensorlake.cli.values import UsageError
from sensorlake.cluster import get_session
from sensorlake.sources.tables import DELTA


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the arguments and run the selected command."""
    parser = build_parser()
    args = parser.parse_args(argv)
    try:
        args.handler(get_session(delta=getattr(args, "format", None) == DELTA), args)
    except (UsageError, FileNotFoundError) as error:
        parser.error(str(error))
