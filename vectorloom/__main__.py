"""Command-line entry point for ``python -m vectorloom``."""

import argparse
import logging
import sys
from collections.abc import Sequence

from vectorloom.entities import BUILT_IN_ENTITIES
from vectorloom.plans.run import RunError, run
from vectorloom.session import build_session
from vectorloom.settings import Settings
from vectorloom.sources.connect import open_store


def main(argv: Sequence[str] | None = None) -> int:
    """Run the pipeline once with settings from the environment. Return 1 if any entity failed, otherwise 0."""
    parser = argparse.ArgumentParser(
        "vectorloom", description="Embed pending rows, then show sample searches."
    )
    parser.add_argument(
        "--rebuild",
        action="store_true",
        help="first make every row of every entity pending",
    )
    parser.add_argument(
        "--report-only",
        "--test",
        action="store_true",
        help="embed nothing; show the searches",
    )
    for name in (entity.name for entity in BUILT_IN_ENTITIES):
        parser.add_argument(
            f"--{name}",
            action="append_const",
            const=name,
            dest="only",
            help=f"choose the {name}",
        )
    args = parser.parse_args(argv)
    try:
        settings = Settings.from_environment()
    except ValueError as error:
        parser.error(str(error))

    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("vectorloom").setLevel(logging.INFO)
    exit_code = 0
    try:
        result = run(
            open_store(build_session(), settings),
            args.only or (),
            args.rebuild,
            args.report_only,
        )
    except RunError as run_error:
        result, exit_code = run_error.result, 1
    if result.report:
        print(result.report)
    return exit_code


if __name__ == "__main__":
    sys.exit(main())
