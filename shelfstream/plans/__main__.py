"""Command-line entry point: ``python -m shelfstream.plans JOB DATA_DIR [options]``."""

from __future__ import annotations

import argparse
import inspect
from collections.abc import Sequence
from datetime import date, datetime

from pyspark.sql import SparkSession

from shelfstream.plans import discover_jobs

# Maps a job parameter's type annotation to its argparse options.
_ARGUMENT_OPTIONS_BY_TYPE = {
    "str": {"type": str},
    "int": {"type": int},
    "bool": {"action": argparse.BooleanOptionalAction},
    "date": {"type": date.fromisoformat},
    "datetime": {"type": datetime.fromisoformat},
}


def main(argv: Sequence[str] | None = None) -> None:
    """Run a built-in job and either write its result to Parquet or show the first rows."""
    options = vars(_build_parser().parse_args(argv))
    job, result_path, ui_enabled = (
        options.pop(name) for name in ("job", "result", "ui")
    )
    builder = SparkSession.builder.appName(f"shelfstream-{job.__name__}")
    result_df = job(
        builder.config("spark.ui.enabled", ui_enabled).getOrCreate(), **options
    )
    if result_path is None:
        result_df.show()
    else:
        result_df.write.parquet(result_path)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="shelfstream.plans", description="Run a ready-made job."
    )
    subparsers = parser.add_subparsers(metavar="JOB", required=True)
    for name, job in discover_jobs().items():
        doc = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name, help=doc.splitlines()[0], description=doc
        )
        subparser.set_defaults(job=job)
        subparser.add_argument("data_dir", help="folder of Parquet tables")
        subparser.add_argument(
            "--result", help="new Parquet table to write the result to"
        )
        subparser.add_argument(
            "--ui", action="store_true", help="serve Spark's web page"
        )
        for parameter in list(inspect.signature(job).parameters.values())[2:]:
            subparser.add_argument(
                f"--{parameter.name.replace('_', '-')}",
                default=parameter.default,
                help="default: %(default)s",
                **_ARGUMENT_OPTIONS_BY_TYPE[
                    parameter.annotation.removesuffix(" | None")
                ],
            )
    return parser


if __name__ == "__main__":
    main()
