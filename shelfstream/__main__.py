"""Command-line entry point: ``python -m shelfstream pro|con settings.json``."""

from __future__ import annotations

import argparse
import json
from collections.abc import Sequence
from pathlib import Path

from pyspark.sql import SparkSession

from shelfstream.sources.csv_files import small_file_tuning
from shelfstream.streaming.ingest import JOBS, IngestSettings, start_job


def main(argv: Sequence[str] | None = None) -> None:
    """Run the producer or consumer ingest job until it finishes or is stopped."""
    parser = argparse.ArgumentParser(
        prog="shelfstream", description="Run a catalog ingest job."
    )
    parser.add_argument(
        "job", choices=JOBS, help="pro: CSV folder to topic; con: topic to table"
    )
    parser.add_argument(
        "settings", type=Path, help="JSON file with the fields of IngestSettings"
    )
    parser.add_argument(
        "--ui", action="store_true", help="serve Spark's web page while running"
    )
    args = parser.parse_args(argv)
    try:
        settings = IngestSettings(
            **json.loads(args.settings.read_text(encoding="utf-8"))
        )
    except (OSError, TypeError, ValueError) as error:
        parser.error(f"cannot use {args.settings}: {error}")
    builder = SparkSession.builder.appName(f"shelfstream-{args.job}")
    spark = builder.config("spark.ui.enabled", args.ui).getOrCreate()
    with small_file_tuning(spark):
        start_job(spark, args.job, settings).awaitTermination()


if __name__ == "__main__":
    main()
