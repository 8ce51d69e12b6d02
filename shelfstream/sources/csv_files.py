"""Read and write folders of CSV files."""

from __future__ import annotations

import re
from contextlib import AbstractContextManager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from shelfstream.functions.csv_text import FEED_DIALECT, SPREADSHEET_DIALECT, is_blank
from shelfstream.sources.datasets import NO_FILE_EXPIRY_OPTIONS
from shelfstream.sources.files import Folder
from shelfstream.workspace import default_settings

# An explicit line separator stops the reader and writer from normalizing quoted line breaks.
_LOSSLESS_CSV_OPTIONS = {**SPREADSHEET_DIALECT, "header": "true", "lineSep": "\n"}

# Disable quoting and use Unicode noncharacters as the delimiter, so each line is a single field.
_WHOLE_LINE_OPTIONS = {
    "sep": "\ufdd0\ufdd1",
    "quote": "",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def read_csv(
    spark: SparkSession, folder: str, schema: StructType, **options: object
) -> DataFrame:
    """Read the CSV files in a folder, mapping fields to ``schema`` by position.

    Headers are skipped, fields are trimmed, and parsing is permissive: missing fields and invalid
    numbers become null and extra fields are dropped. ``options`` override Spark's CSV options, for
    example ``escape`` and ``multiLine`` for another dialect, or ``enforceSchema=False`` to
    validate the header against the schema.
    """
    return spark.read.options(**_reader_options(options)).schema(schema).csv(folder)


def stream_csv(
    spark: SparkSession, folder: str, schema: StructType, **options: object
) -> DataFrame:
    """Like :func:`read_csv`, as a stream that reads each new file once."""
    reader = spark.readStream.options(
        **_reader_options({**NO_FILE_EXPIRY_OPTIONS, **options})
    )
    return reader.schema(schema).csv(folder)


def stream_records(spark: SparkSession, folder: str) -> DataFrame:
    """Stream each new file's records as a raw ``line`` column, skipping blank lines and headers."""
    return stream_csv(
        spark, folder, StructType().add("line", "string"), **_WHOLE_LINE_OPTIONS
    )


def stream_lines(
    spark: SparkSession, folder: str, max_files: int | None = None
) -> DataFrame:
    """Stream the non-blank lines of each new file, for jobs that need source file metadata.

    Columns: ``line``, the file's ``path`` and ``landed_at``, and ``split_start``, the byte offset
    of the file split that the line was read from.
    """
    reader = spark.readStream.options(**NO_FILE_EXPIRY_OPTIONS)
    if max_files is not None:
        reader = reader.option("maxFilesPerTrigger", max_files)
    lines = reader.text(folder).selectExpr(
        "value AS line",
        "_metadata.file_path AS path",
        "_metadata.file_modification_time AS landed_at",
        "_metadata.file_block_start AS split_start",
    )
    return lines.filter(~is_blank(F.col("line")))


def get_relative_path(spark: SparkSession, folder: str, path: Column) -> Column:
    """Convert a ``path`` from :func:`stream_lines` to a URL-decoded path relative to ``folder``."""
    base_path = re.split(r"/[^/]*[*?{\[]", Folder(spark, folder).path)[0]
    depth = len(re.findall("[^/]+", base_path))
    relative_path = F.regexp_replace(path, f"^([^/]+/+){{{depth}}}", "")
    return F.url_decode(F.replace(relative_path, F.lit("+"), F.lit("%2B")))


def small_file_tuning(spark: SparkSession) -> AbstractContextManager[None]:
    """Temporarily tune the session for many small files, preserving explicit settings.

    By default Spark starts one task per file just to look up its size, and then reads at most
    32 files per task. For files of a few kilobytes, this overhead exceeds the processing time.
    Smaller splits keep the few large files from ending up in one task.
    """
    listing_tasks = 2 * spark.sparkContext.defaultParallelism
    settings = {
        "spark.sql.sources.parallelPartitionDiscovery.parallelism": str(listing_tasks),
        "spark.sql.files.openCostInBytes": "128k",
        "spark.sql.files.maxPartitionBytes": "32m",
    }
    return default_settings(spark, settings)


def export_csv(df: DataFrame, folder: str, rows_per_file: int = 500_000) -> DataFrame:
    """Write a new folder of CSV files with headers and read it back.

    All strings round-trip except empty strings, which are read back as null. Multiline CSV files
    are not splittable, hence the ``rows_per_file`` limit.
    """
    df.write.options(**_LOSSLESS_CSV_OPTIONS, maxRecordsPerFile=rows_per_file).csv(
        folder
    )
    return read_csv(df.sparkSession, folder, df.schema, **_LOSSLESS_CSV_OPTIONS)


def _reader_options(overrides: dict[str, object]) -> dict[str, object]:
    return {**FEED_DIALECT, "header": "true", **overrides}
