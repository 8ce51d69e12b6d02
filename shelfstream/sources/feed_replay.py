"""Replay archived feed files into a watched folder.

The archive is a table of lines (``file_id``, ``line_no``, ``line``). Spark's writers generate
their own file names, but files in a watched folder are identified by name, so the tasks write
them through Arrow's file systems (local, HDFS, S3, GCS, Azure).
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterable, Iterator
from datetime import datetime, timezone
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
import pyarrow.compute as pc
from pyarrow.fs import FileSystem
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfstream.functions.csv_text import is_blank
from shelfstream.operators.latest import latest
from shelfstream.operators.skew import lookup_join, measure_for_broadcast
from shelfstream.sources.files import Folder
from shelfstream.workspace import materialize

LINES_PER_PART = 50_000

RecordBatches = Iterable[pa.RecordBatch]


class FeedReplay:
    """Replays archived deliveries into ``folder``, which must be new or empty.

    ``deliveries`` selects the files to replay by ``file_id`` (default: all). Files with the same
    ``file_name`` get the same output name. Without that column, every file gets a unique name
    that sorts in ``file_id`` order.

    A delivery of more than ``lines_per_part`` lines is split into part files that are written in
    parallel, each with a copy of the header.
    """

    def __init__(
        self,
        lines: DataFrame,
        folder: str,
        deliveries: DataFrame | None = None,
        lines_per_part: int = LINES_PER_PART,
    ):
        target = Folder(lines.sparkSession, folder)
        if target.names():
            raise FileExistsError(
                f"A replay could overwrite the files in {target.path}."
            )
        target.create()
        self.folder = target.path
        self._lines = lines
        files = _plan_files(lines, deliveries, lines_per_part)
        self._files, self._few_files = measure_for_broadcast(files)

    def deliver(self, condition: Column | str | None = None) -> DataFrame:
        """Replay the deliveries that match ``condition`` (default: all).

        Files that this replay has already delivered are overwritten; within one call, the highest
        ``file_id`` per name wins. Returns ``file_id``, ``source`` (the output file name) and
        ``delivered_at`` for every file written.
        """
        files = self._files if condition is None else self._files.filter(condition)
        if "file_name" in files.columns:
            files = latest(files, ["stem"], ["file_id"])
        if self._few_files:
            lines = self._lines.join(F.broadcast(files), "file_id")
        else:
            lines = lookup_join(self._lines, files, ["file_id"])
        headers = files.selectExpr(
            "file_id", "stem", "explode(sequence(0, parts - 1)) AS part", "header.*"
        )
        relative_position = "(double(line_no) - header.line_no) / (double(last_line_no) - header.line_no + 1)"
        data_lines = lines.filter("line_no != header.line_no").selectExpr(
            "file_id",
            "stem",
            f"int(least(greatest({relative_position}, 0) * parts, parts - 1)) AS part",
            "line_no",
            "line",
        )
        sorted_lines = (
            headers.unionByName(data_lines)
            .repartition("file_id", "part")
            .sortWithinPartitions("file_id", "part", "line_no")
            .selectExpr(
                "file_id",
                "concat(stem, '-', lpad(part, 10, '0'), '.csv') AS source",
                "CAST(line AS binary)",
            )
        )
        output_schema = "file_id bigint, source string, delivered_at timestamp_ntz"
        return materialize(
            sorted_lines.mapInArrow(_make_file_writer(self.folder), output_schema)
        )


def _plan_files(
    lines: DataFrame, deliveries: DataFrame | None, lines_per_part: int
) -> DataFrame:
    """Return each non-empty delivery's header, last line number, file name stem and part count."""
    non_blank_first = F.struct(is_blank(F.col("line")), "line_no")
    files = lines.groupBy("file_id").agg(
        F.min_by(F.struct("line_no", "line"), non_blank_first).alias("header"),
        F.max("line_no").alias("last_line_no"),
        F.ceil(F.count("*") / lines_per_part).cast("int").alias("parts"),
    )
    if deliveries is not None:
        files = files.join(deliveries, "file_id")
    if "file_name" not in files.columns:
        sortable_id = "lpad(hex(file_id ^ shiftleft(1L, 63)), 16, '0')"
        return files.withColumn("stem", F.expr(f"concat('feed-', {sortable_id})"))
    # Hashing makes any name path-safe. Deliveries with the same name get the same part count, so
    # a redelivery overwrites all earlier part files without adding new ones.
    named_files = files.withColumn("stem", F.sha2("file_name", 256))
    part_counts = named_files.groupBy("stem").agg(F.max("parts").alias("parts"))
    return lookup_join(named_files.drop("parts"), part_counts, ["stem"])


def _make_file_writer(folder: str) -> Callable[[RecordBatches], RecordBatches]:
    """Build a task function that streams sorted lines into files, each hidden until complete.

    It references nothing else in this package, so executors don't need the package installed.
    """
    uri = folder.removeprefix("file:").replace("s3a://", "s3://", 1)

    def iter_file_chunks(
        batches: RecordBatches,
    ) -> Iterator[tuple[tuple[int, str], bytes]]:
        for batch in batches:
            start = 0
            for end in pc.run_end_encode(batch["source"]).run_ends.to_pylist():
                file_key = (
                    batch["file_id"][start].as_py(),
                    batch["source"][start].as_py(),
                )
                yield file_key, b"\n".join(batch["line"][start:end].to_pylist()) + b"\n"
                start = end

    def write_files(batches: RecordBatches) -> RecordBatches:
        file_system, root = FileSystem.from_uri(uri)
        for (file_id, name), chunks in groupby(
            iter_file_chunks(batches), key=itemgetter(0)
        ):
            staging_path = f"{root}/.{uuid.uuid4().hex}"
            with file_system.open_output_stream(staging_path) as out:
                for _, chunk in chunks:
                    out.write(chunk)
            now = datetime.now(timezone.utc).replace(tzinfo=None)
            file_system.move(staging_path, f"{root}/{name}")
            yield pa.record_batch(
                {"file_id": [file_id], "source": [name], "delivered_at": [now]}
            )

    return write_files
