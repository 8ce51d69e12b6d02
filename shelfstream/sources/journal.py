"""An append-only Parquet sink with idempotent writes.

Spark retries a micro-batch after a failure. Each write therefore has a label, is staged in a
hidden folder and is committed by renaming that folder. Already committed labels are skipped,
and readers never see partial writes. Like Spark's own checkpoints, this requires a file system
with atomic renames and a single writer at a time.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from shelfstream.sources.files import Folder

_LABEL_PATTERN = r"[\w-]+"
_COMMIT_NAME_PATTERN = re.compile(
    rf"(\d{{12}})-(\d{{12}})-({_LABEL_PATTERN})\.(\d+)(?:\.(-?\d+))?"
)


class Commit(NamedTuple):
    """A committed folder covering versions ``first`` to ``last``; ``rows`` is its row count."""

    first: int
    last: int
    label: str
    rows: int
    mark: int | None = None

    @property
    def name(self) -> str:
        name = f"{self.first:012d}-{self.last:012d}-{self.label}.{self.rows}"
        return name if self.mark is None else f"{name}.{self.mark}"


class Journal:
    """A folder of commits. ``schema`` is needed only to read it before the first write."""

    def __init__(
        self, spark: SparkSession, path: str, schema: StructType | str | None = None
    ):
        self.spark = spark
        self.folder = Folder(spark, path)
        self.schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema

    def commits(self) -> list[Commit]:
        """Return all completed commits, ordered by first version."""
        matches = filter(None, map(_COMMIT_NAME_PATTERN.fullmatch, self.folder.names()))
        return [
            Commit(int(m[1]), int(m[2]), m[3], int(m[4]), m[5] and int(m[5]))
            for m in matches
        ]

    def version(self) -> int:
        """Return the zero-based version of the latest write, or -1 if there is none."""
        return max((commit.last for commit in self.commits()), default=-1)

    def has(self, label: str | None) -> bool:
        """Return whether a write with this label has been committed."""
        return any(commit.label == label for commit in self.commits())

    def append(
        self,
        df: DataFrame,
        label: str | None = None,
        mark: Column | None = None,
        partition_by: Sequence[str] = (),
        after: Sequence[Commit] | None = None,
    ) -> Commit:
        """Append ``df`` unless ``label`` is already committed; return the new or existing commit.

        ``mark`` is an integer aggregate of the rows, stored in the commit name so that it outlives
        the data files. Pass the result of :meth:`commits` as ``after`` to avoid another listing.
        """
        label = label or uuid.uuid4().hex
        if not re.fullmatch(_LABEL_PATTERN, label):
            raise ValueError(
                f"A label holds only letters, digits, '_' and '-', not {label!r}."
            )
        commits = self.commits() if after is None else after
        if existing := next(
            (commit for commit in commits if commit.label == label), None
        ):
            return existing
        next_version = max((commit.last for commit in commits), default=-1) + 1
        return self._commit(df, next_version, next_version, label, mark, partition_by)

    def append_new(self, df: DataFrame) -> None:
        """Append only rows not already in the journal, for jobs that reprocess their full input."""
        if commits := self.commits():
            digest_sql = "sha2(to_json(struct(*)), 256) AS _digest"
            existing_digests = self.read(commits).selectExpr(digest_sql).distinct()
            df = (
                df.selectExpr("*", digest_sql)
                .join(existing_digests, "_digest", "left_anti")
                .drop("_digest")
            )
        self.append(df, after=commits)

    def supersede(
        self,
        commits: Sequence[Commit],
        df: DataFrame,
        mark: Column | None = None,
        partition_by: Sequence[str] = (),
    ) -> None:
        """Commit ``df`` as a snapshot that supersedes consecutive commits, which stay on disk."""
        self._commit(
            df, commits[0].first, commits[-1].last, "snapshot", mark, partition_by
        )

    def live(
        self, version: int | None = None, among: Sequence[Commit] | None = None
    ) -> list[Commit]:
        """Return commits that are not superseded, oldest first, optionally as of ``version``.

        Pass the result of :meth:`commits` as ``among`` to avoid another listing.
        """
        live: list[Commit] = []
        commits = self.commits() if among is None else among
        for commit in sorted(commits, key=lambda commit: (commit.first, -commit.last)):
            if version is not None and commit.last > version:
                continue
            if not live or commit.last > live[-1].last or commit[:2] == live[-1][:2]:
                live.append(commit)
        if version is not None and sum(c.last - c.first + 1 for c in live) <= version:
            raise LookupError(
                f"{self.folder.path} does not hold all writes up to {version}."
            )
        return live

    def path_of(self, commit: Commit) -> str:
        """Return the path of a commit's folder."""
        return f"{self.folder.path}/{commit.name}"

    def read(self, commits: Sequence[Commit] | None = None) -> DataFrame:
        """Read the given commits (default: all live commits)."""
        commits = self.live() if commits is None else commits
        return self.read_folders([self.path_of(commit) for commit in commits])

    def read_folders(self, paths: Sequence[str]) -> DataFrame:
        """Read the given journal folders recursively, without partition columns."""
        if paths:
            reader = (
                self.spark.read.schema(self.schema) if self.schema else self.spark.read
            )
            return reader.parquet(*paths, recursiveFileLookup=True)
        if self.schema is None:
            raise FileNotFoundError(f"Nothing has been written to {self.folder.path}.")
        null_row = F.lit(None).cast(self.schema).alias("row")
        return self.spark.range(1).select(null_row).select("row.*").filter("false")

    def stream(self, **options: object) -> DataFrame:
        """Read the journal as a stream, starting from its first commit."""
        self.folder.create()
        reader = self.spark.readStream.schema(self.schema or self.read().schema)
        return reader.options(recursiveFileLookup=True, **options).parquet(
            self.folder.path
        )

    def _commit(
        self,
        df: DataFrame,
        first_version: int,
        last_version: int,
        label: str,
        mark: Column | None,
        partition_by: Sequence[str],
    ) -> Commit:
        staging_name = f"_staged-{uuid.uuid4().hex}"
        observation = Observation()
        mark_metrics = [] if mark is None else [mark.alias("mark")]
        observed_df = df.observe(observation, F.expr("count(*) AS rows"), *mark_metrics)
        observed_df.write.partitionBy(*partition_by).parquet(
            f"{self.folder.path}/{staging_name}"
        )
        self.schema = self.schema or df.drop(*partition_by).schema
        commit = Commit(first_version, last_version, label, **observation.get)
        self.folder.rename(staging_name, commit.name)
        return commit
