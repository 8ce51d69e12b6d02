"""A Parquet table with one row per key, for jobs that upsert.

Each save appends only its own rows, so write cost scales with batch size rather than table size.
Commits are merged on read with an aggregation, and compaction persists the merged result.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import reduce
from operator import and_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from shelfstream.operators.skew import (
    Sampler,
    broadcast_if_small,
    measure_for_broadcast,
)
from shelfstream.sources.journal import Commit, Journal

MergeFunction = Callable[[DataFrame], DataFrame]
"""Reduces rows to one per key, keeps their columns, and can be applied to its own results."""

MAX_LIVE_COMMITS = 16
LARGE_COMMIT_BYTES = 256 << 20


class KeyedTable:
    """A merge-on-read table keyed by ``keys``. Null is treated as a regular key value."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        keys: Sequence[str],
        merge: MergeFunction,
        schema: StructType | str | None = None,
    ):
        self.journal = Journal(spark, path, schema)
        self.keys = list(keys)
        self._merge = merge

    def save(
        self,
        df: DataFrame,
        label: str | None = None,
        merged: bool = False,
        size: int | None = None,
        sampler: Sampler | None = None,
    ) -> None:
        """Upsert rows into the table, unless a commit with this label already exists.

        Set ``merged`` if ``df`` already has one row per key. A table may count and sample the rows
        to plan its file layout. To avoid those extra passes over an expensive ``df``, provide
        ``size``, an upper bound on its row count, and a ``sampler`` of the merged rows.
        """
        commits = self.journal.commits()
        if any(commit.label == label for commit in commits):
            return
        # Compact before appending, so the latest commit can still be excluded on a retry.
        self._fold_recent(self.journal.live(among=commits))
        get_max_rows = df.count if size is None else lambda: size
        rows, layout = self._laid_out(
            df if merged else self._merge(df), get_max_rows, sampler
        )
        self.journal.append(rows, label, after=commits, **layout)

    def scan(self, version: int | None = None) -> DataFrame:
        """Return one row per key as of journal ``version``, which defaults to the latest."""
        return self._merged(self.journal.live(version))

    def lookup(self, lookup_df: DataFrame, version: int | None = None) -> DataFrame:
        """Like :meth:`scan`, but merge and return only rows whose keys are in ``lookup_df``."""
        commits = self.journal.live(version)
        rows = self.journal.read(commits)
        if not commits:
            return rows
        keys = broadcast_if_small(lookup_df.select(*self.keys).distinct())
        return self._merge(filter_by_keys(rows, keys, "left_semi"))

    def keys_since(self, version: int) -> DataFrame:
        """Return the keys written after ``version``, plus any older keys compacted with them."""
        newer_commits = [
            commit for commit in self.journal.live() if commit.last > version
        ]
        return self.journal.read(newer_commits).select(*self.keys)

    def compact(self) -> None:
        """Rewrite the table as a single snapshot, so later reads can skip the merge."""
        self._fold(self.journal.live())

    def superseded_paths(self) -> list[str]:
        """Return the directories that new reads no longer use, for a retention job to delete."""
        superseded_commits = sorted(
            set(self.journal.commits()) - set(self.journal.live())
        )
        return [self.journal.path_of(commit) for commit in superseded_commits]

    def _laid_out(
        self,
        rows: DataFrame,
        get_max_rows: Callable[[], int],
        sampler: Sampler | None = None,
    ) -> tuple[DataFrame, dict]:
        """Return the DataFrame to write and the layout options to pass to the journal."""
        return rows, {}

    def _merged(self, commits: Sequence[Commit]) -> DataFrame:
        """Merge commits into one row per key.

        If few keys have changed since a large base commit, unchanged rows skip the shuffle.
        """
        commits = [commit for commit in commits if commit.rows] or commits[-1:]
        if len(commits) < 2:
            return self.journal.read(commits)
        base_commit, *delta_commits = commits
        base_dominates = base_commit.rows >= sum(
            commit.rows for commit in delta_commits
        )
        if (
            base_dominates
            and self.journal.folder.size(base_commit.name) >= LARGE_COMMIT_BYTES
        ):
            base_df = self.journal.read([base_commit])
            delta_df = self.journal.read(delta_commits)
            delta_keys, is_small = measure_for_broadcast(
                delta_df.select(*self.keys).distinct()
            )
            if is_small:
                matched_df = filter_by_keys(
                    base_df, F.broadcast(delta_keys), "left_semi"
                )
                unchanged_df = filter_by_keys(
                    base_df, F.broadcast(delta_keys), "left_anti"
                )
                return unchanged_df.unionByName(
                    self._merge(matched_df.unionByName(delta_df))
                )
        return self._merge(self.journal.read(commits))

    def _fold_recent(self, commits: list[Commit]) -> None:
        """Compact recent commits to limit the number of live commits.

        An older commit is included only if the newer ones together have at least as many rows.
        """
        if len(commits) < MAX_LIVE_COMMITS:
            return
        to_compact = [commits.pop() for _ in range(max(2, MAX_LIVE_COMMITS // 2))]
        while commits and commits[-1].rows <= sum(commit.rows for commit in to_compact):
            to_compact.append(commits.pop())
        self._fold(sorted(to_compact))

    def _fold(self, commits: Sequence[Commit]) -> None:
        if commits and commits[0].last < commits[-1].last:
            total_rows = sum(commit.rows for commit in commits)
            merged_df, layout = self._laid_out(
                self._merged(commits), lambda: total_rows
            )
            self.journal.supersede(commits, merged_df, **layout)


def filter_by_keys(rows: DataFrame, keys: DataFrame, how: str) -> DataFrame:
    """Filter ``rows`` with a null-safe semi or anti join on all columns of ``keys``."""
    renamed_keys = keys.toDF(*(f"_wanted_{name}" for name in keys.columns))
    join_conditions = (
        F.col(name).eqNullSafe(F.col(f"_wanted_{name}")) for name in keys.columns
    )
    return rows.join(renamed_keys, reduce(and_, join_conditions), how)
