"""Persistent state for jobs that need rows from earlier batches alongside the current batch.

Jobs that aggregate or deduplicate use Spark's state store. It cannot expose a key's earlier rows
to a window or a join without sending all of the key's new rows to one task. Jobs that need those
rows keep a Parquet table that is hash-partitioned by key. The number of partitions grows with the
table, so a batch's reads scale with its number of keys rather than with the total state size.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from shelfstream.operators.skew import JoinSalter, Sampler, broadcast_if_small
from shelfstream.sources.files import Folder
from shelfstream.sources.journal import Commit
from shelfstream.sources.keyed_table import KeyedTable, MergeFunction, filter_by_keys

BUCKET_ROWS_SETTING = "spark.shelfstream.bucketRows"

_DEFAULT_BUCKET_ROWS = 1 << 17
_MAX_BUCKETS = 1 << 16


class StateTable(KeyedTable):
    """A keyed table that supports lookups on the ``by`` columns, which default to its keys."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        keys: Sequence[str],
        merge: MergeFunction,
        schema: StructType | str | None = None,
        by: Sequence[str] | None = None,
    ):
        super().__init__(spark, path, keys, merge, schema)
        self._by = list(by or keys)
        self._bucket_rows = int(
            spark.conf.get(BUCKET_ROWS_SETTING, str(_DEFAULT_BUCKET_ROWS))
        )

    def recall(self, lookup_df: DataFrame, before: str | None = None) -> DataFrame:
        """Return the merged rows that match ``lookup_df`` on the ``by`` columns.

        Pass the batch label as ``before`` to exclude its commit, so a retry sees the same state.
        """
        commits = [commit for commit in self.journal.live() if commit.label != before]
        state_df = self._read_buckets(commits, lookup_df)
        if not commits:
            return state_df
        lookup_keys_df = broadcast_if_small(lookup_df.select(*self._by).distinct())
        return self._merge(filter_by_keys(state_df, lookup_keys_df, "left_semi"))

    def buckets_of(self, lookup_df: DataFrame) -> DataFrame:
        """Return all stored rows in the buckets that ``lookup_df`` hashes to, for use in a join."""
        return self._read_buckets(self.journal.live(), lookup_df)

    def _read_buckets(
        self, commits: Sequence[Commit], lookup_df: DataFrame
    ) -> DataFrame:
        """Read ``commits``, pruning buckets that ``lookup_df`` does not hash to.

        A bucketed commit's ``mark`` is its bucket count. Unbucketed commits are read in full.
        """
        paths = [self.journal.path_of(commit) for commit in commits if not commit.mark]
        if bucketed_commits := [commit for commit in commits if commit.mark]:
            bucket_expr = F.pmod(F.xxhash64(*self._by), _MAX_BUCKETS)
            bucket_ids = [
                row[0]
                for row in lookup_df.select(bucket_expr).distinct().head(_MAX_BUCKETS)
            ]
            for commit in bucketed_commits:
                folder = Folder(self.journal.spark, self.journal.path_of(commit))
                partition_names = {
                    f"bucket={bucket % commit.mark}" for bucket in bucket_ids
                }
                paths += [
                    f"{folder.path}/{name}"
                    for name in folder.names()
                    if name in partition_names
                ]
        return self.journal.read_folders(paths)

    def _laid_out(
        self,
        df: DataFrame,
        get_max_rows: Callable[[], int],
        sampler: Sampler | None = None,
    ) -> tuple[DataFrame, dict]:
        max_rows = get_max_rows()
        num_buckets = min(
            1 << (max_rows // self._bucket_rows).bit_length(), _MAX_BUCKETS
        )
        if num_buckets == 1:
            return df, {}
        df = df.withColumn("bucket", F.pmod(F.xxhash64(*self._by), num_buckets))
        # Keys are unique, so skew is only possible when bucketing by other columns.
        salter = JoinSalter(
            df, self._by, 0 if self._by == self.keys else max_rows, sampler=sampler
        )
        df = (
            salter.split(df)
            .repartition("bucket", *salter.columns)
            .drop(*salter.columns)
        )
        return df, {"mark": F.max(F.lit(num_buckets)), "partition_by": ["bucket"]}
