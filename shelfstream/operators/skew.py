"""Mitigate data skew so that no single key overloads a task.

A bounded random sample detects *hot* keys, which have more rows than one task should process.
Only those keys are split, so sampling is the only overhead on evenly distributed data. The sample
affects partitioning but never the result.
"""

from __future__ import annotations

import json
import re
from collections import defaultdict
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfstream.functions.text import quoted
from shelfstream.workspace import materialize_measured

Sampler = Callable[[float], DataFrame]
"""Randomly samples a given fraction of rows without computing the rest."""

SLICE_ROWS_SETTING = "spark.shelfstream.sliceRows"
BROADCAST_BYTES_SETTING = "spark.shelfstream.broadcastBytes"

SAMPLES_PER_SLICE = 4
# Samples are serialized as JSON, which truncates timestamps to milliseconds by default.
SAMPLE_FORMAT_OPTIONS = {
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
    "timestampFormat": "yyyy-MM-dd HH:mm:ss.SSSSSSXXX",
}

_MIN_SLICE_ROWS = 8192
_MIN_PICKS, _MAX_PICKS = 1024, 65536
_DEFAULT_BROADCAST_BYTES = 64 << 20
_ROW_OVERHEAD_BYTES = 32
_UNHASHABLE = re.compile(r"\bmap<|\bvariant\b")


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def get_slice_rows(spark: SparkSession) -> int:
    """Return the minimum rows per hot-key slice. The default scales with shuffle partitions."""
    default = max(_MIN_SLICE_ROWS, 16 * get_shuffle_partitions(spark))
    return int(spark.conf.get(SLICE_ROWS_SETTING, str(default)))


def estimate_task_count(spark: SparkSession, row_count: int) -> int:
    """Estimate the number of tasks needed to process ``row_count`` rows."""
    return min(row_count // get_slice_rows(spark) + 1, get_shuffle_partitions(spark))


def key_hash_sql(df: DataFrame, keys: Sequence[str]) -> str:
    """Build SQL for a 64-bit hash of ``keys``, cast to their types in ``df``."""
    typed_keys = [
        f"CAST({quoted(key)} AS {df.schema[key].dataType.simpleString()})"
        for key in keys
    ]
    return f"xxhash64({', '.join(typed_keys)})" if keys else "0L"


def sample_hot_keys(
    df: DataFrame,
    sample_sql: str,
    size: int | None = None,
    sampler: Sampler | None = None,
) -> dict[int, list[dict]]:
    """Return the sorted samples of each hot key, indexed by key hash.

    ``sample_sql`` is the struct to select from each row; its first field must be ``key_hash``.
    Every ``SAMPLES_PER_SLICE`` samples represent one slice of rows. A key is hot if it has at least
    two slices and 1.5 times the rows of an average task. At most 65,536 samples are collected, and
    none if ``size`` shows that ``df`` is small. Without a ``sampler``, ``df`` is computed in full.
    """
    spark = df.sparkSession
    slice_rows = get_slice_rows(spark)
    if size is not None and size < 2 * slice_rows:
        return {}
    max_samples = min(max(16 * get_shuffle_partitions(spark), _MIN_PICKS), _MAX_PICKS)
    fraction = min(1.0, SAMPLES_PER_SLICE / slice_rows)
    sampled = df.sample(fraction, seed=1) if sampler is None else sampler(fraction)
    serialized_samples = (
        sampled.selectExpr(f"{sample_sql} AS pick", "rand(2) AS draw")
        .orderBy("draw")
        .limit(max_samples)
        .select(
            F.to_json(F.expr("sort_array(collect_list(pick))"), SAMPLE_FORMAT_OPTIONS)
        )
    )
    samples_by_key = defaultdict(list)
    for sample in json.loads(serialized_samples.first()[0]):
        samples_by_key[sample["key_hash"]].append(sample)
    samples_per_task = sum(map(len, samples_by_key.values())) / get_shuffle_partitions(
        spark
    )
    hot_threshold = max(2 * SAMPLES_PER_SLICE, 1.5 * samples_per_task)
    return {
        key: samples
        for key, samples in samples_by_key.items()
        if len(samples) >= hot_threshold
    }


class JoinSalter:
    """Salts hot keys on one side of a join and replicates the matching rows on the other."""

    def __init__(
        self,
        df: DataFrame,
        keys: Sequence[str],
        size: int | None = None,
        name: str = "_salt",
        sampler: Sampler | None = None,
    ):
        key_hash = key_hash_sql(df, keys)
        keys_by_bucket_count = defaultdict(list)
        sample_sql = f"struct({key_hash} AS key_hash)"
        for key, samples in sample_hot_keys(df, sample_sql, size, sampler).items():
            keys_by_bucket_count[
                1 << (len(samples) // SAMPLES_PER_SLICE).bit_length()
            ].append(f"{key}L")
        cases = [
            f"WHEN {key_hash} IN ({', '.join(hot_keys)}) THEN {n}"
            for n, hot_keys in keys_by_bucket_count.items()
        ]
        self._parts = f"CASE {' '.join(cases)} ELSE 1 END"
        while name in df.columns:
            name += "_"
        self.columns = [name] if cases else []
        """Additional join keys: the salt column, or empty if no key is hot."""

    def split(self, df: DataFrame) -> DataFrame:
        """Assign salt buckets by hashing row content, so that task retries are deterministic.

        Identical rows land in the same bucket; deduplicate first if many are expected.
        """
        if not self.columns:
            return df
        hash_inputs_sql = ", ".join(
            f"string({quoted(name)})" if _UNHASHABLE.search(data_type) else quoted(name)
            for name, data_type in df.dtypes
        )
        return self._add(df, f"int(pmod(xxhash64({hash_inputs_sql}), {self._parts}))")

    def copy(self, df: DataFrame) -> DataFrame:
        """Replicate each row once per salt bucket of its key."""
        return self._add(df, f"explode(sequence(0, {self._parts} - 1))")

    def _add(self, df: DataFrame, salt_sql: str) -> DataFrame:
        return (
            df.selectExpr("*", f"{salt_sql} AS {self.columns[0]}")
            if self.columns
            else df
        )


def lookup_join(
    df: DataFrame,
    lookup: DataFrame,
    on: Sequence[str],
    how: str = "inner",
    size: int | None = None,
) -> DataFrame:
    """Join a possibly skewed ``df`` to a ``lookup`` with few rows per key, salting hot keys.

    ``how`` is ``inner``, ``left``, ``left_semi`` or ``left_anti``. ``df`` is read twice, so it
    should be cheap to compute; ``size`` is an upper bound on its row count, if known.
    """
    if how not in ("inner", "left", "left_semi", "left_anti"):
        raise ValueError(f"A salted join cannot be of type {how!r}.")
    salter = JoinSalter(df, on, size)
    return (
        salter.split(df)
        .join(salter.copy(lookup), [*on, *salter.columns], how)
        .drop(*salter.columns)
    )


def grid_join(
    left: DataFrame, right: DataFrame, on: Sequence[str], size: int | None = None
) -> DataFrame:
    """Inner join two DataFrames, salting keys that are hot on either or both sides."""
    left_salter = JoinSalter(left, on, size, "_grid_row")
    right_salter = JoinSalter(right, on, size, "_grid_column")
    salt_columns = left_salter.columns + right_salter.columns
    left = right_salter.copy(left_salter.split(left))
    right = left_salter.copy(right_salter.split(right))
    return left.join(right, [*on, *salt_columns]).drop(*salt_columns)


def measure_for_broadcast(df: DataFrame) -> tuple[DataFrame, bool]:
    """Materialize ``df`` and return it with a flag for whether it is small enough to broadcast."""
    max_bytes = df.sparkSession.conf.get(
        BROADCAST_BYTES_SETTING, str(_DEFAULT_BROADCAST_BYTES)
    )
    row_bytes_sql = f"octet_length(string(struct(*))) + {_ROW_OVERHEAD_BYTES}"
    materialized, metrics = materialize_measured(
        df, size=F.expr(f"coalesce(sum({row_bytes_sql}), 0)")
    )
    return materialized, metrics["size"] <= int(max_bytes)


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Materialize ``df`` and add a broadcast hint if it is within the broadcast threshold.

    Adaptive query execution makes the same choice only after it has shuffled the large side.
    """
    materialized, can_broadcast = measure_for_broadcast(df)
    return F.broadcast(materialized) if can_broadcast else materialized


def summary_join(
    df: DataFrame, summary: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Broadcast join ``summary`` if it is small enough, falling back to :func:`lookup_join`.

    In the usual broadcast case, ``df`` is read only once and is not shuffled.
    """
    materialized, can_broadcast = measure_for_broadcast(summary)
    if can_broadcast:
        return df.join(F.broadcast(materialized), list(on), how)
    return lookup_join(df, materialized, on, how)


def repartition_for_cores(df: DataFrame) -> DataFrame:
    """Repartition an input with few partitions across all cores before expensive per-row work."""
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(num_cores) if 2 * df.rdd.getNumPartitions() <= num_cores else df
    )
