"""Pack documents into variable-length training sequences using best-fit decreasing.

A document is split into chunks only if it exceeds the maximum sequence length (Ding et al., "Fewer
truncations improve language modeling", 2024). Chunks are placed longest first, each into the open
sequence, of any capacity, with the tightest fit. If none fits, a new sequence is opened at the
sufficient capacity with the lowest cost per token. Finally, each sequence is shrunk to the cheapest
capacity that holds its contents (Crainic et al., "Efficient lower bounds and heuristics for the
variable cost and size bin packing problem", 2011).

Only ids and lengths are shuffled. Chunks are hash-partitioned into shards of bounded size, so each
shard reflects the corpus's length distribution and leaves only its last few sequences underfilled.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections.abc import Mapping, Sequence
from types import MappingProxyType
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from shelfstream.llm.tasks import add_library_to_worker_path
from shelfstream.operators.skew import JoinSalter
from shelfstream.workspace import materialize_measured

SEQUENCE_COSTS = MappingProxyType(
    {
        length: 64 + length + length**2 / 65536
        for length in (512, 1024, 2048, 4096, 8192)
    }
)
"""Cost by sequence length: a fixed overhead, a per-token term and a quadratic attention term."""


class Placement(NamedTuple):
    """A chunk's assigned sequence, that sequence's capacity, and the chunk's offset within it."""

    sequence_id: int
    capacity: int
    sequence_offset: int


def pack_best_fit(
    lengths: Sequence[int], costs: Mapping[int, float]
) -> list[Placement]:
    """Return a placement for each chunk length. Ties favor the earlier chunk and older sequence."""
    by_token_cost = sorted(
        costs, key=lambda capacity: (costs[capacity] / capacity, -capacity)
    )
    by_cost = sorted(costs, key=lambda capacity: (costs[capacity], capacity))
    used_tokens: list[int] = []
    open_sequences: list[tuple[int, int]] = []
    assignments = [(0, 0)] * len(lengths)
    for chunk_index in sorted(range(len(lengths)), key=lambda i: -lengths[i]):
        length = lengths[chunk_index]
        best_fit_index = bisect_left(open_sequences, (length, 0))
        if best_fit_index < len(open_sequences):
            free_space, sequence_id = open_sequences.pop(best_fit_index)
        else:
            free_space, sequence_id = _first_fitting_capacity(
                length, by_token_cost
            ), len(used_tokens)
            used_tokens.append(0)
        assignments[chunk_index] = sequence_id, used_tokens[sequence_id]
        used_tokens[sequence_id] += length
        if free_space > length:
            insort(open_sequences, (free_space - length, sequence_id))
    capacities = [
        _first_fitting_capacity(n_tokens, by_cost) for n_tokens in used_tokens
    ]
    return [
        Placement(sequence_id, capacities[sequence_id], offset)
        for sequence_id, offset in assignments
    ]


def pack_sequences(
    docs_df: DataFrame,
    length: Column | str = "n_tokens",
    costs: Mapping[int, float] = SEQUENCE_COSTS,
    shard_pieces: int = 8192,
    id_column: str = "doc_id",
) -> DataFrame:
    """Assign every token to a training sequence, returning one row per document chunk.

    ``length`` is each row's token count, and ``costs`` defines the allowed sequence lengths. The
    output has the id, the source range (``document_offset``, ``n_tokens``) and the placement
    (``sequence_id``, ``capacity``, ``sequence_offset``). Other columns are dropped.

    A document with a null, zero or negative length yields one row with no tokens and no sequence.
    Every input row is packed, including duplicates and rows with a null id. Chunks of equal length
    are placed in id order.
    """
    if not costs or min(costs) < 1 or shard_pieces < 1:
        raise ValueError(
            "Packing needs positive sequence lengths and a positive shard size."
        )
    costs, max_length = dict(costs), max(costs)
    length = F.col(length) if isinstance(length, str) else length
    lengths_df, metrics = materialize_measured(
        docs_df.select(
            F.col(id_column).alias("id"),
            F.greatest(length.cast("long"), F.lit(0)).alias("length"),
            # Make duplicate rows distinct so that salting can split a skewed id.
            F.monotonically_increasing_id().alias("row"),
        ),
        pieces=F.expr(f"coalesce(sum(ceil(length / {max_length})), 0)"),
    )
    non_empty_df = lengths_df.filter("length > 0")
    salter = JoinSalter(non_empty_df, ["id"], metrics["rows"])
    n_shards = metrics["pieces"] // shard_pieces + 1
    chunks_df = (
        salter.split(non_empty_df)
        .withColumn(
            "document_offset",
            F.expr(f"explode(sequence(0L, length - 1, {max_length}L))"),
        )
        .select(
            "id",
            "document_offset",
            F.expr(f"least(length - document_offset, {max_length}L) AS n_tokens"),
            F.pmod(
                F.xxhash64("id", "document_offset", *salter.columns), n_shards
            ).alias("shard"),
        )
    )

    def pack_shard(shard: pa.Table) -> pa.Table:
        shard = shard.sort_by([("id", "ascending"), ("document_offset", "ascending")])
        placements = pack_best_fit(shard["n_tokens"].to_pylist(), costs)
        for name, column in zip(Placement._fields, zip(*placements)):
            shard = shard.append_column(name, pa.array(column, pa.int64()))
        return shard

    schema = StructType(list(chunks_df.schema)).toNullable()
    for name in Placement._fields:
        schema.add(name, "long")
    add_library_to_worker_path(docs_df.sparkSession)
    packed_df = (
        chunks_df.groupBy("shard")
        .applyInArrow(pack_shard, schema)
        .withColumn("sequence_id", F.col("sequence_id") * n_shards + F.col("shard"))
        .drop("shard")
    )
    empty_docs_df = lengths_df.filter("length = 0").selectExpr(
        "id", "0L AS document_offset", "0L AS n_tokens"
    )
    return packed_df.unionByName(
        empty_docs_df, allowMissingColumns=True
    ).withColumnRenamed("id", id_column)


def _first_fitting_capacity(n_tokens: int, capacities: Sequence[int]) -> int:
    return next(capacity for capacity in capacities if capacity >= n_tokens)
