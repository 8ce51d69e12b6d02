"""Link 64-bit fingerprints within a Hamming distance, using an inverted index of their bytes.

Fingerprints within ``d`` bits differ in at most ``d`` bytes, so they match in at least ``m - d``
of any ``m`` byte positions. The index maps each (position, byte) to a posting list of
fingerprints. Scanning the posting lists counts the matching bytes of each candidate pair. Pairs
below the lower bound are pruned, and the rest are verified by their exact Hamming distance.

A single index over the corpus would have only 2,048 posting lists, so the number of candidates
would grow quadratically. The index is therefore partitioned into *shards*, whose members match in
the byte positions of the shard's *mask*. An oversized shard is split on more positions until it is
small enough or has only ``d`` unmasked positions, which limits it to ``256 ** d`` members.
Sharding never drops a matching pair.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfstream.llm.tasks import add_library_to_worker_path
from shelfstream.operators.skew import summary_join
from shelfstream.workspace import materialize, materialize_measured

_BYTE_POSITIONS = range(8)
_SHARD_KEYS = ["mask", "shared_bytes"]
_TALLIES_AT_ONCE = 1 << 20


def build_spanning_edges(
    fingerprints: DataFrame, max_distance: int, shard_size: int = 1024
) -> DataFrame:
    """Return edges (``source``, ``target``) spanning each connected component of near fingerprints.

    ``fingerprints`` must have distinct longs in the ``fingerprint`` column. Each shard emits a star
    graph per component instead of all pairs, so a dense component yields no more edges than it has
    members. ``shard_size`` controls how the work is partitioned and does not affect connectivity.
    """
    if max_distance not in _BYTE_POSITIONS:
        raise ValueError("Only distances from 0 to 7 guarantee a shared byte.")
    add_library_to_worker_path(fingerprints.sparkSession)
    return (
        _assign_shards(fingerprints, max_distance, shard_size)
        .repartition(*_SHARD_KEYS)
        .sortWithinPartitions(*_SHARD_KEYS)
        .mapInArrow(partial(_link_shards, max_distance), "source long, target long")
    )


def find_near_pairs(
    fingerprints: np.ndarray, mask: int, max_distance: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield index pairs of near fingerprints that match under ``mask``, in bounded-size chunks."""
    unmasked_positions = _unmasked_positions(mask)
    masked_positions = [
        position for position in _BYTE_POSITIONS if position not in unmasked_positions
    ]
    indexed_positions = (unmasked_positions + masked_positions)[
        : max(len(unmasked_positions), max_distance + 1)
    ]
    index = [
        _PostingLists(fingerprints & (mask | _build_mask([position])))
        for position in indexed_positions
    ]
    min_shared_bytes = len(indexed_positions) - max_distance

    size = len(fingerprints)
    chunk_ids = (
        np.cumsum(sum(postings.followers for postings in index)) // _TALLIES_AT_ONCE
    )
    for probes in np.split(np.arange(size), np.flatnonzero(np.diff(chunk_ids)) + 1):
        candidates = [
            left * size + right
            for left, right in (postings.meet(probes) for postings in index)
        ]
        pairs, shared_bytes = np.unique(np.concatenate(candidates), return_counts=True)
        left, right = np.divmod(pairs[shared_bytes >= min_shared_bytes], size)
        distance = np.bitwise_count(
            (fingerprints[left] ^ fingerprints[right]).view(np.uint64)
        )
        yield left[distance <= max_distance], right[distance <= max_distance]


class _PostingLists:
    """Posting lists for one byte position, with each key's row indexes in ascending order."""

    def __init__(self, keys: np.ndarray):
        self._rows = np.argsort(keys, kind="stable")
        self._place = np.argsort(self._rows)
        self.followers = (
            np.searchsorted(keys[self._rows], keys, side="right") - self._place - 1
        )

    def meet(self, probes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Pair each probe row with every later row in its posting list."""
        counts = self.followers[probes]
        offsets = self._place[probes] + 1 - (np.cumsum(counts) - counts)
        positions = np.arange(counts.sum()) + np.repeat(offsets, counts)
        return np.repeat(probes, counts), self._rows[positions]


def _assign_shards(
    fingerprints: DataFrame, max_distance: int, shard_size: int
) -> DataFrame:
    members = fingerprints.select("fingerprint", F.lit(0).cast("long").alias("mask"))
    splittable_masks, finalized = [0], []
    while True:
        refined_masks = {
            mask: _refine_mask(mask, max_distance) for mask in splittable_masks
        }
        masks = F.coalesce(
            *[
                F.when(F.col("mask") == m, F.lit(children))
                for m, children in refined_masks.items()
            ]
        )
        members = members.select(
            "fingerprint", F.explode(masks.cast("array<long>")).alias("mask")
        )
        members = members.selectExpr(
            "mask", "fingerprint & mask AS shared_bytes", "fingerprint"
        )
        active_masks = {
            mask for children in refined_masks.values() for mask in children
        }
        splittable_masks = [
            mask
            for mask in active_masks
            if len(_unmasked_positions(mask)) > max_distance
        ]
        sizes = (
            members.filter(F.col("mask").isin(splittable_masks))
            .groupBy(*_SHARD_KEYS)
            .count()
        )
        oversized_shards, metrics = materialize_measured(
            sizes.filter(F.col("count") > shard_size)
        )
        if not metrics["rows"]:
            return reduce(DataFrame.unionByName, finalized, members)
        flagged = materialize(
            summary_join(members, oversized_shards, _SHARD_KEYS, "left")
        )
        finalized.append(flagged.filter("count IS NULL").drop("count"))
        members = flagged.filter("count IS NOT NULL")


def _refine_mask(mask: int, max_distance: int) -> list[int]:
    """Split a mask into ``max_distance + 1`` child masks; a near pair matches under at least one."""
    unmasked_positions = _unmasked_positions(mask)
    n_groups = max_distance + 1
    return [
        mask | _build_mask(unmasked_positions[group::n_groups])
        for group in range(n_groups)
    ]


def _unmasked_positions(mask: int) -> list[int]:
    return [
        position for position in _BYTE_POSITIONS if not mask & _build_mask([position])
    ]


def _build_mask(positions: list[int]) -> int:
    mask_bytes = bytes(
        0xFF if position in positions else 0 for position in _BYTE_POSITIONS
    )
    return int.from_bytes(mask_bytes, "little", signed=True)


def _link_shards(
    max_distance: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for masks, _, fingerprints in _rebatch_by_shard(batches):
        for mask in np.unique(masks).tolist():
            members = np.unique(fingerprints[masks == mask])
            roots = np.arange(len(members))
            for left, right in find_near_pairs(members, mask, max_distance):
                _union_roots(roots, left, right)
            is_non_root = members != members[roots]
            yield pa.record_batch(
                {"source": members[is_non_root], "target": members[roots[is_non_root]]}
            )


def _rebatch_by_shard(batches: Iterable[pa.RecordBatch]) -> Iterator[np.ndarray]:
    """Yield the columns of sorted batches, rebatched so that no shard spans two batches."""
    pending = np.empty((3, 0), np.int64)
    for batch in batches:
        rows = np.hstack([pending, [column.to_numpy() for column in batch.columns]])
        in_last_shard = (rows[:2] == rows[:2, -1:]).all(axis=0)
        yield rows[:, ~in_last_shard]
        pending = rows[:, in_last_shard]
    yield pending


def _union_roots(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    """Merge linked rows in place using union-find with path compression, keeping the lowest root."""
    while not np.array_equal(left_roots := roots[left], right_roots := roots[right]):
        np.minimum.at(
            roots,
            np.maximum(left_roots, right_roots),
            np.minimum(left_roots, right_roots),
        )
        while not np.array_equal(grandparents := roots[roots], roots):
            roots[:] = grandparents
