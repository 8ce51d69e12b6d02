"""Find long substrings shared across token streams using a generalized suffix array."""

from __future__ import annotations

from collections.abc import Hashable, Sequence
from itertools import chain

import numpy as np
import pyarrow as pa


def suffix_array(tokens: np.ndarray) -> np.ndarray:
    """Return the start positions of all suffixes in sorted order, using prefix doubling.

    Each pass sorts only the suffixes that are still tied (Larsson and Sadakane, "Faster suffix
    sorting", 2007). A suffix's rank is the 1-based position where its group of ties starts.
    """
    size = len(tokens)
    order = np.arange(size)
    rank = np.zeros(size + 1, np.int64)
    tied = np.arange(size)
    keys = np.asarray(tokens)
    depth = 1
    while len(tied):
        sort_indices = np.argsort(keys)
        starts = order[tied][sort_indices]
        keys = keys[sort_indices]
        is_group_start = np.concatenate([[True], keys[1:] != keys[:-1], [True]])
        order[tied] = starts
        rank[starts] = np.maximum.accumulate(tied * is_group_start[:-1]) + 1
        still_tied = ~(is_group_start[:-1] & is_group_start[1:])
        tied = tied[still_tied]
        starts = starts[still_tied]
        keys = rank[starts] * (size + 1) + rank[np.minimum(starts + depth, size)]
        depth *= 2
    return order


def count_stream_frequencies(
    streams: Sequence[Sequence[str]],
    min_length: int,
    owners: Sequence[Hashable] | None = None,
) -> list[np.ndarray]:
    """Return, for each token, the maximum number of streams sharing a substring that covers it.

    Only substrings of at least ``min_length`` tokens are considered. A substring occurs in at least
    as many streams as any longer one containing it, so it is enough to count per group of suffixes
    with a common prefix of ``min_length`` tokens. Streams with equal ``owners`` count once.
    """
    sizes = np.array([len(stream) for stream in streams], np.int64)
    order, group_ids, owner_counts = _group_suffixes(
        streams, min_length, owners or range(len(streams))
    )
    counts_by_start = np.empty(len(order), np.int64)
    counts_by_start[order] = owner_counts[group_ids]
    max_counts = counts_by_start.copy()
    for offset in range(1, min_length):
        np.maximum(
            max_counts[offset:], counts_by_start[:-offset], out=max_counts[offset:]
        )
    return [counts[:-1] for counts in np.split(max_counts, np.cumsum(sizes + 1))[:-1]]


def count_ngram_owners(
    streams: Sequence[Sequence[str]], length: int, owners: Sequence[Hashable]
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Count the distinct owners of each distinct n-gram of ``length`` tokens.

    Returns the stream index and start offset of each first occurrence, and the owner counts.
    """
    sizes = np.array([len(stream) for stream in streams], np.int64)
    order, group_ids, owner_counts = _group_suffixes(streams, length, owners)
    first_positions = np.minimum.reduceat(
        order, np.flatnonzero(np.diff(group_ids, prepend=-1))
    )
    stream_ids = np.repeat(np.arange(len(streams)), sizes + 1)[first_positions]
    starts = first_positions - (np.cumsum(sizes + 1) - sizes - 1)[stream_ids]
    in_bounds = starts + length <= sizes[stream_ids]
    return stream_ids[in_bounds], starts[in_bounds], owner_counts[in_bounds]


def _group_suffixes(
    streams: Sequence[Sequence[str]], min_length: int, owners: Sequence[Hashable]
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the suffix array, each entry's prefix group id, and each group's owner count."""
    sizes = np.array([len(stream) for stream in streams], np.int64)
    words = pa.array(list(chain.from_iterable(streams)), pa.large_string())
    codes = words.dictionary_encode().indices.to_numpy()
    # End each stream with a unique sentinel so common prefixes cannot cross stream boundaries.
    tokens = np.insert(codes, np.cumsum(sizes), -1 - np.arange(len(streams)))
    order = suffix_array(tokens)

    matches = np.arange(1, len(tokens))
    for depth in range(min_length):
        matches = matches[
            tokens[order[matches] + depth] == tokens[order[matches - 1] + depth]
        ]
    is_group_start = np.ones(len(tokens), bool)
    is_group_start[matches] = False
    group_ids = np.cumsum(is_group_start) - 1
    owner_to_id = {owner: index for index, owner in enumerate(owners)}
    owner_ids = np.repeat([owner_to_id[owner] for owner in owners], sizes + 1)[order]
    group_owner_keys = np.sort(group_ids * len(streams) + owner_ids)
    return (
        order,
        group_ids,
        np.bincount(group_ids[np.diff(group_owner_keys, prepend=-1) > 0]),
    )
