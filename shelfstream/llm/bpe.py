"""Byte-level BPE using dynamic programming over prefixes.

A token sequence is the BPE encoding of its bytes if and only if every adjacent pair is compatible,
meaning BPE encodes the pair's bytes as those same two tokens (Berglund and van der Merwe,
"Formalizing BPE tokenization", 2023). Of all tokens that end a prefix, exactly one is therefore
compatible with the last token of the preceding prefix. Storing that token for every prefix lets
each encoding be recovered by backtracking, and appending bytes never invalidates stored entries.

:class:`PrefixTable` implements this for one text that may grow or change. :class:`PrefixTree`
implements it for batches of short pieces, computing shared prefixes only once.
"""

from __future__ import annotations

import base64
from collections.abc import Mapping, Sequence
from os.path import commonprefix
from pathlib import Path

import numpy as np
import pandas as pd

from shelfstream.llm.key_index import KeyIndex
from shelfstream.llm.pieces import find_piece_offsets, find_stable_boundaries

_NUM_BYTE_TOKENS = 256
# PrefixTree iterates once per byte of its longest piece, so longer pieces use PrefixTable.
_MAX_TREE_PIECE_BYTES = 48


class Vocabulary:
    """BPE tokens and the pairs they were merged from. A token's id is its merge rank."""

    def __init__(self, ranks: Mapping[bytes, int]):
        self.ids = dict(ranks)
        self.tokens = sorted(ranks, key=ranks.__getitem__)
        is_contiguous = all(
            ranks[token] == rank for rank, token in enumerate(self.tokens)
        )
        if (
            not is_contiguous
            or [len(token) for token in self.tokens[:_NUM_BYTE_TOKENS]]
            != [1] * _NUM_BYTE_TOKENS
        ):
            raise ValueError(
                "Ranks must count from 0 without gaps, starting with the 256 bytes."
            )
        self._halves: dict[int, tuple[int, int]] = {}
        self._merged: dict[tuple[int, int], int] = {}
        for rank, token in enumerate(self.tokens[_NUM_BYTE_TOKENS:], _NUM_BYTE_TOKENS):
            self._halves[rank] = self._last_merge(token, rank)
            self._merged[self._halves[rank]] = rank
        # Store the same merges as rank-ordered arrays for vectorized lookups.
        self._lefts, self._rights = (
            np.array(list(self._merged), np.int64).reshape(-1, 2).T.copy()
        )
        self._merges = KeyIndex(self._lefts * len(self.tokens) + self._rights)

        suffix_ids = {
            **{token: rank for rank, token in enumerate(self.tokens)},
            b"": -1,
        }
        for token in self.tokens:
            for start in range(1, len(token)):
                suffix_ids.setdefault(token[start:], len(suffix_ids) - 1)
        self._endings = KeyIndex(
            [
                suffix_ids[suffix[1:]] * _NUM_BYTE_TOKENS + suffix[0]
                for suffix in suffix_ids
                if suffix
            ]
        )
        self.sizes = np.array([len(token) for token in self.tokens])
        self.next_shorter = np.array(
            [self._next_shorter(token) for token in self.tokens]
        )

    @classmethod
    def read(cls, path: str) -> Vocabulary:
        """Read a rank file with one Base64-encoded token and its rank per line."""
        lines = filter(None, map(bytes.split, Path(path).read_bytes().splitlines()))
        return cls({base64.b64decode(token): int(rank) for token, rank in lines})

    def stay_apart(self, left: int, right: int) -> bool:
        """Check whether BPE encodes the concatenated bytes of two tokens as those same tokens.

        Undoes the merges next to the boundary, latest first, and looks for a cross-boundary merge
        that would have been applied earlier. Ties in rank go to the leftmost merge.
        """
        rank_limit = len(self.tokens)
        while self._merged.get((left, right), rank_limit) >= rank_limit:
            if left < _NUM_BYTE_TOKENS and right < _NUM_BYTE_TOKENS:
                return True
            if left > right:
                rank_limit, left = left, self._halves[left][1]
            else:
                rank_limit = right + 1
                right = self._halves[right][0]
        return False

    def which_stay_apart(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Vectorized :meth:`stay_apart` that evaluates each distinct pair only once."""
        vocab_size = len(self.tokens)
        codes, pairs = pd.factorize(left.astype(np.int64) * vocab_size + right)
        left, right = np.divmod(pairs, vocab_size)
        is_compatible = np.zeros(len(pairs), bool)
        active = np.arange(len(pairs))
        rank_limit = np.full(len(pairs), vocab_size)
        while len(active):
            merge_idx = self._merges.find(left * vocab_size + right)
            is_unmerged = (merge_idx < 0) | (merge_idx + _NUM_BYTE_TOKENS >= rank_limit)
            is_byte_pair = np.maximum(left, right) < _NUM_BYTE_TOKENS
            is_compatible[active[is_unmerged & is_byte_pair]] = True
            remaining = np.flatnonzero(is_unmerged & ~is_byte_pair)
            active = active[remaining]
            left = left[remaining]
            right = right[remaining]
            undo_left = left > right
            undo_idx = np.maximum(left, right) - _NUM_BYTE_TOKENS
            rank_limit = np.where(undo_left, left, right + 1)
            left = np.where(undo_left, self._rights[undo_idx], left)
            right = np.where(undo_left, right, self._lefts[undo_idx])
        return is_compatible[codes]

    def longest_tokens(
        self, byte_values: np.ndarray, ends: np.ndarray, max_size: int
    ) -> np.ndarray:
        """Return the longest token of up to ``max_size`` bytes ending at each of ``ends``."""
        longest = np.empty(len(ends), np.int64)
        active = np.arange(len(ends))
        # Token suffixes also have ids: -1 for the empty suffix, and the token id for a full token.
        suffix_ids = np.full(len(ends), -1)
        for size in range(1, max_size + 1):
            suffix_ids = self._endings.find(
                suffix_ids * _NUM_BYTE_TOKENS + byte_values[ends[active] - size]
            )
            active = active[suffix_ids >= 0]
            suffix_ids = suffix_ids[suffix_ids >= 0]
            if not len(active):
                break
            token_matches = np.flatnonzero(suffix_ids < len(self.tokens))
            longest[active[token_matches]] = suffix_ids[token_matches]
        return longest

    def _next_shorter(self, token: bytes) -> int:
        """Return the id of the longest proper suffix that is a token, or -1 for a single byte."""
        suffixes = (token[start:] for start in range(1, len(token)))
        return next((self.ids[suffix] for suffix in suffixes if suffix in self.ids), -1)

    def _last_merge(self, token: bytes, rank: int) -> tuple[int, int]:
        for split in range(1, len(token)):
            left = self.ids.get(token[:split], rank)
            right = self.ids.get(token[split:], rank)
            if left < rank and right < rank and self.stay_apart(left, right):
                return left, right
        raise ValueError(f"No merge of earlier tokens gives token {rank}.")


class PrefixTable:
    """Incremental encoder that stores the last token of every prefix of one piece."""

    def __init__(self, vocabulary: Vocabulary):
        self._vocabulary = vocabulary
        self._data = b""
        self._last: list[int] = []

    def append(self, new_bytes: bytes) -> None:
        """Append bytes, computing entries only for the new prefixes."""
        ids = self._vocabulary.ids
        is_compatible = self._vocabulary.stay_apart
        last_tokens = self._last
        self._data = data = self._data + new_bytes
        for end in range(len(last_tokens) + 1, len(data) + 1):
            for start in range(end - 1, -1, -1):
                token = ids.get(data[start:end])
                if token is not None and (
                    start == 0 or is_compatible(last_tokens[start - 1], token)
                ):
                    last_tokens.append(token)
                    break

    def change_to(self, data: bytes) -> None:
        """Replace the stored bytes with ``data``, reusing the entries for their common prefix."""
        common_length = len(commonprefix([self._data, data]))
        self._data = data[:common_length]
        del self._last[common_length:]
        self.append(data[common_length:])

    def ids(self, length: int | None = None) -> list[int]:
        """Return the token ids for the first ``length`` bytes, or for all bytes by default."""
        end = len(self._data) if length is None else length
        reversed_ids = []
        while end:
            reversed_ids.append(self._last[end - 1])
            end -= len(self._vocabulary.tokens[reversed_ids[-1]])
        return reversed_ids[::-1]


class PrefixTree:
    """Trie that caches the last token of every distinct piece prefix. Id 0 is the empty prefix.

    The trie resets after exceeding ``max_prefixes``, bounding memory without affecting token ids.
    """

    def __init__(self, vocabulary: Vocabulary, max_prefixes: int = 800_000):
        self._vocabulary = vocabulary
        self._max_prefixes = max_prefixes
        self._start_afresh()

    def add(self, data: bytes, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        """Insert short pieces of ``data`` and return prefix ids, valid until the next call."""
        if len(self._prefixes) > self._max_prefixes:
            self._start_afresh()
        self._reserve(sizes.sum())
        byte_values = np.frombuffer(data, np.uint8)
        prefix_by_offset = np.zeros(len(data), np.int32)
        size_order = np.argsort(sizes.astype(np.uint8), kind="stable")
        starts, prefix_ids = starts[size_order], np.zeros(len(starts), np.int64)
        for depth, n_finished in enumerate(np.cumsum(np.bincount(sizes))[:-1]):
            active_ids = prefix_ids[n_finished:]
            offsets = starts[n_finished:] + depth
            prefix_by_offset[offsets] = active_ids
            active_ids[:], inserted = self._prefixes.add(
                active_ids * _NUM_BYTE_TOKENS + byte_values.take(offsets)
            )
            candidates = self._vocabulary.longest_tokens(
                byte_values, offsets[inserted] + 1, depth + 1
            )
            self._find_last_tokens(
                active_ids[inserted],
                candidates,
                offsets[inserted] + 1,
                prefix_by_offset,
            )
        prefix_ids[size_order] = prefix_ids.copy()
        return prefix_ids

    def token_counts(self, prefix_ids: np.ndarray) -> np.ndarray:
        """Return the number of tokens in each prefix."""
        return self._n_tokens[prefix_ids]

    def write_ids(
        self, prefix_ids: np.ndarray, out: np.ndarray, ends: np.ndarray
    ) -> None:
        """Write each prefix's token ids into ``out``, backwards from its offset in ``ends``."""
        while len(active := np.flatnonzero(prefix_ids)):
            prefix_ids = prefix_ids[active]
            ends = ends[active] - 1
            out[ends] = self._last_token[prefix_ids]
            prefix_ids = self._before_token[prefix_ids]

    def _start_afresh(self) -> None:
        # Prefixes are keyed by parent prefix and last byte; the empty prefix uses the sentinel -1.
        self._prefixes, self._table = KeyIndex([-1]), np.zeros((3, 1), np.int32)

    def _reserve(self, n_additional: int) -> None:
        n_prefixes = len(self._prefixes)
        if n_prefixes + n_additional > self._table.shape[1]:
            old_entries, self._table = self._table[:, :n_prefixes], np.zeros(
                (3, 2 * n_prefixes + n_additional), np.int32
            )
            self._table[:, :n_prefixes] = old_entries
        self._last_token, self._before_token, self._n_tokens = self._table

    def _find_last_tokens(
        self,
        prefix_ids: np.ndarray,
        candidates: np.ndarray,
        ends: np.ndarray,
        prefix_by_offset: np.ndarray,
    ) -> None:
        """Store each prefix's last token, trying shorter candidates until one is compatible."""
        vocabulary = self._vocabulary
        while len(prefix_ids):
            prev_ids = prefix_by_offset[ends - vocabulary.sizes[candidates]]
            is_valid = prev_ids == 0
            non_root = np.flatnonzero(prev_ids)
            prev_tokens = self._last_token[prev_ids[non_root]]
            is_valid[non_root] = vocabulary.which_stay_apart(
                prev_tokens, candidates[non_root]
            )
            resolved_ids = prefix_ids[is_valid]
            backpointers = prev_ids[is_valid]
            self._last_token[resolved_ids], self._before_token[resolved_ids] = (
                candidates[is_valid],
                backpointers,
            )
            self._n_tokens[resolved_ids] = self._n_tokens[backpointers] + 1
            prefix_ids = prefix_ids[~is_valid]
            ends = ends[~is_valid]
            candidates = vocabulary.next_shorter[candidates[~is_valid]]


def encode_texts(
    vocabulary: Vocabulary, texts: Sequence[bytes], tree: PrefixTree | None = None
) -> tuple[np.ndarray, np.ndarray]:
    """Encode UTF-8 texts, returning concatenated token ids and the offsets delimiting each text.

    Reuse the same ``tree`` across calls to avoid recomputing shared prefixes.
    """
    data = b"".join(texts)
    text_offsets = np.cumsum([0, *map(len, texts)])
    piece_offsets = find_piece_offsets(data, text_offsets)
    sizes = np.diff(piece_offsets)
    table, long_pieces = PrefixTable(vocabulary), {}
    for piece_idx in np.flatnonzero(sizes > _MAX_TREE_PIECE_BYTES).tolist():
        table.change_to(data[piece_offsets[piece_idx] : piece_offsets[piece_idx + 1]])
        long_pieces[piece_idx], sizes[piece_idx] = table.ids(), 0
    tree = tree or PrefixTree(vocabulary)
    prefix_ids = tree.add(data, piece_offsets[:-1], sizes)

    counts = tree.token_counts(prefix_ids)
    counts[list(long_pieces)] = [len(encoding) for encoding in long_pieces.values()]
    id_offsets = np.concatenate([[0], np.cumsum(counts)])
    ids = np.empty(id_offsets[-1], np.int32)
    tree.write_ids(prefix_ids, ids, id_offsets[1:])
    for piece_idx, encoding in long_pieces.items():
        ids[id_offsets[piece_idx] : id_offsets[piece_idx + 1]] = encoding
    return ids, id_offsets[np.searchsorted(piece_offsets, text_offsets)]


def reencode_edit(
    vocabulary: Vocabulary, ids: list[int], start: int, length: int, replacement: str
) -> list[int]:
    """Return updated token ids after replacing ``length`` code points of the text at ``start``.

    Only the words that touch the edit are re-encoded. The range is clamped to the text bounds.
    """
    tokens = [vocabulary.tokens[token_id] for token_id in ids]
    text = b"".join(tokens).decode()
    start = min(max(start, 0), len(text))
    end = min(start + max(length, 0), len(text))
    left, right = find_stable_boundaries(text, start, end)
    token_offsets = np.cumsum([0, *map(len, tokens)])
    token_start, token_end = np.searchsorted(
        token_offsets, [len(text[:pos].encode()) for pos in (left, right)]
    )

    edited_bytes = (text[left:start] + replacement + text[end:right]).encode()
    piece_offsets = find_piece_offsets(edited_bytes, np.array([0, len(edited_bytes)]))
    table, edited_ids = PrefixTable(vocabulary), []
    for piece_start, piece_end in zip(piece_offsets, piece_offsets[1:]):
        table.change_to(edited_bytes[piece_start:piece_end])
        edited_ids += table.ids()
    return ids[:token_start] + edited_ids + ids[token_end:]
