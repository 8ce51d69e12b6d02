"""Column functions that encode, count, edit and decode text with a byte-level BPE vocabulary."""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import lru_cache
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from shelfstream.llm.bpe import PrefixTree, Vocabulary, encode_texts, reencode_edit
from shelfstream.llm.expressions import empty_if_null, encode_utf8
from shelfstream.llm.tasks import make_arrow_udf, slices, values

DEFAULT_RANKS = "byte_bpe_50k.tiktoken"

_read_vocabulary = lru_cache(maxsize=2)(Vocabulary.read)


def resolve_ranks_path(name: str = DEFAULT_RANKS, folder: str | None = None) -> str:
    """Return the path to a rank file in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    folder = folder or os.environ.get("TOKENIZER_DIR")
    if not folder:
        raise ValueError(
            "Name a rank file, or set TOKENIZER_DIR to the folder that holds it."
        )
    return os.path.join(folder, name)


class BpeTokenizer:
    """A BPE tokenizer whose vocabulary is loaded once and broadcast.

    The broadcast size is independent of the data. Each method runs row by row without a shuffle, so
    other columns, ties and duplicate rows have no effect. Null texts and id lists are treated as
    empty. Texts of any length are processed in linear time without truncation. Invalid UTF-8 is
    replaced with U+FFFD, and there are no special tokens.
    """

    def __init__(self, spark: SparkSession, ranks_path: str | None = None):
        self._shared = spark.sparkContext.broadcast(
            _read_vocabulary(ranks_path or resolve_ranks_path())
        )

    def encode(self, text: Column | str) -> Column:
        """Encode text as token ids."""
        broadcast_vocab = self._shared

        def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            yield from _encode(broadcast_vocab.value, batches)

        return make_arrow_udf(encode, "array<int>")(_to_valid_utf8(text))

    def count(self, text: Column | str) -> Column:
        """Count the tokens in a text. Cheaper than :meth:`encode`, as no ids go to the JVM."""
        broadcast_vocab = self._shared

        def count(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            for id_lists in _encode(broadcast_vocab.value, batches):
                yield id_lists.value_lengths().cast(pa.int64())

        return make_arrow_udf(count, "long")(_to_valid_utf8(text))

    def decode(self, ids: Column | str) -> Column:
        """Decode token ids to bytes, returning null if any id is null or out of vocabulary."""
        broadcast_vocab = self._shared

        def decode(id_lists: pa.Array) -> pa.Array:
            tokens = pa.array(broadcast_vocab.value.tokens, pa.binary())
            return pa.concat_arrays(
                [_decode(tokens, chunk) for chunk in slices(id_lists)]
            )

        return make_arrow_udf(decode, "binary")(_empty_array_if_null(ids))

    def round_trip(self, text: Column | str) -> Column:
        """Encode and decode text, returning its ``packed_ids`` and their ``decoded`` bytes.

        Ids are packed as little-endian 32-bit integers. This uses one Python worker per task,
        whereas chaining :meth:`encode` and :meth:`decode` uses two.
        """
        broadcast_vocab = self._shared

        def round_trip(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            tokens = pa.array(broadcast_vocab.value.tokens, pa.binary())
            for id_lists in _encode(broadcast_vocab.value, batches):
                results = [_pack_ids(id_lists), _decode(tokens, id_lists)]
                yield pa.StructArray.from_arrays(results, ["packed_ids", "decoded"])

        return make_arrow_udf(round_trip, "packed_ids binary, decoded binary")(
            _to_valid_utf8(text)
        )

    def edit(
        self,
        ids: Column | str,
        start: Column | str,
        length: Column | str,
        replacement: Column | str,
    ) -> Column:
        """Return the token ids after replacing ``length`` code points at ``start``.

        The result matches encoding the edited text, but only words touching the edit are
        re-encoded. ``start`` is zero-based, a null ``start`` or ``length`` is treated as 0, and the
        range is clamped to the text.
        """
        broadcast_vocab = self._shared

        def edit(
            ids: pa.Array, start: pa.Array, length: pa.Array, text: pa.Array
        ) -> pa.Array:
            edits = zip(values(ids), values(start), values(length), values(text))
            edited = [
                np.array(reencode_edit(broadcast_vocab.value, *args), np.int32)
                for args in edits
            ]
            return pa.array(edited, pa.list_(pa.int32()))

        span = [F.coalesce(column, F.lit(0)) for column in (start, length)]
        text = F.make_valid_utf8(empty_if_null(replacement))
        return make_arrow_udf(edit, "array<int>")(
            _empty_array_if_null(ids), *span, text
        )

    def append(self, ids: Column | str, text: Column | str) -> Column:
        """Return the token ids after appending ``text``; tokens may merge across the boundary."""
        return self.edit(ids, F.lit(2**62), F.lit(0), text)


def _to_valid_utf8(text: Column | str) -> Column:
    return encode_utf8(F.make_valid_utf8(text))


def _empty_array_if_null(ids: Column | str) -> Column:
    return F.coalesce(ids, F.array().cast("array<int>"))


def _encode(
    vocabulary: Vocabulary, batches: Iterator[pa.Array]
) -> Iterator[pa.ListArray]:
    """Encode a task's texts in chunks, reusing one prefix tree for all of them."""
    tree = PrefixTree(vocabulary)
    for texts in batches:
        for chunk in slices(texts):
            ids, offsets = encode_texts(vocabulary, chunk.to_pylist(), tree)
            yield pa.ListArray.from_arrays(offsets, ids)


def _pack_ids(id_lists: pa.ListArray) -> pa.Array:
    ids = id_lists.values.to_numpy().astype("<u4")
    offsets = id_lists.offsets.to_pylist()
    return pa.array(
        [ids[start:end].tobytes() for start, end in pairwise(offsets)], pa.binary()
    )


def _decode(tokens: pa.Array, id_lists: pa.ListArray) -> pa.Array:
    ids = id_lists.flatten()
    offsets = id_lists.offsets.to_numpy()
    valid_ids = pc.if_else(
        pc.and_(pc.greater_equal(ids, 0), pc.less(ids, len(tokens))), ids, None
    )
    return pc.binary_join(
        pa.ListArray.from_arrays(offsets - offsets[0], tokens.take(valid_ids)), b""
    )
