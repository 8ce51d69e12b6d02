"""Order MinHash: fingerprints that notice both changed and reordered text.

After Marçais, DeBlasio, Pandey and Kingsford, "Locality-sensitive hashing for the edit distance"
(2019). Repeats of a k-mer are numbered, so that they count as different elements. Each slot of a
signature takes the smallest few elements under its own permutation, puts them back in text order
and hashes that tuple. Two texts agree in a slot only if they chose the same k-mers in one order.

The permutations are rotations of one hash ring: a slot starts at its own point and takes the next
elements. A text therefore costs two sorts, however many slots there are. All of it is built-in
expressions on the text's own row, without a shuffle.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfstream.llm.expressions import bind, count_below, empty_if_null, words

# An element is one non-negative long: a 32-bit hash, followed by its position in the text.
_POSITION_BITS = 31
_RING_SIZE = 1 << 63

_TOKENIZERS = {
    "word": words,
    "character": lambda text: F.split(empty_if_null(text), ""),
}


@dataclass(frozen=True)
class OrderMinHash:
    """The shape of a signature. Only signatures of one shape can be compared.

    A k-mer is ``k`` consecutive units, which are ``word`` or ``character``. Each of the ``slots``
    hashes ``tuple_size`` k-mers; with 1, order would not count.
    """

    k: int = 5
    tuple_size: int = 2
    slots: int = 64
    unit: str = "word"

    def __post_init__(self) -> None:
        if min(self.k, self.tuple_size, self.slots) < 1:
            raise ValueError("k, tuple_size and slots must be at least 1.")
        if self.unit not in _TOKENIZERS:
            raise ValueError(f"The unit must be one of {sorted(_TOKENIZERS)}.")

    def signature(self, text: Column | str) -> Column:
        """The signature of a whole text, as one int per slot.

        A text of fewer than ``k`` units, also an empty or null one, is a single k-mer. One with
        fewer k-mers than a tuple holds takes some of them again.
        """

        def from_kmers(kmers: Column) -> Column:
            ring = F.sort_array(bind(F.sort_array(kmers), _hash_occurrences))
            slots = F.sequence(F.lit(0), F.lit(self.slots - 1))
            return bind(
                ring,
                lambda ring: F.transform(slots, lambda n: self._slot(n, ring, kmers)),
            )

        return bind(bind(_TOKENIZERS[self.unit](text), self._kmers), from_kmers)

    def _kmers(self, tokens: Column) -> Column:
        def kmer(start: Column) -> Column:
            return _pack_element(
                F.xxhash64(*[F.get(tokens, start + n) for n in range(self.k)]), start
            )

        last_start = F.greatest(F.size(tokens) - self.k, F.lit(0))
        return F.transform(F.sequence(F.lit(0), last_start), kmer)

    def _slot(self, number: Column, ring: Column, kmers: Column) -> Column:
        def tuple_hash(first: Column) -> Column:
            chosen = [ring[(first + n) % F.size(ring)] for n in range(self.tuple_size)]
            in_text_order = F.sort_array(F.array(*map(_position, chosen)))
            return F.hash(
                number, F.transform(in_text_order, lambda at: _unpack_hash(kmers[at]))
            )

        start = number.cast("long") * ((_RING_SIZE - 1) // self.slots)
        return bind(count_below(ring, start), tuple_hash)


def signature_similarity(left: Column | str, right: Column | str) -> Column:
    """The share of slots in which two signatures agree, from 0 to 1."""
    agree = F.zip_with(left, right, lambda one, other: one == other)
    return F.size(F.filter(agree, lambda same: same)) / F.size(left)


def as_hex(signature: Column | str) -> Column:
    """A signature as text, with eight lower-case hex digits per slot."""
    digits = F.transform(
        signature, lambda slot: F.right(F.lpad(F.hex(slot), 16, "0"), F.lit(8))
    )
    return F.lower(F.array_join(digits, ""))


def add_signatures(
    docs: DataFrame,
    shape: OrderMinHash = OrderMinHash(),
    text_column: str = "text",
    signature_column: str = "signature",
) -> DataFrame:
    """Every row with the signature of its text, which replaces any column of that name.

    Rows do not affect each other, so ties, repeated rows and nulls in other columns stay as they
    are. Equal texts get equal signatures, and a null text gets that of the empty one. A text of
    any length is read whole, in time ``n log n``.
    """
    return docs.withColumn(signature_column, shape.signature(text_column))


def _hash_occurrences(by_kmer: Column) -> Column:
    """Hash each k-mer anew, together with how often it occurred earlier in the text."""

    def numbered(element: Column, index: Column) -> Column:
        repeats = _unpack_hash(F.get(by_kmer, index - 1)) == _unpack_hash(element)
        first = count_below(by_kmer, element - _position(element))
        occurrence = F.when(repeats, index - first).otherwise(0)
        return _pack_element(
            F.xxhash64(_unpack_hash(element), occurrence), _position(element)
        )

    return F.transform(by_kmer, numbered)


def _pack_element(hash64: Column, position: Column) -> Column:
    return F.shiftleft(F.shiftrightunsigned(hash64, 32), _POSITION_BITS).bitwiseOR(
        position
    )


def _unpack_hash(element: Column) -> Column:
    return F.shiftright(element, _POSITION_BITS)


def _position(element: Column) -> Column:
    return element.bitwiseAND((1 << _POSITION_BITS) - 1)
