"""Near-duplicate document detection using SimHash (Charikar, 2002).

Texts are reduced to 64-bit fingerprints during the scan, so only ids and fingerprints are shuffled.
Fingerprints are deduplicated before the similarity search. :mod:`shelfstream.llm.byte_index` builds
edges between the distinct fingerprints, and each connected component is a near-duplicate group.
"""

from __future__ import annotations

from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfstream.llm.byte_index import build_spanning_edges
from shelfstream.llm.expressions import document_key, unique_column_name, encode_utf8
from shelfstream.llm.tasks import make_arrow_udf, values
from shelfstream.operators.graph import connected_components
from shelfstream.operators.skew import lookup_join
from shelfstream.workspace import materialize, materialize_measured

_SEED = 42
_HASH_BATCH_SIZE = 1 << 15


def simhash(text: Column | str, shingle_words: int = 3) -> Column:
    """Compute the SimHash fingerprint of the full text as a long.

    ASCII letters are lowercased. Each shingle of ``shingle_words`` words, including duplicates, is
    joined with spaces and hashed with XXH64; a shorter text is a single shingle. A bit is set if it
    is set in more than half of the hashes, so ties yield 0. Null text and text with no words have
    fingerprint 0.
    """
    if shingle_words < 1:
        raise ValueError("A shingle needs at least one word.")

    def fingerprint_batch(texts: pa.Array) -> pa.Array:
        return pa.array(
            [_fingerprint(text, shingle_words) for text in values(texts)], pa.int64()
        )

    return make_arrow_udf(fingerprint_batch, "long")(encode_utf8(text))


def find_near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 2,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return each row's id, ``fingerprint`` and ``component_id`` (the smallest id in its group).

    Fingerprints are connected if their Hamming distance is at most ``max_distance``. Texts with no
    words are grouped like any others. Every input row produces an output row, including duplicate
    rows and duplicate ids. Rows with a null id are also grouped; ``component_id`` is null only if
    every id in the group is null. Other columns are dropped.
    """
    fingerprints = _compute_fingerprints(docs, shingle_words, id_column, text_column)
    return lookup_join(
        fingerprints,
        _find_group_representatives(fingerprints, max_distance),
        ["fingerprint"],
    ).select(
        F.col("document.id").alias(id_column),
        "fingerprint",
        F.col("leader.id").alias("component_id"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 2,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Keep exactly one row, with all columns, per group from :func:`find_near_duplicate_groups`.

    The row with the smallest id is kept, nulls last. Ties are broken by the text hash. Among rows
    with the same id and text, an arbitrary one is kept.
    """
    fingerprints = _compute_fingerprints(docs, shingle_words, id_column, text_column)
    join_key = unique_column_name(docs, "document")
    representatives = _find_group_representatives(fingerprints, max_distance).filter(
        "first = leader"
    )
    # Duplicate rows are combined map-side before the shuffle. The join reuses that shuffle only if
    # both join keys have exactly the same type, including field nullability.
    document = document_key(id_column, text_column).cast(
        representatives.schema["leader"].dataType
    )
    return (
        docs.withColumn(join_key, document)
        .dropDuplicates([join_key])
        .join(
            representatives.select(F.col("leader").alias(join_key)),
            join_key,
            "left_semi",
        )
        .drop(join_key)
    )


def _compute_fingerprints(
    docs: DataFrame, shingle_words: int, id_column: str, text_column: str
) -> DataFrame:
    document = document_key(id_column, text_column).alias("document")
    fingerprint = simhash(text_column, shingle_words).alias("fingerprint")
    return materialize(docs.select(document, fingerprint))


def _find_group_representatives(
    fingerprints: DataFrame, max_distance: int
) -> DataFrame:
    """Map each distinct ``fingerprint`` to its group's representative document.

    ``first`` is the smallest document key for the fingerprint, and ``leader`` is the smallest in
    its group.
    """
    distinct = materialize(
        fingerprints.groupBy("fingerprint").agg(F.min("document").alias("first"))
    )
    components = connected_components(build_spanning_edges(distinct, max_distance))
    members, metrics = materialize_measured(
        components.withColumnRenamed("node", "fingerprint").join(
            distinct, "fingerprint"
        )
    )
    representatives = members.groupBy("component").agg(F.min("first").alias("leader"))
    assignments = lookup_join(
        members.drop("first"), representatives, ["component"], size=metrics["rows"]
    )
    return distinct.join(assignments, "fingerprint", "left").select(
        "fingerprint", "first", F.coalesce("leader", "first").alias("leader")
    )


def _fingerprint(text: bytes, shingle_words: int) -> int:
    words = text.lower().split()
    shingles = zip(*(words[start:] for start in range(min(shingle_words, len(words)))))
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, map(b" ".join, shingles), repeat(_SEED)), "<u8"
    )
    bit_counts = np.zeros(64, np.int64)
    for start in range(0, len(hashes), _HASH_BATCH_SIZE):
        hash_bytes = hashes[start : start + _HASH_BATCH_SIZE].view(np.uint8)
        bit_counts += (
            np.unpackbits(hash_bytes).reshape(-1, 64).sum(axis=0, dtype=np.uint16)
        )
    return int.from_bytes(
        np.packbits(2 * bit_counts > len(hashes)).tobytes(), "little", signed=True
    )
