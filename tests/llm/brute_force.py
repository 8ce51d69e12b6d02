"""Brute-force reference implementations used to verify the corpus operators."""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterable
from functools import cache

import tiktoken
import xxhash

from shelfstream.llm.bpe import Vocabulary
from shelfstream.llm.pieces import SPLIT_PATTERN
from shelfstream.llm.tokenizer import DEFAULT_RANKS, resolve_ranks_path


def words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


@cache
def simhash(text: str | None, size: int = 3) -> int:
    tokens = words(re.sub("[A-Z]", lambda match: match[0].lower(), text or ""))
    shingles = [
        tokens[i : i + size] for i in range(max(len(tokens) - size + 1, 1)) if tokens
    ]
    hashes = [
        f"{xxhash.xxh64(' '.join(shingle).encode(), 42).intdigest():064b}"
        for shingle in shingles
    ]
    majority_bits = "".join(
        "01"[2 * bits.count("1") > len(hashes)] for bits in zip(*hashes)
    )
    return int(majority_bits or "0", 2)


def find_connected_components(
    fingerprints: Iterable[int], max_distance: int
) -> dict[int, int]:
    """Map each fingerprint to the smallest in its component, using pairwise Hamming distances."""
    unvisited, component_ids = set(fingerprints), {}
    while unvisited:
        component = [min(unvisited)]
        unvisited.remove(component[0])
        for node in component:
            neighbors = {
                other
                for other in unvisited
                if ((other ^ node) % 2**64).bit_count() <= max_distance
            }
            unvisited -= neighbors
            component += neighbors
        component_ids |= dict.fromkeys(component, component[0])
    return component_ids


def compute_quality_counts(text: str | None) -> dict[str, int]:
    tokens = words(text)
    lines = [line for line in (text or "").split("\n") if words(line)]
    trigrams = [tuple(tokens[i : i + 3]) for i in range(len(tokens) - 2)]
    counts = Counter(trigrams)
    repeated_positions = {
        i + n
        for i, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for n in range(3)
    }
    return {
        "n_words": len(tokens),
        "word_chars": sum(map(len, tokens)),
        "n_symbols": len(re.findall(r"[#*$%&|<>]", text or "")),
        "n_dup_lines": sum(count - 1 for count in Counter(lines).values()),
        "n_repeat_words": len(repeated_positions),
    }


@cache
def vocabulary(name: str = DEFAULT_RANKS) -> Vocabulary:
    return Vocabulary.read(resolve_ranks_path(name))


@cache
def merging_encoder(name: str = DEFAULT_RANKS) -> tiktoken.Encoding:
    """Build a merge-based tiktoken reference encoder with the same vocabulary."""
    ranks = vocabulary(name).ids
    return tiktoken.Encoding(
        name, pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


def encode_tokens(text: str | None) -> list[int]:
    return merging_encoder().encode_ordinary(text or "")


def group_turns_by_conversation(
    rows: Iterable[dict],
) -> dict[int | None, list[tuple[str, str]]]:
    """Return each conversation's ``(role, text)`` pairs in turn order."""
    conversations: dict[int | None, list] = {}
    for row in rows:
        turn = (
            row["turn"] is None,
            row["turn"] or 0,
            row["role"] or "",
            row["text"] or "",
        )
        conversations.setdefault(row["conv_id"], []).append(turn)
    return {
        conv_id: [turn[2:] for turn in sorted(turns)]
        for conv_id, turns in conversations.items()
    }
