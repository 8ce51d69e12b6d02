"""Pre-tokenize text into the pieces that byte-level BPE encodes independently."""

from __future__ import annotations

import sys
from functools import cache

import numpy as np
import regex

# The BPE rank files were built with this pre-tokenization pattern.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

_CONTRACTION = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d")
_OTHER, _WHITE, _LETTER, _NUMBER = range(4)

# The pattern always splits where whitespace follows non-whitespace, regardless of context.
_NEXT_STABLE_BOUNDARY = regex.compile(r"\S\s")
_PREVIOUS_STABLE_BOUNDARY = regex.compile(r"(?r)\S\s")


def find_piece_offsets(data: bytes, text_offsets: np.ndarray) -> np.ndarray:
    """Return the byte offsets where ``SPLIT_PATTERN`` splits, including 0 and the end offset.

    ``data`` holds concatenated UTF-8 texts, and ``text_offsets`` holds their byte offsets, also
    including 0 and the end. Comparing adjacent character classes is several times faster than
    running the regex and avoids allocating an object per match.
    """
    decoded = data.decode()
    code_points = np.frombuffer(decoded.encode("utf-32-le"), "<u4")
    byte_offsets = np.flatnonzero(np.frombuffer(data + b"\0", np.uint8) & 0xC0 != 0x80)
    text_bounds = np.searchsorted(byte_offsets, text_offsets)
    classes = _character_classes().take(code_points)

    # Split off the last character of each whitespace run; if a space, it prefixes the next piece.
    is_last_whitespace = (classes[:-1] == _WHITE) & (classes[1:] != _WHITE)
    is_last_whitespace[
        text_bounds[(text_bounds > 0) & (text_bounds < len(code_points))] - 1
    ] = False
    is_boundary = np.zeros(len(code_points) + 1, bool)
    is_boundary[1:-1] = (classes[:-1] != classes[1:]) & (code_points[:-1] != ord(" "))
    is_boundary[:-2] |= is_last_whitespace
    is_boundary[text_bounds] = True

    apostrophes = np.flatnonzero(is_boundary[:-1] & (code_points == ord("'")))
    text_ends = text_bounds[np.searchsorted(text_bounds, apostrophes, side="right")]
    for start, end in zip(apostrophes.tolist(), text_ends.tolist()):
        if contraction := _CONTRACTION.match(decoded, start, end):
            is_boundary[start + 1], is_boundary[contraction.end()] = False, True
    return byte_offsets[is_boundary]


def find_stable_boundaries(text: str, start: int, end: int) -> tuple[int, int]:
    """Return the nearest boundaries around a range that are unaffected by edits within it."""
    before = _PREVIOUS_STABLE_BOUNDARY.search(text, 0, start)
    after = _NEXT_STABLE_BOUNDARY.search(text, end)
    return before.start() + 1 if before else 0, (
        after.start() + 1 if after else len(text)
    )


@cache
def _character_classes() -> np.ndarray:
    code_points = np.arange(sys.maxunicode + 1, dtype="<u4")
    characters = code_points.tobytes().decode("utf-32-le", "surrogatepass")
    classes = np.full(len(code_points), _OTHER, np.uint8)
    for char_class, pattern in (
        (_WHITE, r"\s+"),
        (_LETTER, r"\p{L}+"),
        (_NUMBER, r"\p{N}+"),
    ):
        for match in regex.finditer(pattern, characters):
            classes[match.start() : match.end()] = char_class
    return classes
