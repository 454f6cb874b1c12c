"""Pre-tokenization: split text into the pre-tokens that byte-level BPE encodes independently."""

import sys
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from quotewright.llm.texts import (
    to_binary_array,
    to_code_point_offsets,
    is_code_point_start,
    to_utf8_buffer,
)

# The pre-tokenization regex used to build the BPE rank files.
PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Characters of lookahead needed to determine where a pre-token ends. The pattern has no lookbehind.
LOOKAHEAD = 2

_CONTRACTIONS = ("s", "t", "re", "ve", "m", "ll", "d")
_OTHER, _LETTER, _NUMBER, _WHITE = range(4)

# Arrow treats these four control characters as whitespace, but the pattern does not.
_SEPARATORS = slice(0x1C, 0x20)


def character_classes() -> np.ndarray:
    """Build a lookup table from code point to PATTERN character class, using Arrow's Unicode tables."""
    all_chars = (
        np.arange(sys.maxunicode + 1, dtype="<u4")
        .tobytes()
        .decode("utf-32-le", "replace")
    )
    data = np.frombuffer(all_chars.encode(), np.uint8)
    characters = to_binary_array(
        data, np.flatnonzero(np.append(is_code_point_start(data), True))
    ).view(pa.string())
    classes = np.full(len(all_chars), _OTHER, np.uint8)
    for char_class, predicate in (
        (_LETTER, pc.utf8_is_alpha),
        (_NUMBER, pc.utf8_is_numeric),
        (_WHITE, pc.utf8_is_space),
    ):
        classes[predicate(characters).to_numpy(False)] = char_class
    classes[_SEPARATORS] = _OTHER
    return classes


def expand_pattern(classes: np.ndarray) -> str:
    """Expand PATTERN's character classes into explicit ranges so Python's `re` splits exactly like `split_texts`."""
    starts = [0, *(np.flatnonzero(np.diff(classes)) + 1).tolist(), len(classes)]
    letters, numbers, whitespace = (
        "".join(
            rf"\U{start:08x}-\U{end - 1:08x}"
            for start, end in pairwise(starts)
            if classes[start] == char_class
        )
        for char_class in (_LETTER, _NUMBER, _WHITE)
    )
    word_pattern = f" ?[{letters}]+| ?[{numbers}]+| ?[^{whitespace}{letters}{numbers}]+"
    return f"'(?:{'|'.join(_CONTRACTIONS)})|{word_pattern}|[{whitespace}]+(?![^{whitespace}])|[{whitespace}]+"


def split_texts(texts: pa.Array, classes: np.ndarray) -> tuple[pa.Array, np.ndarray]:
    """Return all matches of PATTERN as a flat binary array, and the per-text offsets into it.

    The pattern only compares neighbouring characters, so boundary detection can be vectorised.
    """
    data, bounds = to_utf8_buffer(texts)
    code_points = np.frombuffer(
        (data.tobytes().decode() + "\0" * LOOKAHEAD).encode("utf-32-le"), "<u4"
    )
    is_text_boundary = np.zeros(len(code_points), bool)
    is_text_boundary[to_code_point_offsets(data, bounds)[0]] = True

    split_mask = np.zeros(len(data) + 1, bool)
    split_mask[np.append(is_code_point_start(data), True)] = _find_boundaries(
        code_points, classes[code_points], is_text_boundary
    )[: 1 - LOOKAHEAD]
    starts = np.flatnonzero(split_mask)
    return to_binary_array(data, starts), np.searchsorted(starts, bounds)


def _find_boundaries(
    code_points: np.ndarray, char_classes: np.ndarray, is_text_boundary: np.ndarray
) -> np.ndarray:
    """Return a mask of the characters that immediately follow a pre-token boundary."""
    split_mask = is_text_boundary.copy()
    split_mask[1:] |= char_classes[1:] != char_classes[:-1]

    # Split off the last whitespace character before non-whitespace. If it is a space, it prefixes the next pre-token.
    is_last_whitespace = (
        (char_classes[:-1] == _WHITE)
        & (char_classes[1:] != _WHITE)
        & ~is_text_boundary[1:]
    )
    split_mask[:-1] |= is_last_whitespace
    split_mask[1:] &= ~(is_last_whitespace & (code_points[:-1] == ord(" ")))

    apostrophes = np.flatnonzero(split_mask & (code_points == ord("'")))
    for suffix in _CONTRACTIONS:
        matches = apostrophes
        for offset, letter in enumerate(suffix, 1):
            matches = matches[
                (code_points[matches + offset] == ord(letter))
                & ~is_text_boundary[matches + offset]
            ]
        split_mask[matches + 1], split_mask[matches + 1 + len(suffix)] = False, True
    return split_mask
