"""Vectorized pre-tokenization for byte-level BPE: split a batch of texts into words before applying merges.

A word is an English contraction or a run of letters, numbers, other symbols or whitespace. The last
whitespace character before any other run is split off, and is prepended to that run if it is a plain space.
"""

from __future__ import annotations

import sys
from functools import cache

import numpy as np
import regex
from tokenizers.pre_tokenizers import ByteLevel

CONTRACTIONS = ("'s", "'t", "'re", "'ve", "'m", "'ll", "'d")
SYMBOL, LETTER, NUMBER, WHITE_SPACE = range(4)
# The regex pattern and a known example character for each character class except SYMBOL.
_CLASSES = {
    LETTER: (r"\p{L}", "a"),
    NUMBER: (r"\p{N}", "0"),
    WHITE_SPACE: (r"\s", "\n"),
}


def to_code_points(text: str) -> np.ndarray:
    """Convert text to an array of Unicode code points."""
    return np.frombuffer(text.encode("utf-32-le"), "<u4")


@cache
def character_kinds() -> np.ndarray:
    """Build a lookup table from code point to character class that matches the ``tokenizers`` library.

    ``regex`` may use a newer Unicode version, whose added letters ``tokenizers`` treats as symbols.
    """
    char_classes = np.full(sys.maxunicode + 1, SYMBOL, np.uint8)
    all_chars = (
        np.arange(len(char_classes), dtype="<u4")
        .tobytes()
        .decode("utf-32-le", "ignore")
    )
    pre_tokenize = ByteLevel(add_prefix_space=False).pre_tokenize_str
    for char_class, (pattern, example) in _CLASSES.items():
        matched_chars = "".join(regex.findall(f"{pattern}+", all_chars))
        for _, (start, end) in pre_tokenize(matched_chars):
            if len(pre_tokenize(example + matched_chars[start])) == 1:
                char_classes[to_code_points(matched_chars[start:end])] = char_class
    return char_classes


def find_word_starts(
    code_points: np.ndarray, char_classes: np.ndarray, boundaries: np.ndarray
) -> np.ndarray:
    """Return a boolean mask of word starts in ``code_points``, with one extra entry for the end position.

    ``char_classes`` holds the class of each code point, and ``boundaries`` the offsets where texts begin and end.
    """
    is_boundary = np.zeros(len(code_points) + 1, bool)
    is_boundary[boundaries] = True
    is_start = is_boundary.copy()
    is_start[1:-1] |= char_classes[1:] != char_classes[:-1]

    last_whitespace = np.flatnonzero(
        (char_classes == WHITE_SPACE) & is_start[1:] & ~is_boundary[1:]
    )
    is_start[last_whitespace] = True
    is_start[last_whitespace[code_points[last_whitespace] == ord(" ")] + 1] = False

    apostrophes = np.flatnonzero(is_start[:-1] & (code_points == ord("'")))
    for contraction in CONTRACTIONS:
        matches = apostrophes
        for offset, letter in enumerate(contraction[1:], start=1):
            matches = matches[~is_boundary[matches + offset]]
            matches = matches[code_points[matches + offset] == ord(letter)]
        is_start[matches + 1], is_start[matches + len(contraction)] = False, True
    return is_start
