r"""Vectorized pre-tokenization for byte-level BPE. Merges never cross piece boundaries.

The pieces are the matches of this pattern, computed from the classes of adjacent characters:

    's|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+
"""

import re
import sys
from collections.abc import Iterable
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from eralens.llm.batches import sizes_to_offsets

_OTHER, _LETTER, _NUMBER, _BLANK = range(4)

_CONTRACTION_PATTERN = re.compile("'(?:s|t|re|ve|m|ll|d)")


@cache
def character_classes() -> np.ndarray:
    """Classify each code point using Arrow, whose Unicode version matches that of ``tokenizers``."""
    code_points = np.r_[0:0xD800, 0xE000:0x40000]
    characters = pa.array(map(chr, code_points.tolist()))
    predicates = {
        _LETTER: pc.utf8_is_alpha,
        _NUMBER: pc.utf8_is_numeric,
        _BLANK: pc.utf8_is_space,
    }
    classes = np.full(sys.maxunicode + 1, _OTHER, np.uint8)
    for char_class, predicate in predicates.items():
        classes[code_points[np.array(predicate(characters))]] = char_class
    # Arrow treats the four information separators as whitespace, but the pattern does not.
    classes[0x1C:0x20] = _OTHER
    return classes


class PreTokenizer:
    """Splits texts into pieces. A special token is always its own piece, wherever it occurs."""

    def __init__(self, special_tokens: Iterable[str], classes: np.ndarray):
        self._classes = classes
        longest_first = sorted(special_tokens, key=len, reverse=True)
        self._specials = re.compile("|".join(map(re.escape, longest_first)) or "(?!)")

    def split(self, texts: list[str]) -> tuple[pa.BinaryArray, np.ndarray]:
        """Return a flat array of UTF-8 pieces and each text's offset into that array."""
        joined = "".join(texts)
        offsets = sizes_to_offsets([len(text) for text in texts])
        special_spans = [
            (start + match.start(), start + match.end())
            for text, start in zip(texts, offsets.tolist())
            for match in self._specials.finditer(text)
        ]
        is_boundary = np.zeros(len(joined) + 1, bool)
        is_boundary[offsets] = is_boundary[np.array(special_spans, np.intp)] = True
        is_start = self._piece_starts(joined, is_boundary)
        for start, end in special_spans:
            is_start[start + 1 : end] = False

        data = joined.encode()
        starts = np.flatnonzero(is_start)
        byte_offsets = np.flatnonzero(
            np.frombuffer(data + b"\0", np.uint8) & 0xC0 != 0x80
        )
        buffers = [
            None,
            pa.py_buffer(byte_offsets[starts].astype(np.int32)),
            pa.py_buffer(data),
        ]
        pieces = pa.Array.from_buffers(pa.binary(), len(starts) - 1, buffers)
        return pieces, np.searchsorted(starts, offsets)

    def _piece_starts(self, text: str, is_boundary: np.ndarray) -> np.ndarray:
        """Return a mask of the characters that start a piece. Matches never cross a boundary."""
        code_points = np.frombuffer(text.encode("utf-32-le"), np.uint32)
        classes = self._classes.take(code_points)
        is_start = is_boundary.copy()
        # A space attaches to the next piece, which splits it from any preceding whitespace.
        is_start[1:-1] |= (classes[1:] != classes[:-1]) & (code_points[:-1] != ord(" "))
        is_start[:-2] |= (
            (classes[:-1] == _BLANK) & (classes[1:] != _BLANK) & ~is_boundary[1:-1]
        )
        for match in _CONTRACTION_PATTERN.finditer(text):
            start, end = match.span()
            if is_start[start] and not is_boundary[start + 1 : end].any():
                is_start[start + 1], is_start[end] = False, True
        return is_start
