"""Unicode lookup tables, built once on the driver and sent to the tasks."""

import unicodedata
from functools import cache

import numpy as np

from eralens.llm.batches import sizes_to_offsets

# The first four Unicode planes contain all letters, digits and spacing marks.
_TABLE_SIZE = 0x40000


@cache
def major_categories() -> np.ndarray:
    """Return the first letter of each code point's general category (L, M, N, etc.)."""
    return np.array(
        [unicodedata.category(chr(code_point))[0] for code_point in range(_TABLE_SIZE)]
    )


@cache
def folding_table(categories: str) -> np.ndarray:
    """Build a table mapping code points in the given major categories to lowercase, others to 0."""
    code_points = np.flatnonzero(np.isin(major_categories(), list(categories)))
    table = np.zeros(_TABLE_SIZE, np.uint32)
    table[code_points] = [
        ord(chr(code_point).lower()[0]) for code_point in code_points.tolist()
    ]
    return table


def fold_code_points(
    texts: list[str], table: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the case-folded code points of all texts, each zero-terminated, and the text offsets."""
    code_points = np.frombuffer("\n".join([*texts, ""]).encode("utf-32-le"), np.uint32)
    return table.take(code_points, mode="clip"), sizes_to_offsets(
        [len(text) + 1 for text in texts]
    )
