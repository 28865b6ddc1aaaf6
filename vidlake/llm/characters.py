"""Vectorised text features: code points of many texts in one array, with per-group sums."""

from __future__ import annotations

import sys

import numpy as np

LETTER, UPPER, DIGIT, SPACE, PUNCTUATION, JOINER, PLAIN = 1, 2, 4, 8, 16, 32, 64


_TABLES: dict[str, np.ndarray] = {}


def _classes() -> np.ndarray:
    """For every code point, its classes as bits; built once in each task."""
    if not _TABLES:
        every = np.arange(sys.maxunicode + 1, dtype=np.uint32).view("U1")
        table = LETTER * np.char.isalpha(every) + UPPER * np.char.isupper(every) + DIGIT * np.char.isdecimal(every)
        table[[32, *range(9, 14)]] = SPACE
        table[[ord(c) for c in ".,;:'\"()-?"]] |= PUNCTUATION
        table[[ord(c) for c in "+/_-"]] |= JOINER
        table[:128] |= PLAIN * ((table[:128] & (LETTER | DIGIT)) > 0)
        _TABLES["classes"] = table.astype(np.uint8)
    return _TABLES["classes"]


def classes_of(codes: np.ndarray) -> np.ndarray:
    """Class bits of each code point: letter, upper-case letter, digit, white space, usual
    punctuation, characters that join parts of a key (``+/_-``), and ASCII letters and digits."""
    return _classes()[codes]


def code_points(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """All code points in one array, each text followed by a line feed, and where each text starts.

    The starts have one more entry, the length of the array.
    """
    joined = "\n".join(texts) + "\n"
    codes = np.frombuffer(joined.encode("utf-32-le", "surrogatepass"), np.uint32)
    lengths = np.fromiter(map(len, texts), np.int64, len(texts)) + 1
    return codes, np.concatenate(([0], np.cumsum(lengths)))


def sum_groups(values: np.ndarray, starts: np.ndarray, kind: type = np.int64) -> np.ndarray:
    """Sums of ``values`` between consecutive ``starts``, whose last entry is the length; no group is empty."""
    return np.add.reduceat(values, starts[:-1], dtype=kind) if len(starts) > 1 else np.zeros(0, kind)
