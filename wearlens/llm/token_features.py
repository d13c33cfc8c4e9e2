"""Tokenisation and feature hashing for the toxicity tagger."""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np

from wearlens.llm.hashing import GOLDEN_GAMMA

FEATURE_BITS = 22
FEATURE_BUCKETS = 1 << FEATURE_BITS
STEM_LENGTHS = (3, 4, 5, 6, 7, 9)

_NUM_CODE_POINTS = 0x110000


class Tokens(NamedTuple):
    counts: np.ndarray
    """The number of tokens in each text."""
    starts: np.ndarray
    """Token start offsets. Like ``ends``, these are zero-based character offsets within each text."""
    ends: np.ndarray
    features: np.ndarray
    """Hash bucket indices, with one row per stem length and a final row for the full token."""


class Tokeniser:
    """Split texts into lowercased runs of Unicode letters and digits."""

    def __init__(self) -> None:
        # Lazily populated lookup from code point to lowercase code point, or 0 for token separators.
        self._folded = np.full(_NUM_CODE_POINTS, -1, np.int32)

    def _fold(self, text: str) -> np.ndarray:
        code_points = np.frombuffer(text.encode("utf-32-le"), "<u4")
        folded = self._folded.take(code_points)
        if not len(uncached := np.unique(code_points[folded < 0])):
            return folded
        self._folded[uncached] = [
            ord(char.lower()[0]) if char.isalnum() else 0 for char in map(chr, uncached)
        ]
        return self._folded.take(code_points)

    def __call__(self, texts: Sequence[str]) -> Tokens:
        chars = self._fold(" ".join(["", *texts, " " * STEM_LENGTHS[-1]]))
        starts, ends = np.ascontiguousarray(
            (np.flatnonzero(np.diff(chars > 0)) + 1).reshape(-1, 2).T
        )
        text_starts = np.cumsum([1, *(len(text) + 1 for text in texts)])
        counts = np.diff(np.searchsorted(starts, text_starts))
        offsets = np.repeat(text_starts[:-1], counts)
        return Tokens(
            counts,
            starts - offsets,
            ends - offsets,
            _extract_features(chars.view(np.uint32), starts, ends),
        )


def _extract_features(
    chars: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    """Hash each token's stems, padding short tokens. The full-token hash uses the longest stem, suffix and length."""
    lengths = ends - starts
    hashes = np.full(len(starts), GOLDEN_GAMMA)
    rows = []

    def update_hashes(values: np.ndarray) -> None:
        np.multiply(hashes + values, GOLDEN_GAMMA, out=hashes)

    for offset in range(STEM_LENGTHS[-1]):
        update_hashes(chars.take(starts + offset) * (offset < lengths))
        if offset + 1 in STEM_LENGTHS:
            rows.append(hashes >> 64 - FEATURE_BITS)
    for offset in range(1, 5):
        update_hashes(chars.take(np.maximum(ends - offset, starts)))
    update_hashes(lengths.astype(np.uint64))
    return np.array([*rows, hashes >> 64 - FEATURE_BITS], np.int32)
