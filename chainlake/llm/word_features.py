"""Vectorized word tokenization and feature hashing for batches of texts."""

from __future__ import annotations

import sys
import unicodedata
from collections.abc import Sequence
from functools import cache

import numpy as np

# Prefix lengths used as stems, so that unseen inflections share features with known forms.
STEM_LENGTHS = (3, 4, 5, 6, 7)

_HASH_BASE = 0x9E3779B97F4A7C15


@cache
def _build_lowercase_table() -> np.ndarray:
    """Build a code point lookup table: lowercase for letters, digits and marks, otherwise 0."""
    characters = map(chr, range(sys.maxunicode + 1))
    code_points = (
        ord(c.lower()[0]) if unicodedata.category(c)[0] in "LMN" else 0
        for c in characters
    )
    return np.fromiter(code_points, np.uint32)


def mix_hash(values: np.ndarray, salt: int) -> np.ndarray:
    """Mix 64-bit values with ``salt`` so that their bits are evenly distributed."""
    values = (values + np.uint64(salt * 0xD1B54A32D192ED03 % 2**64)) * np.uint64(
        _HASH_BASE
    )
    return (values ^ values >> 32) * np.uint64(_HASH_BASE)


class TokenizedTexts:
    """Flattened tokens of a batch of texts: case-insensitive runs of letters, digits and marks.

    For each token, stores the index of its ``text``, its ``starts`` and ``ends`` offsets in code
    points, and the hashes of its ``forms`` (full word, then stems), suffix and two neighbours.
    """

    def __init__(self, texts: Sequence[str]) -> None:
        code_points = np.frombuffer(
            f" {' '.join(texts)} ".encode("utf-32-le"), np.uint32
        )
        lowercased = _build_lowercase_table()[code_points]
        boundaries = np.flatnonzero(np.diff(lowercased != 0)) + 1
        starts, ends = boundaries[::2], boundaries[1::2]
        text_starts = np.cumsum([1, *(len(text) + 1 for text in texts)])
        self.counts = np.diff(np.searchsorted(starts, text_starts))
        self.text = np.repeat(np.arange(len(texts)), self.counts)
        self.starts, self.ends = (
            starts - text_starts[self.text],
            ends - text_starts[self.text],
        )
        self.is_first = np.diff(self.text, prepend=-1) != 0

        # Polynomial rolling hash: a substring's hash is a difference of prefix sums times a power.
        powers = np.cumprod(np.broadcast_to(np.uint64(_HASH_BASE), len(lowercased)))
        prefix_sums = np.cumsum(powers * lowercased)
        inverse_power = np.uint64(pow(_HASH_BASE, -len(lowercased), 2**64))

        def hash_substrings(start: np.ndarray, end: np.ndarray) -> np.ndarray:
            return (
                (prefix_sums[end - 1] - prefix_sums[start - 1])
                * powers[-start]
                * inverse_power
            )

        word_hashes = hash_substrings(starts, ends)
        self.forms = [
            word_hashes,
            *(
                hash_substrings(starts, np.minimum(ends, starts + n))
                for n in STEM_LENGTHS
            ),
        ]
        self.ending = hash_substrings(np.maximum(starts, ends - 3), ends)
        self.before = np.roll(word_hashes, 1) * ~self.is_first
        self.after = np.roll(word_hashes, -1) * ~np.roll(self.is_first, -1)

    def cues(self) -> tuple[np.ndarray, np.ndarray]:
        """Return token indices and signed hashes for every word and its full-length stems."""
        lengths = self.ends - self.starts
        token_indices = [
            np.flatnonzero(lengths >= min_length) for min_length in (0, *STEM_LENGTHS)
        ]
        hashes = [
            mix_hash(form[indices], salt)
            for salt, (form, indices) in enumerate(zip(self.forms, token_indices))
        ]
        return np.concatenate(token_indices), np.concatenate(hashes).view(np.int64)

    def features(self, num_bits: int) -> np.ndarray:
        """Hash token features into ``2 ** num_bits`` buckets, with one row per feature template."""
        templates = [*self.forms, self.ending, self.before, self.after]
        buckets = [
            mix_hash(hashes, salt) >> (64 - num_bits)
            for salt, hashes in enumerate(templates)
        ]
        return np.array(buckets, np.int32)
