"""Word shingling, MinHash signatures and near-duplicate detection within a tile."""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import xxhash

from chainlake.llm.joins import split_tile_blocks

# Bytes stored per MinHash value. Two different values collide with probability 1 in 65,536.
MINHASH_VALUE_BYTES = 2

# Prune a pair only if its estimated similarity is this many standard errors below the threshold.
_STANDARD_ERRORS = 5

_WORD_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)

# Sized so that a batch's hashes under all hash functions fit in the CPU cache.
_SHINGLE_BATCH_SIZE = 256


@dataclass(frozen=True)
class MinHash:
    """MinHash LSH parameters and operations for near-duplicate detection.

    A pair with Jaccard similarity J shares no band with probability (1 - J ** band_rows) ** bands.
    With the defaults that is 3 in a million at the threshold, and 1 in 400 million at 0.85.
    """

    shingle_words: int = 5
    threshold_percent: int = 80
    bands: int = 42
    band_rows: int = 6
    seed: int = 0

    def __post_init__(self) -> None:
        if min(self.shingle_words, self.bands, self.band_rows) < 1:
            raise ValueError("shingle_words, bands and band_rows must be positive")
        if not 0 < self.threshold_percent <= 100:
            raise ValueError("threshold_percent must be from 1 to 100")

    @cached_property
    def _hash_functions(self) -> np.ndarray:
        """Coefficients for multiply-add hashing, which is universal for 32-bit keys."""
        shape = (2, self.bands * self.band_rows, 1)
        return np.random.default_rng(self.seed).integers(0, 2**64, shape, np.uint64)

    def shingles(self, text: bytes) -> np.ndarray:
        """Return the sorted 64-bit hashes of a text's distinct shingles.

        Words are split on ASCII whitespace, and only A to Z are lowercased. A text shorter than
        ``shingle_words`` yields a single shingle, and a text without words yields none.
        """
        word_hashes = np.fromiter(
            map(xxhash.xxh3_64_intdigest, text.lower().split()), np.uint64
        )
        hashes = word_hashes
        for offset in range(1, min(self.shingle_words, len(word_hashes))):
            hashes = hashes[:-1] * _WORD_MULTIPLIER + word_hashes[offset:]
        hashes.sort()
        return np.concatenate((hashes[:1], hashes[1:][hashes[1:] != hashes[:-1]]))

    def signature(self, shingles: np.ndarray) -> bytes:
        """Compute the MinHash signature of a shingle set, packed in band order."""
        multipliers, increments = self._hash_functions
        min_hashes = np.full(len(multipliers), np.iinfo(np.uint64).max, np.uint64)
        keys = shingles >> 32
        for start in range(0, len(keys), _SHINGLE_BATCH_SIZE):
            hashes = multipliers * keys[start : start + _SHINGLE_BATCH_SIZE]
            hashes += increments
            np.minimum(min_hashes, hashes.min(axis=1), out=min_hashes)
        return (min_hashes >> 16).astype(np.uint16).tobytes()

    def sign(self, texts: pa.Array) -> list[list]:
        """Compute the shingle count, shingle-set fingerprint and signature of each text."""
        shingle_sets = [self.shingles(text) for text in texts.to_pylist()]
        return [
            list(map(func, shingle_sets))
            for func in (len, xxhash.xxh3_128_digest, self.signature)
        ]

    def _plausible_partners(self, tile: pa.Table) -> Iterator[tuple[int, np.ndarray]]:
        """Yield row indices of a tile with their candidate matches, based on signature similarity.

        Skips pairs in the same connected component, and pairs that share an earlier band, since
        those are compared in that band.
        """
        num_hashes = self.bands * self.band_rows
        threshold = self.threshold_percent / 100
        std_error = math.sqrt(num_hashes * threshold * (1 - threshold))
        min_matches = num_hashes * threshold - _STANDARD_ERRORS * std_error
        packed = b"".join(tile["signature"].to_pylist())
        signatures = np.frombuffer(packed, np.uint16).reshape(
            -1, self.bands, self.band_rows
        )
        components = tile["component"].to_numpy()
        band = tile["band"][0].as_py()
        left_rows, right_rows, is_single_block = split_tile_blocks(tile)
        for position, row in enumerate(left_rows):
            other_rows = right_rows[position + 1 :] if is_single_block else right_rows
            other_rows = other_rows[components[other_rows] != components[row]]
            matches = signatures[other_rows] == signatures[row]
            is_similar = matches.sum(axis=(1, 2), dtype=np.int32) >= min_matches
            candidates = other_rows[is_similar][
                ~matches[is_similar, :band].all(axis=2).any(axis=1)
            ]
            if len(candidates):
                yield row, candidates

    def screen(self, tile: pa.Table) -> pa.Table:
        """Filter a tile to the rows whose signatures put them in a candidate pair."""
        is_candidate = np.zeros(len(tile), bool)
        for row, candidates in self._plausible_partners(tile):
            is_candidate[row] = is_candidate[candidates] = True
        return tile.filter(is_candidate)

    def confirm(self, tile: pa.Table) -> pa.Table:
        """Return edges from ``component`` to ``root`` connecting a tile's verified near duplicates.

        Candidates are verified by exact Jaccard similarity. Rows that are already connected are
        not compared, and there is at most one edge per row.
        """
        shingle_sets = [self.shingles(text) for text in tile["text"].to_pylist()]
        sizes = np.array([len(shingles) for shingles in shingle_sets])
        unique_shingles, codes = np.unique(
            np.concatenate(shingle_sets), return_inverse=True
        )
        shingle_sets = np.split(codes.astype(np.int32), np.cumsum(sizes)[:-1])
        components = tile["component"].to_numpy()
        roots = components.copy()
        in_current_row = np.zeros(len(unique_shingles), bool)
        for row, candidates in self._plausible_partners(tile):
            candidates = candidates[
                (roots[candidates] != roots[row]) & (sizes[candidates] > 0)
            ]
            if not len(candidates):
                continue
            in_current_row[shingle_sets[row]] = True
            is_shared = in_current_row[
                np.concatenate([shingle_sets[candidate] for candidate in candidates])
            ]
            in_current_row[shingle_sets[row]] = False
            offsets = np.cumsum(sizes[candidates]) - sizes[candidates]
            intersection = np.add.reduceat(is_shared, offsets, dtype=np.int64)
            union = sizes[row] + sizes[candidates] - intersection
            roots_to_merge = roots[
                [row, *candidates[100 * intersection >= self.threshold_percent * union]]
            ]
            roots[np.isin(roots, roots_to_merge)] = roots_to_merge.min()
        is_relabelled = roots != components
        return pa.table(
            {"component": components[is_relabelled], "root": roots[is_relabelled]}
        )
