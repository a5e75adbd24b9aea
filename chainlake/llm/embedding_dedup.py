"""Near-duplicate embedding detection with a pivot-permutation index.

A vector's signature is the ordered list of its nearest reference points, or pivots. Similar vectors
have nearly the same pivots (Chavez, Figueroa and Navarro, 2008; Tellez, Chavez and Navarro, 2013).
Each pivot has a posting list of the vectors whose signatures contain it. Within a list, pairs that
share enough pivots are candidates, which are verified by exact cosine similarity.

Each vector appears in many lists, so postings store only a quantized code and its exact
quantization error. This prunes most candidates without dropping a true match. Full vectors are
joined in only for the remaining candidates.

Identical vectors are indexed once, and long lists are split into tiles, never truncated. Instead of
pairs, a tile emits one row per matched vector, with its match count and one spanning edge.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chainlake.llm.components import find_component_roots
from chainlake.llm.joins import TILE_KEYS, assign_to_tiles, split_tile_blocks
from chainlake.llm.tasks import derive_columns, to_list_array
from chainlake.llm.vectors import (
    as_matrix,
    dequantize_vectors,
    is_valid_vector,
    quantize_vectors,
    normalize_rows,
)
from chainlake.storage.frames import create_empty_df
from chainlake.storage.scratch import ScratchDir, materialize

_LINK_STATS_SCHEMA = "vec_id long, n_links long, root long"

# Number of vector-pivot cosine similarities computed per batch.
_COSINE_BATCH_SIZE = 2_000_000

# Tolerance for rounding in distances between unit vectors and in stored quantization errors.
_DISTANCE_SLACK = 1e-6


def _find_local_roots(
    ids: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Return the smallest id in each row's connected component, given edges as row indices."""
    labels = np.arange(len(ids))
    while len(left):
        np.minimum.at(labels, np.maximum(left, right), np.minimum(left, right))
        while (labels[labels] != labels).any():
            labels = labels[labels]
        left, right = labels[left], labels[right]
        left, right = left[left != right], right[left != right]
    min_ids = ids.copy()
    np.minimum.at(min_ids, labels, ids)
    return min_ids[labels]


@dataclass(frozen=True)
class PivotIndex:
    """Similarity threshold and candidate search for near-duplicate vectors.

    Each vector is indexed by its ``nearest`` pivots, and candidates must share at least
    ``min_shared`` of them. Pivots come from a sample that grows with the square root of the vector
    count, up to ``max_pivot_components`` components in total. A tile has two blocks of about
    ``block_vectors`` vectors each.
    """

    min_cosine: float = 0.9
    nearest: int = 12
    min_shared: int = 2
    max_pivot_components: int = 4_000_000
    block_vectors: int = 1_024

    def __post_init__(self) -> None:
        if not 1 <= self.min_shared <= self.nearest or not 0 < self.min_cosine <= 1:
            raise ValueError("need 1 <= min_shared <= nearest and 0 < min_cosine <= 1")

    def choose_pivots(
        self, vectors: DataFrame, num_vectors: int, dim: int
    ) -> np.ndarray:
        """Sample unit vectors separated by at least twice the maximum angle of a match.

        This gives a cluster of near duplicates a single pivot. With many pivots, its members could
        select different ones and never become candidates.
        """
        sample_size = min(
            math.ceil(self.nearest * math.sqrt(num_vectors)),
            self.max_pivot_components // dim,
        )
        sample = (
            vectors.orderBy(F.xxhash64("vec_id"))
            .limit(max(1, sample_size))
            .select("embedding")
        )
        pivots = normalize_rows(as_matrix(sample.toArrow()["embedding"])).astype(
            np.float32
        )
        num_selected = 1
        for candidate in pivots[1:]:
            if (pivots[:num_selected] @ candidate).max() < 2 * self.min_cosine**2 - 1:
                pivots[num_selected] = candidate
                num_selected += 1
        return pivots[:num_selected]

    def describe(self, vectors: DataFrame, pivots: np.ndarray) -> DataFrame:
        """Compute each vector's ``pivots`` (nearest first), quantized ``code`` and ``code_error``."""
        broadcast_pivots = vectors.sparkSession.sparkContext.broadcast(pivots)
        k = min(self.nearest, len(pivots))

        def compute_signatures(embeddings: pa.Array) -> list:
            unit_vectors = normalize_rows(as_matrix(embeddings)).astype(np.float32)
            num_batches = math.ceil(
                len(unit_vectors) * len(broadcast_pivots.value) / _COSINE_BATCH_SIZE
            )
            nearest_pivots = []
            for batch in np.array_split(unit_vectors, num_batches):
                neg_cosines = -batch @ broadcast_pivots.value.T
                top_k = np.argpartition(neg_cosines, k - 1, axis=1)[:, :k].astype(
                    np.int32
                )
                order = np.argsort(
                    np.take_along_axis(neg_cosines, top_k, axis=1), axis=1
                )
                nearest_pivots.extend(np.take_along_axis(top_k, order, axis=1))
            codes, errors = quantize_vectors(unit_vectors)
            return [to_list_array(nearest_pivots), codes, errors.astype(np.float32)]

        schema = "pivots array<int>, code binary, code_error float"
        return derive_columns(
            vectors,
            ["vec_id", "width"],
            [F.col("embedding")],
            compute_signatures,
            schema,
        )

    def postings(self, signatures: DataFrame) -> DataFrame:
        """Explode signatures into posting lists, with one ``group`` per ``width`` and ``pivot``.

        Each pair is compared in the list of its lowest-numbered shared pivot. That pivot cannot be
        among a vector's ``min_shared - 1`` highest-numbered pivots, so those need no posting.
        """
        num_postings = F.greatest(F.size("pivots") - self.min_shared + 1, F.lit(1))
        pivot = F.explode(F.slice(F.sort_array("pivots"), 1, num_postings))
        group = F.shiftleft(F.col("width").cast("long"), 32) + F.col("pivot")
        return signatures.withColumn("pivot", pivot).withColumns(
            {"group": group, "open": F.lit(True), "load": F.lit(1 / self.block_vectors)}
        )

    def _candidates(
        self, left: np.ndarray, right: np.ndarray, pivot: int
    ) -> np.ndarray:
        """Return a mask of left-right pairs that share enough pivots and none below ``pivot``."""
        pivot_ids, pivot_indices = np.unique(
            np.concatenate((left, right)), return_inverse=True
        )
        pivot_indices = pivot_indices.reshape(-1, left.shape[1])
        # Row p is pivot p's posting list in the right block. A lower pivot outweighs all others.
        posting_lists = np.zeros((len(pivot_ids), len(right)), np.int16)
        weights = np.where(right < pivot, -left.shape[1], 1)
        posting_lists[pivot_indices[len(left) :], np.arange(len(right))[:, None]] = (
            weights
        )
        overlap = sum(
            posting_lists[indices] for indices in pivot_indices[: len(left)].T
        )
        return overlap >= min(self.min_shared, left.shape[1])

    def _compared(
        self, tile: pa.Table, unit_vectors: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Return the two row indices and the cosine similarity of each candidate pair in a tile."""
        rows, columns, is_diagonal = split_tile_blocks(tile)
        pivots = as_matrix(tile["pivots"], np.int32)
        candidates = self._candidates(
            pivots[rows], pivots[columns], tile["pivot"][0].as_py()
        )
        left, right = np.nonzero(np.triu(candidates, 1) if is_diagonal else candidates)
        if len(left) * unit_vectors.shape[1] < candidates.size:
            cosines = np.einsum(
                "ij,ij->i", unit_vectors[rows[left]], unit_vectors[columns[right]]
            )
        else:
            cosines = (unit_vectors[rows] @ unit_vectors[columns].T)[left, right]
        return rows[left], columns[right], cosines

    def screen(self, tile: pa.Table) -> pa.Table:
        """Filter a tile to the rows that may have a match within it.

        By the triangle inequality, the distance between the codes of matching vectors is at most
        the maximum match distance plus both quantization errors.
        """
        left, right, cosines = self._compared(
            tile, dequantize_vectors(tile["code"].to_pylist())
        )
        errors = tile["code_error"].to_numpy().astype(np.float64)
        max_distance = (
            math.sqrt(2 - 2 * self.min_cosine)
            + _DISTANCE_SLACK
            + errors[left]
            + errors[right]
        )
        is_close = 2 - 2 * cosines <= max_distance**2
        keep_mask = np.zeros(len(tile), bool)
        keep_mask[left[is_close]] = keep_mask[right[is_close]] = True
        return tile.filter(keep_mask)

    def tally(self, tile: pa.Table) -> pa.Table:
        """Return each matched vector's match count, weighted by ``copies``, and tile-local ``root``."""
        left, right, cosines = self._compared(
            tile, normalize_rows(as_matrix(tile["embedding"]))
        )
        is_match = cosines >= self.min_cosine
        left, right = left[is_match], right[is_match]
        ids = tile["vec_id"].to_numpy()
        copies = tile["copies"].to_numpy()
        n_links = np.bincount(left, copies[right], len(ids))
        n_links = (n_links + np.bincount(right, copies[left], len(ids))).astype(
            np.int64
        )
        link_stats = {
            "vec_id": ids,
            "n_links": n_links,
            "root": _find_local_roots(ids, left, right),
        }
        return pa.table(link_stats).filter(n_links > 0)


def _compute_link_stats(
    unique_vectors: DataFrame, index: PivotIndex, scratch: ScratchDir
) -> DataFrame:
    signatures = []
    for dim, num_vectors in unique_vectors.groupBy("width").count().collect():
        same_dim_vectors = unique_vectors.filter(F.col("width") == dim)
        signatures.append(
            index.describe(
                same_dim_vectors,
                index.choose_pivots(same_dim_vectors, num_vectors, dim),
            )
        )
    if not signatures:
        return create_empty_df(unique_vectors.sparkSession, _LINK_STATS_SCHEMA)
    postings = index.postings(scratch.hold(reduce(DataFrame.union, signatures)))
    tiled = assign_to_tiles(postings.drop("width"), "vec_id", scratch)
    filtered = tiled.groupBy(*TILE_KEYS).applyInArrow(
        lambda tile: index.screen(tile), tiled.schema
    )
    candidates = scratch.hold(filtered.drop("code", "code_error"))
    tiles = candidates.join(
        unique_vectors.select("vec_id", "embedding", "copies"), "vec_id"
    ).groupBy(*TILE_KEYS)
    return scratch.hold(
        tiles.applyInArrow(lambda tile: index.tally(tile), _LINK_STATS_SCHEMA)
    )


def similar_vector_groups(
    vectors: DataFrame, index: PivotIndex = PivotIndex()
) -> DataFrame:
    """Group near duplicates and return ``vec_id``, ``n_links``, ``component_id`` and ``kept``.

    For each input row, ``n_links`` counts the other rows found with a cosine similarity of at least
    ``min_cosine`` in double precision. ``component_id`` is the smallest id in the connected
    component, and that vector is marked as ``kept``. Vectors that are null, zero or contain a null
    or non-finite value match nothing, and others match only vectors of the same dimension. A row
    with a null id is kept, with no matches and a null component. Duplicate rows match each other.
    Other columns are dropped.
    """
    fingerprint = F.struct(*(F.xxhash64(F.lit(seed), "embedding") for seed in (1, 2)))
    fingerprinted = vectors.select(
        F.col("vec_id").cast("long"),
        "embedding",
        F.when(is_valid_vector(), fingerprint).alias("fingerprint"),
    )
    with ScratchDir(vectors.sparkSession) as scratch:
        unique_vectors = scratch.hold(
            fingerprinted.filter(F.col("fingerprint").isNotNull())
            .groupBy("fingerprint", "embedding")
            .agg(F.min("vec_id").alias("vec_id"), F.count("*").alias("copies"))
            .withColumn("width", F.size("embedding"))
        )
        link_stats = _compute_link_stats(unique_vectors, index, scratch)
        link_counts = link_stats.groupBy("vec_id").agg(
            F.sum("n_links").alias("n_links")
        )
        roots = find_component_roots(link_stats.select("vec_id", "root"))
        fingerprint_stats = (
            unique_vectors.join(link_counts, "vec_id", "left")
            .join(roots.withColumnRenamed("node", "vec_id"), "vec_id", "left")
            .select(
                "fingerprint",
                (F.coalesce("n_links", F.lit(0)) + F.col("copies") - 1).alias(
                    "n_links"
                ),
                F.coalesce("root", "vec_id").alias("root"),
            )
        )
        component_id = F.coalesce("root", "vec_id")
        return materialize(
            fingerprinted.join(fingerprint_stats, "fingerprint", "left").select(
                "vec_id",
                F.coalesce("n_links", F.lit(0)).alias("n_links"),
                component_id.alias("component_id"),
                component_id.eqNullSafe(F.col("vec_id")).alias("kept"),
            )
        )
