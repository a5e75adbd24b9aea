"""Pack tokenized documents into training sequences using best-fit vector bin packing.

A sequence is a bin with three capacities: tokens, documents, and attention cost. With attention
masked at document boundaries, a piece (a document chunk) costs the square of its length, so capping
that sum keeps training step times uniform. The two scoring heuristics are from Panigrahy et al.,
"Heuristics for Vector Bin Packing" (2011).
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from typing import Literal

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chainlake.llm.tasks import (
    columns_except,
    map_arrow_batches,
    ship_package_to_executors,
    null_to_empty,
)
from chainlake.llm.vocabularies import broadcast_file, text_encoder
from chainlake.storage.scratch import materialize

# Pieces are hash-partitioned into shards of about this size, each packed independently. Every shard
# has the corpus's length distribution, so the overhead is about one partial sequence per shard.
PIECES_PER_SHARD = 8_192

_ID_BYTES = 4

# Larger encoding batches contain a higher proportion of repeated words.
_TEXT_BATCH_SIZE = 10 * 1024 * 1024


@dataclass(frozen=True)
class BestFit:
    """Sequence capacity limits and the heuristic for choosing among sequences that fit a piece.

    ``documents`` and ``attention`` default to the maximum that ``tokens`` allows, in which case
    they affect scoring but never exclude a sequence. ``weights`` apply to tokens, documents and
    attention, each as a fraction of its capacity. The ``norm`` score minimizes the capacity left
    after placement; ``dot`` maximizes the dot product of remaining capacity and the piece's demand.
    """

    tokens: int = 2048
    documents: int | None = None
    attention: int | None = None
    weights: tuple[float, float, float] = (1.0, 1e-6, 1e-6)
    score: Literal["norm", "dot"] = "norm"

    def __post_init__(self) -> None:
        if self.capacity.min() < 1 or self.score not in ("norm", "dot"):
            raise ValueError(
                "capacities must be positive, and the score 'norm' or 'dot'"
            )

    @property
    def capacity(self) -> np.ndarray:
        """The token, document and attention cost limits of one sequence."""
        documents = self.tokens if self.documents is None else self.documents
        attention = self.tokens**2 if self.attention is None else self.attention
        return np.array([self.tokens, documents, attention], np.float64)

    @property
    def longest_piece(self) -> int:
        """The maximum piece length, in tokens, that fits into an empty sequence."""
        return min(self.tokens, math.isqrt(int(self.capacity[2])))

    def place(self, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Place pieces in the given order and return each one's sequence index and offset."""
        if lengths.max() > self.longest_piece:
            raise ValueError(f"no sequence holds a piece of {lengths.max()} tokens")
        capacity = self.capacity
        scale = np.array(self.weights) / capacity**2
        remaining = np.tile(capacity[:, None], len(lengths))
        sequences, offsets = np.empty((2, len(lengths)), np.int64)
        num_bins = 0
        for piece_idx, length in enumerate(lengths.tolist()):
            demand = np.array([length, 1, length**2], np.float64)
            candidates = np.flatnonzero(remaining[0, :num_bins] >= length)
            feasible = candidates[
                (remaining[1, candidates] >= 1)
                & (remaining[2, candidates] >= demand[2])
            ]
            if not len(feasible):
                best_bin, num_bins = num_bins, num_bins + 1
            elif self.score == "norm":
                best_bin = feasible[
                    np.argmin(scale @ (remaining[:, feasible] - demand[:, None]) ** 2)
                ]
            else:
                best_bin = feasible[
                    np.argmax((scale * demand) @ remaining[:, feasible])
                ]
            sequences[piece_idx], offsets[piece_idx] = (
                best_bin,
                self.tokens - remaining[0, best_bin],
            )
            remaining[:, best_bin] -= demand
        return sequences, offsets


def tokenize_and_chunk(
    documents: DataFrame, tokenizer_path: str, piece_tokens: int = 2048, eos_id: int = 0
) -> DataFrame:
    """Tokenize each text, append ``eos_id``, and split it only if it exceeds ``piece_tokens``.

    Returns ``doc_id``, 0-based ``piece``, ``start`` within the document, ``length``, and ``ids`` as
    little-endian unsigned 32-bit integers. A null or empty text yields one piece with just the EOS
    id. Rows are processed independently, so ``doc_id`` may be null or duplicated. Other columns are
    dropped.
    """
    tokenizer_broadcast = broadcast_file(documents.sparkSession, tokenizer_path)
    eos_bytes = eos_id.to_bytes(_ID_BYTES, "little")
    stride = piece_tokens * _ID_BYTES

    def tokenize_batch(doc_ids: pa.Array, texts: pa.Array) -> list:
        encode = text_encoder(tokenizer_broadcast.value)
        encoded = (ids + eos_bytes for ids in encode(texts).to_pylist())
        pieces = [
            [ids[pos : pos + stride] for pos in range(0, len(ids), stride)]
            for ids in encoded
        ]
        return [doc_ids, pieces]

    texts = documents.select(F.col("doc_id").cast("long"), null_to_empty())
    chunked_df = map_arrow_batches(
        texts, tokenize_batch, "doc_id long, pieces array<binary>", _TEXT_BATCH_SIZE
    )
    return chunked_df.select(
        "doc_id", F.posexplode("pieces").alias("piece", "ids")
    ).select(
        "doc_id",
        "piece",
        (F.col("piece").cast("long") * piece_tokens).alias("start"),
        (F.length("ids") / _ID_BYTES).cast("long").alias("length"),
        "ids",
    )


def pack_pieces(
    pieces: DataFrame, packer: BestFit = BestFit(), shard_pieces: int = PIECES_PER_SHARD
) -> DataFrame:
    """Add a ``sequence_id`` and ``offset`` to rows with ``doc_id``, ``piece`` and ``length``.

    Pieces are placed longest first, with ties broken by document and piece, into the best sequence
    that satisfies all three capacity limits. Offsets are contiguous from 0. Duplicate rows are all
    packed, and a null length counts as 0. Other columns are shuffled too, so drop any unused ones.
    """
    ship_package_to_executors(pieces.sparkSession)
    materialized_df = materialize(
        pieces.select(*columns_except(pieces, "sequence_id", "offset"))
    )
    num_shards = max(1, math.ceil(materialized_df.count() / shard_pieces))
    # Salt rows that share an id with their materialized row index, which is stable across retries.
    row_index = materialized_df.metadataColumn("_metadata")["row_index"]
    sharded_df = materialized_df.select(
        F.struct("*").alias("row"),
        F.pmod(F.xxhash64("doc_id", row_index), F.lit(num_shards)).alias("shard"),
        F.coalesce("length", F.lit(0)).alias("length"),
        "doc_id",
        "piece",
    )

    def pack_shard(shard: pa.Table) -> pa.Table:
        sort_keys = [
            ("length", "descending"),
            ("doc_id", "ascending"),
            ("piece", "ascending"),
        ]
        shard = shard.sort_by(sort_keys)
        sequences, offsets = packer.place(shard["length"].to_numpy())
        sequence_ids = sequences * num_shards + shard["shard"][0].as_py()
        return pa.table(
            {"row": shard["row"], "sequence_id": sequence_ids, "offset": offsets}
        )

    schema = (
        sharded_df.select("row").schema.add("sequence_id", "long").add("offset", "long")
    )
    packed_df = sharded_df.groupBy("shard").applyInArrow(pack_shard, schema)
    return packed_df.select("row.*", "sequence_id", "offset")


def assemble_sequences(packed_df: DataFrame) -> DataFrame:
    """Concatenate packed pieces into one row per ``sequence_id``, ready for training.

    ``ids`` holds the sequence's tokens; ``doc_ids`` and ``offsets`` mark each document's start.
    """
    sorted_pieces = F.sort_array(F.collect_list(F.struct("offset", "doc_id", "ids")))
    return (
        packed_df.groupBy("sequence_id")
        .agg(sorted_pieces.alias("parts"))
        .select(
            "sequence_id",
            F.aggregate(
                "parts.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
            ).alias("ids"),
            F.col("parts.doc_id").alias("doc_ids"),
            F.col("parts.offset").alias("offsets"),
        )
    )
