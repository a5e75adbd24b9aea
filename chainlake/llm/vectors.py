"""Embedding validation, matrix conversion and scalar quantization."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def is_valid_vector() -> Column:
    """Check that a row has a non-null ``vec_id`` and a finite, nonzero ``embedding``."""
    is_finite = F.forall("embedding", lambda value: F.abs(value) < float("inf"))
    is_nonzero = F.exists("embedding", lambda value: value != 0)
    return F.coalesce(
        F.col("vec_id").isNotNull() & is_finite & is_nonzero, F.lit(False)
    )


def filter_valid_vectors(vectors_df: DataFrame) -> DataFrame:
    """Return the ``vec_id``, ``embedding`` and ``width`` (dimension) of each valid row."""
    return vectors_df.filter(is_valid_vector()).select(
        F.col("vec_id").cast("long"), "embedding", F.size("embedding").alias("width")
    )


def as_matrix(
    list_array: pa.Array | pa.ChunkedArray, dtype: type = np.float64
) -> np.ndarray:
    """Convert an Arrow array of equal-length numeric lists to a matrix, one row per list."""
    return np.asarray(pc.list_flatten(list_array), dtype).reshape(len(list_array), -1)


def normalize_rows(matrix: np.ndarray) -> np.ndarray:
    """L2-normalize each row, rescaling first to avoid overflow and underflow."""
    scaled = matrix / np.abs(matrix).max(axis=1, keepdims=True)
    return scaled / np.linalg.norm(scaled, axis=1, keepdims=True)


def quantize_vectors(unit_vectors: np.ndarray) -> tuple[list[bytes], np.ndarray]:
    """Quantize unit vectors to 4 bits per component. Return the codes and reconstruction errors."""
    levels = np.rint(7 * unit_vectors / np.abs(unit_vectors).max(axis=1, keepdims=True))
    errors = np.linalg.norm(unit_vectors - normalize_rows(levels), axis=1)
    nibbles = (np.pad(levels, ((0, 0), (0, levels.shape[1] % 2))) + 8).astype(np.uint8)
    return [row.tobytes() for row in nibbles[:, ::2] << 4 | nibbles[:, 1::2]], errors


def dequantize_vectors(codes: list[bytes]) -> np.ndarray:
    """Decode quantized codes to unit vectors. Vectors of odd dimension are padded with a zero."""
    packed = np.frombuffer(b"".join(codes), np.uint8)
    return normalize_rows(
        np.column_stack((packed >> 4, packed & 15)).reshape(len(codes), -1) - 8.0
    )
