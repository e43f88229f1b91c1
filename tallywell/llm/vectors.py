"""Embeddings quantized to integer vectors, so sums and products are exact and order-independent."""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from tallywell.functions.numeric import is_finite

# With norms up to this limit, every inner product and squared distance fits in 63 bits.
MAX_NORM = 2**30


def is_valid_embedding(embedding: Column | str) -> Column:
    """Return whether the embedding and its components are non-null and finite. Never null."""
    return F.forall(embedding, lambda component: is_finite(component)).eqNullSafe(True)


def quantize(embedding: Column | str, scale: float) -> Column:
    """Convert each component x of a valid embedding to the integer floor(scale * x)."""
    return F.transform(
        embedding, lambda x: F.floor(x.cast("double") * scale).cast("int")
    )


def to_matrix(vectors: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    """Convert integer lists to the rows of an int64 matrix, right-padding short ones with zeros."""
    lists = (
        vectors.combine_chunks() if isinstance(vectors, pa.ChunkedArray) else vectors
    )
    matrix = np.zeros((len(lists), width), np.int64)
    matrix[np.arange(width) < lists.value_lengths().to_numpy()[:, None]] = (
        lists.flatten()
    )
    return matrix


def to_list_array(matrix: np.ndarray) -> pa.ListArray:
    """Convert the rows of a matrix to an Arrow list array."""
    offsets = np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1]
    return pa.ListArray.from_arrays(offsets, matrix.ravel())


def check_overflow(matrix: np.ndarray) -> None:
    """Raise ``ValueError`` if a row's norm is large enough for its products to overflow."""
    largest_norm = np.linalg.norm(matrix, axis=1).max(initial=0)
    if largest_norm > MAX_NORM:
        raise ValueError(
            f"a vector of length {largest_norm:.3g} is over {MAX_NORM}; lower the scale"
        )


def squared_norms(matrix: np.ndarray) -> np.ndarray:
    """Return the exact squared L2 norm of each row."""
    check_overflow(matrix)
    return np.einsum("ij,ij->i", matrix, matrix)
