"""Exact maximum inner product search using tiled matrix multiplication."""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from pedalcast.llm.tiles import as_matrix, build_vector_blocks, search_tiles

_INT64_MAX = np.iinfo(np.int64).max


def top_inner_products(
    queries: DataFrame, corpus: DataFrame, k: int = 10, skip_own: bool = True
) -> DataFrame:
    """Return the top ``k`` corpus matches per query: ``query_id``, ``rank``, ``vec_id``, ``score``.

    Both inputs need ``vec_id`` and ``embedding``. ``skip_own`` excludes matches with the query's
    own id. Integer vectors produce exact long scores that saturate at +/-(2**63 - 1). Other
    vectors produce double scores.

    Ties are broken by the smaller id. If there are fewer than ``k`` candidates, all are returned.
    Rows with a null id, a null vector, or a null or non-finite component are excluded. Shorter
    vectors are zero-padded. Duplicate ids keep the vector that sorts first. Other columns are
    ignored, and the result is empty if either input is empty.
    """
    element_types = [
        df.schema["embedding"].dataType.elementType for df in (queries, corpus)
    ]
    is_integral = all(isinstance(dtype, IntegralType) for dtype in element_types)
    query_blocks = build_vector_blocks(queries).stored()
    corpus_blocks = build_vector_blocks(corpus).stored()
    dimension = max(query_blocks.dimension, corpus_blocks.dimension)
    inner_product = integer_products if is_integral else np.inner

    def make_scorer(shard: pa.StructArray) -> Callable[[np.ndarray], np.ndarray]:
        candidates = as_matrix(shard.field("vector"), dimension)
        return lambda query_batch: -inner_product(query_batch, candidates)

    hits = search_tiles(
        query_blocks,
        corpus_blocks,
        make_scorer,
        "long" if is_integral else "double",
        k,
        skip_own,
    )
    return hits.withColumn("score", -F.col("cost")).drop("cost")


def integer_products(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Compute ``left @ right.T`` exactly, saturating at +/-(2**63 - 1)."""
    float_matrices = left.astype(float), right.astype(float)
    # Doubles represent every partial sum exactly when both vector norms are below 2**26.
    large_rows, large_cols = (
        np.linalg.norm(matrix, axis=1) >= 2**26 for matrix in float_matrices
    )
    float_matrices[0][large_rows], float_matrices[1][large_cols] = 0, 0
    products = np.inner(*float_matrices).astype(np.int64)
    if large_rows.any():
        products[large_rows] = _saturating_inner_products(left[large_rows], right)
    if large_cols.any():
        products[:, large_cols] = _saturating_inner_products(left, right[large_cols])
    return products


def _saturating_inner_products(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return np.clip(
        left.astype(object) @ right.astype(object).T, -_INT64_MAX, _INT64_MAX
    )
