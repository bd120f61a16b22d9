"""Approximate nearest neighbour search using random rotation and one-bit quantization.

Implements RaBitQ (Gao and Long, SIGMOD 2024). Each vector is centred, randomly rotated and reduced
to its sign bits. With two scalars per vector, these bits give an unbiased estimate of its inner
product with any query, and an error bound. Exact distances are computed only for vectors that the
bound cannot rule out as nearest neighbours, so there is no candidate count to tune.
"""

import json
import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import lru_cache, partial
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

from pedalcast.functions.draws import uniform
from pedalcast.llm.tiles import (
    BLOCK_VALUES,
    VectorBlocks,
    as_matrix,
    build_vector_blocks,
    lowest,
    search_tiles,
    filter_valid_vectors,
)
from pedalcast.llm.words import lengths_to_offsets
from pedalcast.llm.workers import prepare_workers
from pedalcast.sources.folders import join_path, read_bytes, write_bytes
from pedalcast.sources.versions import new_version, require_current_version

SETTINGS = "settings.json"
SHARDS = "shards.parquet"


class BinaryCodes(NamedTuple):
    """Each vector's packed sign bits, distance from the centre and cosine similarity to its code."""

    packed: np.ndarray
    radius: np.ndarray
    alignment: np.ndarray


@dataclass(frozen=True)
class Quantizer:
    """A one-bit quantizer with a centre and a seeded random rotation into ``bits`` dimensions."""

    centre: np.ndarray
    bits: int
    seed: int

    def encode(self, vectors: np.ndarray) -> BinaryCodes:
        """Quantize each row of ``vectors`` to a binary code."""
        rotated, radius = self._rotate(vectors)
        projection = np.abs(rotated).sum(axis=1) / math.sqrt(self.bits)
        alignment = np.divide(
            projection, radius, out=np.ones_like(projection), where=radius > 0
        )
        return BinaryCodes(
            np.packbits(rotated > 0, axis=1), radius, np.minimum(alignment, 1)
        )

    def estimator(
        self, codes: BinaryCodes
    ) -> Callable[[np.ndarray], tuple[np.ndarray, np.ndarray]]:
        """Return a function mapping queries to estimated squared distances and standard errors."""
        signs = np.unpackbits(codes.packed, axis=1) * 2.0 - 1
        scale = 2 * codes.radius / codes.alignment
        error_scale = scale * np.sqrt((1 - codes.alignment**2) / (self.bits - 1))

        def estimate(queries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
            rotated, radius = self._rotate(queries)
            products = np.inner(rotated, signs) * (scale / math.sqrt(self.bits))
            return radius[:, None] ** 2 + codes.radius**2 - products, np.outer(
                radius, error_scale
            )

        return estimate

    def _rotate(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the centred, rotated vectors and their distances from the centre."""
        dimension = len(self.centre)
        # Query components beyond the indexed dimensions affect the norm but not the inner products.
        centred = vectors - np.pad(self.centre, (0, vectors.shape[1] - dimension))
        rotated = centred[:, :dimension] @ _random_rotation(
            dimension, self.bits, self.seed
        )
        return rotated, np.linalg.norm(centred, axis=1)


class CodeIndex(NamedTuple):
    """A quantizer and the indexed vectors with their ``code``, ``radius`` and ``alignment``."""

    quantizer: Quantizer
    shards: VectorBlocks

    def save(self, folder: str) -> None:
        """Save the index as a new version in ``folder``, so that later sessions can search it."""
        spark = self.shards.rows.sparkSession
        quantizer = self.quantizer
        metadata = vars(quantizer) | {
            "centre": quantizer.centre.tolist(),
            "lists": self.shards.lists,
        }
        with new_version(spark, folder) as version:
            # Each row holds a whole shard, so the Parquet writer must check sizes after every row.
            options = {
                "parquet.page.size.row.check.min": "1",
                "parquet.block.size": str(2**24),
            }
            self.shards.rows.write.options(**options).parquet(
                join_path(version, SHARDS)
            )
            write_bytes(
                spark, join_path(version, SETTINGS), json.dumps(metadata).encode()
            )

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> Self:
        """Load the most recently saved index from ``folder``."""
        version = require_current_version(spark, folder)
        metadata = json.loads(read_bytes(spark, join_path(version, SETTINGS)))
        quantizer = Quantizer(
            np.array(metadata["centre"]), metadata["bits"], metadata["seed"]
        )
        shards_df = spark.read.parquet(join_path(version, SHARDS))
        return cls(
            quantizer, VectorBlocks(shards_df, metadata["lists"], len(quantizer.centre))
        )


def build_index(
    corpus: DataFrame, min_bits: int = 256, sample_size: int = 1024, seed: int = 0
) -> CodeIndex:
    """Build a quantized index of the corpus's ``embedding`` column, keyed by ``vec_id``.

    Codes have one bit per dimension and at least ``min_bits`` bits. The only fitted parameter is
    the centre: the median of a hash-based sample of at most ``sample_size`` vectors.

    Rows with a null id, and vectors that are null, zero or have a null or non-finite component, are
    dropped. Shorter vectors are zero-padded. Rows are deduplicated by id, keeping the vector that
    sorts first. Other columns are ignored, and an empty table produces an empty index.
    """
    prepare_workers(corpus.sparkSession)
    valid_df = filter_valid_vectors(_drop_zero_vectors(corpus))
    shards = build_vector_blocks(valid_df)
    dimension = shards.dimension
    # Prefilter to roughly one shard's worth of rows to keep the sort cheap.
    sample_key = uniform("centre", seed, "vec_id")
    sample_df = (
        valid_df.filter(sample_key * shards.lists < 1)
        .orderBy(sample_key, "embedding")
        .limit(sample_size)
    )
    sample_vectors = as_matrix(
        sample_df.select("embedding").toArrow()[0].combine_chunks(), dimension
    )
    centre = (
        np.median(sample_vectors, axis=0)
        if len(sample_vectors)
        else np.zeros(dimension)
    )
    quantizer = Quantizer(centre, 8 * math.ceil(max(dimension, min_bits) / 8), seed)

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, vectors = batch["members"].flatten().flatten()
            packed, radius, alignment = quantizer.encode(as_matrix(vectors, dimension))
            fields = [
                ids,
                vectors,
                pa.array(map(bytes, packed), pa.binary()),
                radius,
                alignment,
            ]
            members = pa.StructArray.from_arrays(fields, encoded_member_schema.names)
            offsets = lengths_to_offsets(
                batch["members"].value_lengths().to_numpy()
            ).astype(np.int32)
            yield batch.set_column(
                1, "members", pa.ListArray.from_arrays(offsets, members)
            )

    member_schema = shards.rows.schema["members"].dataType.elementType
    code_schema = StructType.fromDDL("code binary, radius double, alignment double")
    encoded_member_schema = StructType([*member_schema, *code_schema])
    schema = (
        StructType()
        .add("number", "long")
        .add("members", ArrayType(encoded_member_schema))
    )
    encoded_shards = shards._replace(
        rows=shards.rows.mapInArrow(encode_batches, schema)
    )
    return CodeIndex(quantizer, encoded_shards.stored())


def search_index(
    index: CodeIndex,
    queries: DataFrame,
    k: int = 10,
    confidence: float = 1.9,
    exclude_self: bool = True,
) -> DataFrame:
    """Return each query's approximate top ``k`` as ``query_id``, ``rank``, ``vec_id``, ``score``.

    The score is the exact Euclidean distance in double precision. A true neighbour is missed only
    if its estimate is too high by more than ``confidence`` standard errors. With ``exclude_self``,
    a query never matches its own id.

    Ties are broken by the smaller id. If there are fewer than ``k`` candidates, all are returned.
    Queries are validated, padded and deduplicated like the rows in ``build_index``.
    """
    query_blocks = build_vector_blocks(_drop_zero_vectors(queries)).stored()
    dimension = max(query_blocks.dimension, index.shards.dimension)
    quantizer = index.quantizer

    def make_scorer(shard: pa.StructArray) -> Callable[[np.ndarray], np.ndarray]:
        packed = np.frombuffer(b"".join(shard.field("code").to_pylist()), np.uint8)
        scalars = (shard.field(name).to_numpy() for name in ("radius", "alignment"))
        estimate = quantizer.estimator(
            BinaryCodes(packed.reshape(len(shard), -1), *scalars)
        )
        vectors = as_matrix(shard.field("vector"), dimension).astype(float)
        return partial(rerank, estimate, vectors, k + exclude_self, confidence)

    neighbours_df = search_tiles(
        query_blocks, index.shards, make_scorer, "double", k, exclude_self
    )
    return neighbours_df.withColumnRenamed("cost", "score")


def rerank(
    estimate: Callable[[np.ndarray], tuple[np.ndarray, np.ndarray]],
    vectors: np.ndarray,
    k: int,
    confidence: float,
    queries: np.ndarray,
) -> np.ndarray:
    """Return exact distances for each query's top-``k`` candidates and infinity for pruned vectors.

    The ``k`` best estimates are evaluated first. Their largest distance is the pruning threshold.
    """
    estimates, std_errors = estimate(queries)
    distances = np.full(estimates.shape, np.inf)

    def compute_distances(rows: np.ndarray, columns: np.ndarray) -> None:
        batch_size = math.ceil(BLOCK_VALUES / vectors.shape[1])
        for start in range(0, len(rows), batch_size):
            row = rows[start : start + batch_size]
            column = columns[start : start + batch_size]
            distances[row, column] = np.sqrt(
                np.square(queries[row] - vectors[column]).sum(axis=1)
            )

    top_k = lowest(np.nan_to_num(estimates), k)
    compute_distances(np.repeat(np.arange(len(queries)), top_k.shape[1]), top_k.ravel())
    threshold = np.take_along_axis(distances, top_k, axis=1).max(axis=1, keepdims=True)
    is_pruned = estimates - confidence * std_errors > threshold**2
    compute_distances(*np.nonzero(~is_pruned & np.isinf(distances)))
    return distances


def _drop_zero_vectors(df: DataFrame) -> DataFrame:
    return df.filter(F.exists("embedding", lambda x: x != 0))


@lru_cache(maxsize=1)
def _random_rotation(dimension: int, bits: int, seed: int) -> np.ndarray:
    """Return a uniformly sampled matrix with orthonormal rows, which preserves vector norms."""
    q, r = np.linalg.qr(np.random.default_rng(seed).standard_normal((bits, dimension)))
    return (q * np.sign(np.diag(r))).T
