"""Store token ids on disk, compressed per document with a shared zstandard dictionary.

Short documents compress poorly on their own, so all documents share a dictionary trained on the
corpus, which still allows random access to each one. Each version of a store contains:

- ``dictionary.zstd``;
- ``shards/*.bin``: a header with the token id width and the dictionary's SHA-256, then one
  zstandard frame per document, sorted by ``doc_id`` within and across files;
- ``index.parquet``: each document's file, byte offset, byte length and global token offset.
"""

import hashlib
import re
import struct
import uuid
from collections.abc import Iterator
from functools import partial
from itertools import chain, groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
import zstandard
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from pedalcast.functions.draws import uniform
from pedalcast.llm.frames import text_or_empty
from pedalcast.llm.repeats import split_repeats
from pedalcast.llm.tokens import ID_TYPE, TokenEncoder
from pedalcast.llm.workers import prepare_workers, task_count
from pedalcast.operators.sizing import materialize, with_join_hint
from pedalcast.sources.folders import as_uri, join_path, read_bytes, write_bytes
from pedalcast.sources.versions import new_version, require_current_version

DICTIONARY = "dictionary.zstd"
SHARDS = "shards"
INDEX = "index.parquet"

# The dictionary targets texts of at most this many bytes and is trained only on those.
SHORT_TEXT_BYTES = 8192

# Shard header: magic bytes, token id width in bytes, and the dictionary's hash.
_HEADER = struct.Struct("<7sB32s")
_MAGIC = b"TOKZST1"

_FRAMES_SCHEMA = pa.schema(
    {"doc_id": pa.int64(), "shard": pa.int32(), "file": pa.string()}
    | dict.fromkeys(("byte_offset", "byte_length", "start", "n_tokens"), pa.int64())
)
_DOCUMENTS_SCHEMA = pa.schema(
    dict.fromkeys(("doc_id", "start", "n_tokens"), pa.int64()) | {"ids": pa.binary()}
)

# Requested frames that start in the same block of this size are coalesced into one read.
_READ_BYTES = 2**20


def write_token_store(
    documents: DataFrame,
    encoder: TokenEncoder,
    folder: str,
    shard_bytes: int = 32 * 2**20,
    dictionary_bytes: int = 112 * 2**10,
    sample_size: int = 4096,
    level: int = 3,
) -> None:
    """Write the token ids of each ``text``, keyed by ``doc_id``, as a new version of ``folder``.

    Each shard covers up to about ``shard_bytes`` of text. The dictionary is trained on at most
    ``sample_size`` complete short documents, sampled by hash, and is empty if there are too few to
    train on. The folder must be on a file system that pyarrow supports.

    Each task attempt writes its own file and the index only references files from successful
    tasks, so losing an executor leaves at worst an orphan file that is never read.

    A null or empty text is stored as just the end-of-document id, and a long text as one frame.
    All rows are stored: null ``doc_id`` values sort first, and rows with a duplicate ``doc_id`` are
    ordered by the CRC-32 of their text and may span multiple shards. Other columns are ignored.
    Empty input produces an empty store.
    """
    spark = documents.sparkSession
    prepare_workers(spark)
    texts = documents.select(
        F.col("doc_id").cast("long"), text_or_empty().alias("text")
    )
    short_texts = texts.where(F.octet_length("text").between(1, SHORT_TEXT_BYTES))
    sample = _sample(short_texts, short_texts.count(), sample_size)
    train = partial(_train_dictionary, encoder, dictionary_bytes, level)
    [dictionary] = sample.mapInArrow(train, "dictionary binary").first() or [b""]

    texts, total_bytes = split_repeats(texts, shard_bytes)
    num_shards = task_count(spark, total_bytes, shard_bytes)
    sort_keys = ["doc_id", F.crc32("text"), "run"]
    sorted_df = texts.repartitionByRange(num_shards, *sort_keys).sortWithinPartitions(
        *sort_keys, "text"
    )
    with new_version(spark, folder) as version:
        write_bytes(spark, join_path(version, DICTIONARY), dictionary)
        target = as_uri(spark, join_path(version, SHARDS))
        write = partial(_write_shard, encoder, bytes(dictionary), level, target)
        frames = materialize(
            sorted_df.mapInArrow(write, from_arrow_schema(_FRAMES_SCHEMA))
        )
        _with_global_offsets(frames).write.parquet(join_path(version, INDEX))


def read_token_store(
    spark: SparkSession, folder: str, where: Column | None = None
) -> DataFrame:
    """Read documents as ``doc_id``, ``start``, ``n_tokens`` and ``ids`` (``ID_TYPE`` bytes).

    ``start`` is the document's global token offset. ``where`` is a predicate on the index, such as
    ``col("doc_id") == 7``; only matching frames are decompressed. Reading fails if a frame is
    corrupt or a shard was written with a different dictionary.
    """
    version = require_current_version(spark, folder)
    prepare_workers(spark)
    index = spark.read.parquet(join_path(version, INDEX))
    dictionary = read_bytes(spark, join_path(version, DICTIONARY))
    read = partial(_read_frames, dictionary, as_uri(spark, join_path(version, SHARDS)))
    filtered_index = index if where is None else index.where(where)
    return filtered_index.mapInArrow(read, from_arrow_schema(_DOCUMENTS_SCHEMA))


def _sample(texts: DataFrame, row_count: int, sample_size: int) -> DataFrame:
    """Return the ``sample_size`` texts with the lowest hash-based draws, in a single partition."""
    with_draws = texts.select(uniform("dictionary", 0, "doc_id").alias("draw"), "text")
    candidates = with_draws.where(F.col("draw") * row_count < 2 * sample_size)
    return candidates.orderBy("draw", "text").limit(sample_size).repartition(1)


def _with_global_offsets(frames: DataFrame) -> DataFrame:
    """Convert shard-local token offsets to global ones. The window has only one row per shard."""
    preceding = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    totals = frames.groupBy("shard").agg(F.sum("n_tokens").alias("tokens"))
    offsets = totals.select(
        "shard", F.zeroifnull(F.sum("tokens").over(preceding)).alias("shift")
    )
    joined = frames.join(with_join_hint(offsets), "shard")
    index = joined.withColumn("start", F.col("start") + F.col("shift")).select(
        *frames.columns
    )
    return index.sortWithinPartitions("start")


def to_arrow_uri(uri: str) -> str:
    """Convert a Hadoop URI for pyarrow, mapping the S3 connector schemes to ``s3://``."""
    return re.sub(r"^s3[an]://", "s3://", uri)


def _storage_dtype(encoder: TokenEncoder) -> np.dtype:
    return np.dtype("<u2" if encoder.largest_id() < 2**16 else "<u4")


def _train_dictionary(
    encoder: TokenEncoder, size: int, level: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    dtype = _storage_dtype(encoder)
    id_arrays = (ids for batch in batches for ids in encoder.encode(batch["text"]))
    samples = sorted({ids.astype(dtype).tobytes() for ids in id_arrays})
    try:
        dictionary = zstandard.train_dictionary(size, samples, level=level).as_bytes()
    except zstandard.ZstdError:
        # Training fails if the sample is too small.
        dictionary = b""
    yield pa.record_batch({"dictionary": [dictionary]})


def _write_shard(
    encoder: TokenEncoder,
    dictionary: bytes,
    level: int,
    target: str,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Write a partition to one shard file and yield index entries with a shard-local ``start``."""
    if (first_batch := next(batches, None)) is None:
        return
    dtype = _storage_dtype(encoder)
    compressor = zstandard.ZstdCompressor(
        level,
        zstandard.ZstdCompressionDict(dictionary),
        write_checksum=True,
        write_dict_id=False,
    )
    shard = TaskContext.get().partitionId()
    name = f"part-{shard:07d}-{uuid.uuid4().hex}.bin"
    file_system, folder = FileSystem.from_uri(to_arrow_uri(target))
    file_system.create_dir(folder)
    with file_system.open_output_stream(
        join_path(folder, name), buffer_size=_READ_BYTES
    ) as file:
        file.write(
            _HEADER.pack(_MAGIC, dtype.itemsize, hashlib.sha256(dictionary).digest())
        )
        offset, start = _HEADER.size, 0
        for batch in chain([first_batch], batches):
            entries = []
            for doc_id, ids in zip(
                batch["doc_id"].to_pylist(), encoder.encode(batch["text"])
            ):
                length = file.write(compressor.compress(ids.astype(dtype).tobytes()))
                entries.append((doc_id, shard, name, offset, length, start, len(ids)))
                offset, start = offset + length, start + len(ids)
            yield pa.RecordBatch.from_struct_array(
                pa.array(entries, pa.struct(_FRAMES_SCHEMA))
            )


def _read_frames(
    dictionary: bytes, source: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    file_system, folder = FileSystem.from_uri(to_arrow_uri(source))
    decompressor = zstandard.ZstdDecompressor(zstandard.ZstdCompressionDict(dictionary))
    index = (entry for batch in batches for entry in batch.to_pylist())
    for name, entries in groupby(index, itemgetter("file")):
        with file_system.open_input_file(join_path(folder, name)) as file:
            magic, width, digest = _HEADER.unpack(file.read(_HEADER.size))
            if magic != _MAGIC or digest != hashlib.sha256(dictionary).digest():
                raise ValueError(f"{name} was not written with this store's dictionary")
            for _, block in groupby(
                entries, lambda entry: entry["byte_offset"] // _READ_BYTES
            ):
                yield _decode_frames(
                    file, list(block), decompressor, np.dtype(f"<u{width}")
                )


def _decode_frames(
    file: pa.NativeFile,
    entries: list[dict],
    decompressor: zstandard.ZstdDecompressor,
    dtype: np.dtype,
) -> pa.RecordBatch:
    start = min(entry["byte_offset"] for entry in entries)
    end = max(entry["byte_offset"] + entry["byte_length"] for entry in entries)
    buffer = memoryview(file.read_at(end - start, start))
    documents = []
    for entry in entries:
        frame = buffer[entry["byte_offset"] - start :][: entry["byte_length"]]
        ids = np.frombuffer(decompressor.decompress(frame), dtype).astype(ID_TYPE)
        documents.append((entry["doc_id"], entry["start"], len(ids), ids.tobytes()))
    return pa.RecordBatch.from_struct_array(
        pa.array(documents, pa.struct(_DOCUMENTS_SCHEMA))
    )
