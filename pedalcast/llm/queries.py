"""Jobs that run each corpus operator with production settings on a table in a data directory."""

import os
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pedalcast.llm.bit_codes import build_index, search_index
from pedalcast.llm.boilerplate import drop_boilerplate
from pedalcast.llm.chat import render_perspectives
from pedalcast.llm.exact_search import top_inner_products
from pedalcast.llm.frames import text_or_empty
from pedalcast.llm.jaccard import jaccard_join
from pedalcast.llm.language import fit_language_model, identify_languages
from pedalcast.llm.mixing import mix_sources, word_count
from pedalcast.llm.packing import pack_documents
from pedalcast.llm.sharding import assign_shards, stored_bytes
from pedalcast.llm.tiles import filter_valid_vectors
from pedalcast.llm.token_store import read_token_store, write_token_store
from pedalcast.llm.tokens import ID_TYPE, TokenEncoder
from pedalcast.operators.sizing import materialize, spread
from pedalcast.sources.folders import resolve_output_folder
from pedalcast.sources.tables import read_table

TOKENIZER_FILE = "word_bpe_49k.json"
STORE_END_ID = 2
PACKING_END_ID = 1

# Data mix settings: weights in source order, size budget and maximum passes over a source.
MIX_CONFIG = {"weights": (3, 1, 2), "budget": 1.5, "most_repeats": 2}

# The vector searches use every row whose id is a multiple of this as a query.
QUERY_STRIDE = 100


def approximate_neighbours(
    spark: SparkSession, data_dir: str, k: int = 10
) -> DataFrame:
    """Find the nearest neighbours of every 100th embedding via one-bit codes, excluding itself."""
    embeddings = read_table(spark, data_dir, "embeddings")
    return search_index(build_index(embeddings), _select_query_vectors(embeddings), k)


def exact_top_scores(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Return the top-k inner products of every 100th embedding (fixed point, 10 fraction bits)."""
    valid_vectors = filter_valid_vectors(read_table(spark, data_dir, "embeddings"))
    fixed_point = F.transform("embedding", lambda x: F.floor(x.cast("double") * 1024))
    vectors = valid_vectors.select("vec_id", fixed_point.alias("embedding"))
    return top_inner_products(_select_query_vectors(vectors), vectors, k)


def stored_token_ids(
    spark: SparkSession, data_dir: str, output: str | None = None, tokenizer: str = ""
) -> DataFrame:
    """Write the documents to a compressed token store and read back token counts and checksums."""
    folder = resolve_output_folder(spark, output, "token_store")
    encoder = load_encoder(spark, STORE_END_ID, tokenizer)
    write_token_store(read_table(spark, data_dir, "documents"), encoder, folder)
    stored = read_token_store(spark, folder)
    return stored.select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def chat_perspectives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Render each conversation as one masked training sample per participant."""
    return render_perspectives(read_table(spark, data_dir, "conversations"))


def near_duplicate_groups(
    spark: SparkSession, data_dir: str, n: int = 4, threshold: float = 0.85
) -> DataFrame:
    """Return each document's near-duplicate group and link count."""
    return jaccard_join(read_table(spark, data_dir, "documents"), n, threshold)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify each document's languages, excluding the ``held_out`` third from model training."""
    is_held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    documents = spread(read_table(spark, data_dir, "documents"))
    flagged = documents.select("doc_id", "text", "lang", is_held_out.alias("held_out"))
    model = fit_language_model(flagged.filter("NOT held_out"))
    return identify_languages(flagged, model).drop("text", "lang")


def documents_without_boilerplate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines that appear in more than 10% of the documents from the same site."""
    documents = read_table(spark, data_dir, "documents")
    return drop_boilerplate(documents.select("doc_id", "source", "text"))


def packed_pieces(spark: SparkSession, data_dir: str, tokenizer: str = "") -> DataFrame:
    """Pack the documents into sequences of 2048 tokens and return the position of each piece."""
    encoder = load_encoder(spark, PACKING_END_ID, tokenizer)
    sequences = pack_documents(read_table(spark, data_dir, "documents"), encoder)
    return explode_pieces(sequences).drop("ids")


def mixed_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words each row adds to the weighted mix, including duplicate and null-id rows."""
    documents = read_table(spark, data_dir, "documents")
    doc_sizes = documents.select(
        "doc_id", "source", word_count(F.col("text")).alias("size")
    )
    doc_sizes = materialize(
        doc_sizes.withColumn("serial", F.monotonically_increasing_id())
    )
    mix = mix_sources(doc_sizes, **MIX_CONFIG, size=F.col("size"), keep_untaken=True)
    report_cols = ["doc_id", "size", "source_size", "target"]
    copy_counts = mix.groupBy("serial", *report_cols, "source").agg(
        F.count("copy").alias("copies")
    )
    sampled_words = (F.col("size") * F.col("copies")).alias("taken")
    return copy_counts.select(*report_cols, sampled_words, "source", "copies")


def document_shards(spark: SparkSession, data_dir: str, shards: int = 8) -> DataFrame:
    """Assign documents to shards of nearly equal byte size, co-locating identical texts."""
    # Read the texts once and shuffle only their metadata.
    metadata = read_table(spark, data_dir, "documents").select(
        "doc_id",
        stored_bytes().alias("size"),
        F.crc32(text_or_empty()).alias("text_crc32"),
        F.sha2(text_or_empty(), 256).alias("digest"),
    )
    assigned = assign_shards(
        materialize(metadata), shards=shards, group=F.col("digest"), size=F.col("size")
    )
    # Shards are balanced by bytes, so adding a shard would reassign all documents.
    strategy = F.lit("bytes").alias("law")
    grown_shard = F.lit(None).cast("int").alias("grown_shard")
    return assigned.select(
        "doc_id", "size", "text_crc32", strategy, "shard", "slot", grown_shard
    )


def load_encoder(spark: SparkSession, end_id: int, path: str = "") -> TokenEncoder:
    """Load the tokenizer from ``path``, defaulting to ``TOKENIZER_FILE`` in ``$TOKENIZER_DIR``."""
    tokenizer_path = path or Path(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    return TokenEncoder.from_file(spark, tokenizer_path, end_id)


def explode_pieces(sequences: DataFrame) -> DataFrame:
    """Explode packed sequences into one row per piece, with its token ``ids`` and checksum."""
    pieces = sequences.select("sequence_id", "size_class", "ids", F.inline("pieces"))
    bytes_per_id = ID_TYPE.itemsize
    ids = F.substring(
        "ids", F.col("offset") * bytes_per_id + 1, F.col("length") * bytes_per_id
    )
    piece_cols = ["doc_tokens", "sequence_id", "offset", "size_class", ids.alias("ids")]
    return pieces.select(
        "doc_id", "start", "length", F.crc32(ids).alias("ids_crc32"), *piece_cols
    )


def _select_query_vectors(vectors: DataFrame) -> DataFrame:
    return vectors.filter(F.col("vec_id") % QUERY_STRIDE == 0)
