"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage consumes the previous stage's output. Results are checkpointed to Parquet and read back,
so an executor failure recomputes at most one stage. All stages except the last preserve their input
columns, including extra ones, and empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pedalcast.llm.boilerplate import drop_boilerplate
from pedalcast.llm.frames import ROW, nest_columns, unnest_columns
from pedalcast.llm.jaccard import drop_near_duplicates
from pedalcast.llm.language import fit_language_model, identify_languages
from pedalcast.llm.mixing import mix_sources
from pedalcast.llm.packing import pack_documents
from pedalcast.llm.queries import (
    MIX_CONFIG,
    PACKING_END_ID,
    explode_pieces,
    load_encoder,
)
from pedalcast.operators.sizing import spread
from pedalcast.sources.folders import resolve_output_folder
from pedalcast.sources.tables import read_table, replace_table

# Minimum share of a document that must be in its dominant language for it to be kept.
MIN_LANGUAGE_SHARE = 0.5


def keep_identified(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Fit a language identifier on labelled documents and drop documents with no dominant language.

    This removes null texts, texts with no letters, and texts in a script absent from the labelled
    data. A null ``lang`` is filled with the predicted language.
    """
    docs = spread(docs)
    predictions = identify_languages(
        nest_columns(docs, text=F.col("text")), fit_language_model(docs)
    )
    identified = predictions.filter(F.col("score") >= MIN_LANGUAGE_SHARE)
    return unnest_columns(identified, lang=F.coalesce(f"{ROW}.lang", "lang_pred"))


def strip_boilerplate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove each source's boilerplate lines and drop documents that contain only boilerplate.

    ``n_chars`` is recomputed where the text changes. Other documents pass through unchanged.
    """
    stripped = drop_boilerplate(
        nest_columns(docs, source=F.col("source"), text=F.col("text"))
    )
    is_changed = F.col("n_dropped") > 0
    n_chars = F.when(is_changed, F.length("text")).otherwise(F.col(f"{ROW}.n_chars"))
    filtered = stripped.filter(~is_changed | F.col("text").rlike(r"\S"))
    return unnest_columns(filtered, text=F.col("text"), n_chars=n_chars)


def keep_one_per_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the lowest id in each near-duplicate cluster (Jaccard threshold 0.8, 5-word shingles)."""
    return drop_near_duplicates(docs, n=5, threshold=0.8)


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample documents to match the source weights. Repeated rows keep their original id."""
    fields = {name: F.col(name) for name in ("doc_id", "source", "text")}
    return unnest_columns(mix_sources(nest_columns(docs, **fields), **MIX_CONFIG))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all rows into 2048-token sequences and return the pieces with their token ``ids``."""
    return explode_pieces(pack_documents(docs, load_encoder(spark, PACKING_END_ID)))


STAGES = [
    ("language_id", keep_identified),
    ("line_dedup", strip_boilerplate),
    ("jaccard_join", keep_one_per_group),
    ("mixing", mix_to_weights),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str, output: str | None = None) -> DataFrame:
    """Run all stages on ``documents``, writing each result as a table under ``output``."""
    folder = resolve_output_folder(spark, output, "corpus")
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = replace_table(stage(spark, docs, sf_dir), folder, name)
    return docs
