"""Helpers for building small test corpora. All words, texts and vectors are synthetic."""

import os
import random
from collections.abc import Iterable, Sequence
from functools import cache
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from pedalcast.llm.queries import TOKENIZER_FILE
from pedalcast.sources.schemas import Schema
from pedalcast.sources.tables import create_small_df
from tests.compare import get_physical_plan

TEXT_SCHEMA = {"doc_id": "bigint", "text": "string"}
SOURCED_TEXT_SCHEMA = {**TEXT_SCHEMA, "source": "string"}
VECTOR_SCHEMA = {"vec_id": "bigint", "embedding": "array<float>"}

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n",
    "x",
    "  It's 12:30,\x0bÉcole\x0c ΟΔΟΣ İ é ́ \x1c\x85\x00 中文 \N{BICYCLE}\r\n",
    "before<|endoftext|> after <|startoftext|>",
]

# The operators' intermediate and output column names. Some differ in case, which Spark ignores.
COLLIDING_COLUMNS = (
    "row host lines kept draw copy Rate size group position first Shard slot digest block"
    " score languages n_lines N_DROPPED id vector rank part key weight start ids component_id"
).split()


def create_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: Schema = TEXT_SCHEMA
) -> DataFrame:
    """Create a DataFrame from rows whose values follow the schema's column order."""
    return create_small_df(spark, [dict(zip(schema, row)) for row in rows], schema)


def with_colliding_columns(df: DataFrame) -> DataFrame:
    """Add columns whose names collide with those used by the operators."""
    return df.withColumns(dict.fromkeys(COLLIDING_COLUMNS, F.lit("mine")))


def words(count: int, seed: object, alphabet: str = "abcdefghijklmnop") -> list[str]:
    rng = random.Random(str(seed))
    return ["".join(rng.choices(alphabet, k=rng.randint(2, 7))) for _ in range(count)]


def generate_text(
    num_words: int, seed: object, alphabet: str = "abcdefghijklmnop"
) -> str:
    return " ".join(words(num_words, seed, alphabet))


def tokenizer_path(name: str = TOKENIZER_FILE) -> Path:
    return Path(os.environ["TOKENIZER_DIR"], name)


def reference_token_ids(
    text: str | None, eos_id: int, name: str = TOKENIZER_FILE
) -> list[int]:
    """Encode the text directly with the tokenizer and append the EOS token ID."""
    return [*_tokenizer(name).encode(text or "", add_special_tokens=False).ids, eos_id]


def assert_native_plan(df: DataFrame) -> None:
    """Assert that the physical plan has no Python UDFs, Cartesian products or nested loop joins."""
    plan = get_physical_plan(df)
    for operator in ("Python", "Pandas", "InArrow", "CartesianProduct", "NestedLoop"):
        assert operator not in plan


@cache
def _tokenizer(name: str) -> Tokenizer:
    return Tokenizer.from_file(str(tokenizer_path(name)))
