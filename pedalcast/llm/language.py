"""Language identification that models each document as a mixture of languages.

Each language is a distribution over character n-grams. Expectation-maximisation (EM) estimates the
mixture proportions that maximise the likelihood of a document's n-grams. Adding languages never
worsens the fit, so model selection applies a per-language penalty to the log-likelihood. The
selected mixture must also outperform a noise baseline with a uniform n-gram distribution.
"""

import io
import logging
import unicodedata
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache, partial
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from pedalcast.llm.frames import nest_columns, unnest_columns, text_or_empty
from pedalcast.llm.workers import prepare_workers
from pedalcast.sources.folders import join_path, read_bytes, write_bytes
from pedalcast.sources.versions import new_version, require_current_version

log = logging.getLogger(__name__)

UNDETERMINED = "und"

MODEL_FILE = "languages.npz"

MAX_NGRAM_LENGTH = 4

# N-grams are hashed into 2**18 buckets, or fewer if the model would exceed MODEL_CELLS entries.
BUCKET_BITS = 18
MODEL_CELLS = 2**23

# EM has converged when every proportion changes by less than this tolerance.
TOLERANCE = 1e-3
MAX_ITERATIONS = 200

# Long texts are processed in windows of this many characters to bound memory usage.
WINDOW = 2**20

_SEPARATOR = ord(" ")
# 2**32 divided by the golden ratio, the standard odd constant for multiplicative hashing.
_MULTIPLIER = np.uint32(0x9E3779B1)

_LANGUAGE_SHARE_TYPE = pa.struct({"lang": pa.string(), "share": pa.float64()})


@dataclass(frozen=True)
class LanguageModel:
    """N-gram bucket probabilities (``chances``) and ``log_priors`` for each of ``languages``."""

    languages: list[str]
    chances: np.ndarray
    log_priors: np.ndarray

    def mixture(self, text: str, penalty: float) -> list[tuple[str, float]]:
        """Return the text's (language, proportion) pairs in descending order of proportion."""
        if not self.languages or not has_letter(text):
            return []
        buckets, counts = ngram_counts(text, len(self.chances).bit_length() - 1)
        probs = np.ascontiguousarray(self.chances.take(buckets, axis=0).T, np.float64)
        counts = counts.astype(float)
        selected, weights, score = select_languages(
            probs, counts, self.log_priors, penalty
        )
        order = np.argsort(-weights, kind="stable")
        if score < -np.log(len(self.chances)) * counts.sum():
            return [(self.languages[selected[order[0]]], 0.0)]
        return [(self.languages[selected[i]], min(1.0, weights[i])) for i in order]

    def save(self, spark: SparkSession, folder: str) -> None:
        """Save the model as a new version in ``folder`` for reuse on other corpora."""
        buffer = io.BytesIO()
        np.savez_compressed(buffer, **vars(self))
        with new_version(spark, folder) as version:
            write_bytes(spark, join_path(version, MODEL_FILE), buffer.getvalue())

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> Self:
        """Load the most recently saved model from ``folder``."""
        content = read_bytes(
            spark, join_path(require_current_version(spark, folder), MODEL_FILE)
        )
        with np.load(io.BytesIO(content)) as arrays:
            return cls(
                arrays["languages"].tolist(), arrays["chances"], arrays["log_priors"]
            )


def fit_language_model(documents: DataFrame, smoothing: float = 0.01) -> LanguageModel:
    """Fit a model by counting the n-grams of each full ``text``, grouped by its ``lang`` label.

    ``smoothing`` is the fraction of each language's probability mass spread uniformly over all
    buckets. Counts are pre-aggregated per task, so a dominant language does not become a hot key,
    and at most ``MODEL_CELLS`` totals are collected to the driver.

    Rows with no label or no letters are skipped, and duplicate rows are counted each time. Other
    columns are ignored. With no usable training data, the model has no languages.
    """
    prepare_workers(documents.sparkSession)
    labelled = documents.select(F.col("lang").cast("string"), "text").dropna()
    label_count = labelled.select("lang").distinct().count()
    bits = max(
        1, min(BUCKET_BITS, (MODEL_CELLS // max(1, label_count)).bit_length() - 1)
    )
    counts = labelled.mapInArrow(
        partial(_count_ngrams, bits), "lang string, bucket long, n long"
    )
    bucket_totals = (
        counts.groupBy("lang", "bucket").agg(F.sum("n").alias("n")).toArrow()
    )

    languages = bucket_totals["lang"].unique().sort()
    if len(languages) == 0:
        log.warning(
            "no labelled text to learn from: every language will be undetermined"
        )
    count_matrix = np.zeros((2**bits, len(languages)))
    lang_indices = pc.index_in(bucket_totals["lang"], languages).to_numpy()
    count_matrix[bucket_totals["bucket"].to_numpy(), lang_indices] = bucket_totals[
        "n"
    ].to_numpy()
    lang_totals = count_matrix.sum(axis=0)
    probs = (1 - smoothing) * count_matrix / lang_totals + smoothing / len(count_matrix)
    log_priors = np.log(lang_totals / lang_totals.sum())
    return LanguageModel(languages.to_pylist(), probs.astype(np.float32), log_priors)


def identify_languages(
    documents: DataFrame, model: LanguageModel, penalty: float = 8
) -> DataFrame:
    """Add ``lang_pred``, its proportion as ``score``, and the full mixture as ``languages``.

    Predictions use only ``text``, without truncation. Each additional language must improve the
    log-likelihood by ``penalty`` times the log of the n-gram count. The default exceeds the usual
    BIC factor of 0.5 because overlapping n-grams are not independent observations.

    Texts that are null or have no letters get ``und``, a score of 0 and an empty mixture, as do all
    texts if the model has no languages. Texts that fit the noise baseline better, such as those in
    an unknown script, get their most likely language with a share of 0. Ties go to the language
    that sorts first. All rows are kept, including duplicates, and existing columns with the three
    output names are replaced.
    """
    spark = documents.sparkSession
    prepare_workers(spark)
    broadcast_model = spark.sparkContext.broadcast(model)

    @F.arrow_udf(from_arrow_type(pa.list_(_LANGUAGE_SHARE_TYPE)))
    def predict_mixtures(texts: pa.Array) -> pa.Array:
        mixtures = [
            broadcast_model.value.mixture(text, penalty)
            for text in _decode_texts(texts)
        ]
        return pa.array(mixtures, pa.list_(_LANGUAGE_SHARE_TYPE))

    # Mark the UDF nondeterministic so Spark does not evaluate it twice when its result is filtered.
    predictions = nest_columns(
        documents, languages=predict_mixtures.asNondeterministic()(text_or_empty())
    )
    top_language = F.get("languages", 0)
    return unnest_columns(
        predictions,
        lang_pred=F.coalesce(top_language["lang"], F.lit(UNDETERMINED)),
        score=F.coalesce(top_language["share"], F.lit(0.0)),
        languages=F.col("languages"),
    )


def select_languages(
    probs: np.ndarray, counts: np.ndarray, log_priors: np.ndarray, penalty: float
) -> tuple[np.ndarray, np.ndarray, float]:
    """Return the best mixture's row indices in ``probs``, weights and penalised log-likelihood.

    The candidates are the most likely single language and the top two, three, etc. languages of the
    full mixture. The full mixture's log-likelihood is an upper bound, which allows early stopping.
    """
    cost = penalty * np.log(counts.sum())
    single_scores = np.log(probs) @ counts
    best_single = np.argmax(single_scores + log_priors)
    best_score = single_scores[best_single]
    selected = np.array([best_single])
    weights = np.ones(1)

    full_weights, upper_bound = estimate_proportions(probs, counts, np.ones(len(probs)))
    ranked = np.argsort(-full_weights, kind="stable")
    for n_extra in range(1, len(probs)):
        if upper_bound - n_extra * cost <= best_score:
            break
        subset = ranked[: n_extra + 1]
        subset_weights, log_likelihood = estimate_proportions(
            probs[subset], counts, full_weights[subset]
        )
        if log_likelihood - n_extra * cost > best_score:
            best_score = log_likelihood - n_extra * cost
            selected = subset
            weights = subset_weights
    return selected, weights, best_score


def estimate_proportions(
    probs: np.ndarray, counts: np.ndarray, start: np.ndarray
) -> tuple[np.ndarray, float]:
    """Fit mixture weights for the rows of ``probs`` by EM. Return them and the log-likelihood."""
    weights = start / start.sum()
    frequencies = counts / counts.sum()
    for _ in range(MAX_ITERATIONS):
        # Assign each n-gram to the languages in proportion to their posterior probabilities.
        previous = weights
        weights = weights * (probs @ (frequencies / (weights @ probs)))
        if np.abs(weights - previous).max() < TOLERANCE:
            break
    return weights, np.log(weights @ probs) @ counts


def has_letter(text: str) -> bool:
    """Return whether the text contains a letter in any script."""
    return any(map(str.isalpha, text))


def ngram_counts(text: str, bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the text's n-gram buckets and counts, ignoring case and treating non-letters as spaces."""
    if len(text) <= WINDOW:
        return np.unique(_ngram_buckets(text, bits), return_counts=True)
    counts = sum(
        np.bincount(
            _ngram_buckets(text[start : start + WINDOW], bits), minlength=2**bits
        )
        for start in range(0, len(text), WINDOW)
    )
    return np.flatnonzero(counts), counts[counts > 0]


def _ngram_buckets(text: str, bits: int) -> np.ndarray:
    code_points = np.frombuffer(f" {text} ".encode("utf-32-le"), "<u4")
    symbols = _build_normalization_table().take(code_points, mode="clip")
    is_separator = symbols == _SEPARATOR
    symbols = symbols[np.append(True, ~(is_separator[1:] & is_separator[:-1]))]
    hashes = [symbols * _MULTIPLIER]
    for offset in range(1, MAX_NGRAM_LENGTH):
        hashes.append((hashes[-1][:-1] + symbols[offset:]) * _MULTIPLIER)
    return np.concatenate(hashes) >> np.uint32(32 - bits)


@cache
def _build_normalization_table() -> np.ndarray:
    """Map code points of letters and combining marks to lowercase, and all others to a space."""
    # Unicode has no letters beyond its first four planes.
    characters = map(chr, range(4 * 2**16))
    symbols = (
        c.lower()[0] if unicodedata.category(c)[0] in "LM" else " " for c in characters
    )
    return np.fromiter(map(ord, symbols), np.uint32)


def _count_ngrams(
    bits: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    counts_by_language = defaultdict(lambda: np.zeros(2**bits, np.int64))
    for batch in batches:
        for language, text in zip(
            _decode_texts(batch["lang"]), _decode_texts(batch["text"])
        ):
            if has_letter(text):
                buckets, counts = ngram_counts(text, bits)
                counts_by_language[language][buckets] += counts
    for language, counts in counts_by_language.items():
        nonzero = np.flatnonzero(counts)
        languages = pa.repeat(language, len(nonzero))
        yield pa.record_batch(
            {"lang": languages, "bucket": nonzero, "n": counts[nonzero]}
        )


def _decode_texts(texts: pa.Array) -> Iterator[str]:
    return (
        text.as_py().decode(errors="replace") for text in texts.cast(pa.large_binary())
    )
