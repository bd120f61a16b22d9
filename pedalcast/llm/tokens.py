"""Encode texts as token ids within a task, using a ``tokenizers`` definition file."""

import os
import threading
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from itertools import batched, chain, pairwise
from pathlib import Path
from string import ascii_letters
from typing import Self
from weakref import WeakValueDictionary

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from pedalcast.llm.word_cache import WordTokenIds, WordCache
from pedalcast.llm.words import Words, lengths_to_offsets, split_words

# Token ids are returned as little-endian unsigned 32-bit integers.
ID_TYPE = np.dtype("<u4")

# Spark reuses workers for other stages, so a tokenizer is released after this idle timeout.
IDLE_SECONDS = 5

# Uncached words are encoded as one text, with a rare delimiter after each to separate their ids.
_WORDS_PER_CALL = 200
_DELIMITER = b" \a "

# A tokenizer ignores whitespace if encoding this text whole and word by word gives the same ids.
_SPACING_PROBE = " One two,  it's\tthree\n4 5 .\r\n\n- \x0bsix\x0c ́e ! ? "

# A plain word consists of ASCII letters, optionally followed by these punctuation characters.
_PUNCTUATION = ".,;:!?"
_PLAIN_PROBE = (
    f"a The UPPER camelCase end. One, why?! so... {ascii_letters}{_PUNCTUATION}"
)


@dataclass(frozen=True)
class TokenEncoder:
    """A broadcast tokenizer definition for use in tasks, and the end-of-document token id."""

    definition: Broadcast[str]
    end_id: int

    @classmethod
    def from_file(cls, spark: SparkSession, path: str | Path, end_id: int) -> Self:
        """Broadcast a tokenizer JSON file from the driver. Executors do not need a local copy."""
        return cls(
            spark.sparkContext.broadcast(Path(path).read_text(encoding="utf-8")), end_id
        )

    def largest_id(self) -> int:
        """Return the largest possible token id."""
        with _acquire_tokenizer(self.definition.value) as tokenizer:
            return max(self.end_id, tokenizer.largest_id)

    def encode(self, texts: pa.Array) -> Iterator[np.ndarray]:
        """Encode each text without truncating or adding special tokens, then append ``end_id``."""
        end_token = np.array([self.end_id], ID_TYPE)
        with _acquire_tokenizer(self.definition.value) as tokenizer:
            for ids in tokenizer.encode(texts):
                yield np.concatenate([ids, end_token])


class _CachingTokenizer:
    """Encodes each distinct word once, if the tokenizer treats words independently."""

    def __init__(self, definition: str):
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self.largest_id = max(self._tokenizer.get_vocab().values())
        self._cache = WordCache(self.largest_id)
        probe = _SPACING_PROBE.encode()
        self._divider, text_ids, *word_ids = self._ids(
            [_DELIMITER, probe, *probe.split()]
        )
        self._by_word = text_ids == list(chain(*word_ids))
        self._by_model = self._by_word and self._model_suffices()

    def encode(self, texts: pa.Array) -> Iterator[np.ndarray]:
        if self._by_word:
            for words in split_words(texts):
                yield from self._from_words(words)
        else:
            for text in texts.fill_null("").cast(pa.large_binary()):
                yield np.array(self._ids([text.as_py()])[0], ID_TYPE)

    def _from_words(self, words: Words) -> Iterator[np.ndarray]:
        encoded = self._cache.spell(words.distinct, self._encode_words)
        counts = encoded.lengths[words.index]
        offsets = lengths_to_offsets(counts)
        gather_indices = np.repeat(encoded.starts[words.index] - offsets[:-1], counts)
        gather_indices += np.arange(len(gather_indices))
        ids = encoded.ids[gather_indices]
        return (
            ids[start:end] for start, end in pairwise(offsets[words.bounds].tolist())
        )

    def _encode_words(self, words: pa.LargeBinaryArray) -> WordTokenIds:
        stems = pc.ascii_rtrim(words.view(pa.large_string()), _PUNCTUATION)
        is_plain = (
            pc.ascii_is_alpha(stems).to_numpy(zero_copy_only=False) & self._by_model
        )
        batches = batched(
            words.filter(~is_plain).to_numpy(zero_copy_only=False), _WORDS_PER_CALL
        )
        parts = [
            self._encode_plain(words.filter(is_plain)),
            *map(self._encode_together, batches),
        ]
        ids, lengths = map(np.concatenate, zip(*parts))
        indices = (
            np.where(is_plain, is_plain.cumsum(), is_plain.sum() + (~is_plain).cumsum())
            - 1
        )
        return WordTokenIds(ids, lengths_to_offsets(lengths)[indices], lengths[indices])

    def _model_suffices(self) -> bool:
        """Check whether preprocessing only lowercases plain words and splits off punctuation."""
        added_tokens = self._tokenizer.get_added_tokens_decoder().values()
        if any(
            not token.content.strip(ascii_letters + _PUNCTUATION)
            for token in added_tokens
        ):
            return False
        words = _PLAIN_PROBE.encode().split()
        ids, _ = self._encode_plain(pa.array(words, pa.large_binary()))
        return ids.tolist() == list(chain(*self._ids(words)))

    def _encode_plain(
        self, words: pa.LargeBinaryArray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Encode plain words directly with the model, returning flat ids and per-word counts."""
        lowercased = pc.ascii_lower(words.view(pa.large_string()))
        stems = pc.ascii_rtrim(lowercased, _PUNCTUATION).to_numpy(zero_copy_only=False)
        suffixes = pc.ascii_ltrim(lowercased, ascii_letters).to_numpy(
            zero_copy_only=False
        )
        tokenize = self._tokenizer.model.tokenize
        ids = []
        offsets = [0]
        for stem, suffix in zip(stems, suffixes):
            ids += [token.id for token in tokenize(stem)]
            if suffix:
                ids += [token.id for token in tokenize(suffix)]
            offsets.append(len(ids))
        return np.array(ids, ID_TYPE), np.diff(offsets)

    def _encode_together(
        self, words: tuple[bytes, ...]
    ) -> tuple[np.ndarray, np.ndarray]:
        """Encode a batch of arbitrary words, returning flat ids and per-word counts."""
        if len(self._divider) == 1:
            ids = np.array(self._ids([_DELIMITER.join(words) + _DELIMITER])[0], ID_TYPE)
            ends = np.flatnonzero(ids == self._divider[0])
            if len(ends) == len(words):
                return np.delete(ids, ends), np.diff(ends, prepend=-1) - 1
        # Encode separately: the delimiter is not a single token, or its id also occurs in a word.
        word_ids = self._ids(words)
        return np.fromiter(chain(*word_ids), ID_TYPE), np.fromiter(
            map(len, word_ids), np.int64
        )

    def _ids(self, texts: Iterable[bytes]) -> list[list[int]]:
        decoded = [text.decode(errors="replace") for text in texts]
        encodings = self._tokenizer.encode_batch_fast(decoded, add_special_tokens=False)
        return [encoding.ids for encoding in encodings]


_tokenizer_cache: WeakValueDictionary[str, _CachingTokenizer] = WeakValueDictionary()


@contextmanager
def _acquire_tokenizer(definition: str) -> Iterator[_CachingTokenizer]:
    """Yield this worker's tokenizer. After exit, only a timer keeps it and its word cache alive."""
    # Spark allocates one core per task.
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    tokenizer = _tokenizer_cache[definition] = _tokenizer_cache.get(
        definition
    ) or _CachingTokenizer(definition)
    try:
        yield tokenizer
    finally:
        keepalive_timer = threading.Timer(IDLE_SECONDS, lambda: tokenizer)
        keepalive_timer.daemon = True
        keepalive_timer.start()
