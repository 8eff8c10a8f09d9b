"""Batch encoding of texts to token ids, using a vocabulary file from the ``tokenizers`` library."""

import json
import os
from functools import cached_property
from itertools import batched, chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from millrace.llm.arrays import lengths_to_offsets
from millrace.llm.texts import to_binary_array, is_whitespace, utf8, within

TOKEN_ID = np.dtype("<u4")

# The second-to-last UTF-8 bytes of the non-ASCII whitespace characters.
_UNICODE_SPACE_BYTES = (0x80, 0x81, 0x9A, 0xA0, 0xC2)


class Encoder:
    """Batch encoder that produces the same ids as the tokenizer, without adding special tokens.

    Byte-level BPE never merges across word boundaries, so each distinct word is encoded once and
    up to ``cache_words`` words are cached. Other tokenizers fall back to encoding whole texts.
    """

    def __init__(self, definition: str, cache_words: int = 600_000):
        self.definition = definition
        self.cache_words = cache_words
        self.word_by_word = _splits_at_word_boundaries(json.loads(definition))
        self.known_words = self.known_ids = pa.array([], pa.binary())

    @cached_property
    def tokenizer(self) -> Tokenizer:
        tokenizer = Tokenizer.from_str(self.definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    @cached_property
    def token_bytes(self) -> np.ndarray:
        """The byte length of each token, indexed by id. Byte-level vocabularies use one character per byte."""
        vocabulary = self.tokenizer.get_vocab()
        lengths = np.zeros(max(vocabulary.values()) + 1, np.int64)
        lengths[list(vocabulary.values())] = list(map(len, vocabulary))
        return lengths

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the offsets that delimit each text."""
        if not self.word_by_word:
            encoded = [
                self.tokenizer.encode(text or "", add_special_tokens=False).ids
                for text in texts.to_pylist()
            ]
            return np.fromiter(
                chain.from_iterable(encoded), TOKEN_ID
            ), lengths_to_offsets(list(map(len, encoded)))
        data, text_offsets = utf8(texts)
        word_boundaries = _find_word_boundaries(data, text_offsets)
        words = to_binary_array(data, word_boundaries).dictionary_encode()
        ids, id_offsets = utf8(self._look_up(words.dictionary).take(words.indices))
        return (
            ids.view(TOKEN_ID),
            id_offsets[np.searchsorted(word_boundaries, text_offsets)]
            // TOKEN_ID.itemsize,
        )

    def _look_up(self, words: pa.Array) -> pa.Array:
        """Return the token ids of distinct words. The cache uses two flat arrays, which are far smaller than a dict."""
        matches = pc.index_in(self.known_words, value_set=words)
        cache_indices = np.full(len(words), -1)
        cache_indices[matches.drop_null().to_numpy()] = pc.indices_nonzero(
            matches.is_valid()
        ).to_numpy()
        cache_misses = np.flatnonzero(cache_indices < 0)
        cache_indices[cache_misses] = len(self.known_words) + np.arange(
            len(cache_misses)
        )
        new_words = words.take(cache_misses)
        ids = pa.concat_arrays([self.known_ids, self._encode_words(new_words)])
        all_words = pa.concat_arrays([self.known_words, new_words])
        # Frequent words tend to be seen first, so evict the newest entries.
        cache_size = (
            len(all_words)
            if len(all_words) <= self.cache_words
            else self.cache_words * 3 // 4
        )
        self.known_words, self.known_ids = all_words[:cache_size], ids[:cache_size]
        return ids.take(cache_indices)

    def _encode_words(self, words: pa.Array) -> pa.Array:
        encodings = (
            self.tokenizer.encode_batch_fast(
                [batch], is_pretokenized=True, add_special_tokens=False
            )[0].ids
            for batch in batched(
                words.view(pa.string()).to_numpy(zero_copy_only=False), 64
            )
        )
        ids = np.fromiter(chain.from_iterable(encodings), TOKEN_ID)
        offsets = np.searchsorted(
            lengths_to_offsets(self.token_bytes[ids]), utf8(words)[1]
        )
        return to_binary_array(ids, offsets * TOKEN_ID.itemsize)


def broadcast_vocabulary(spark: SparkSession, path: str) -> Broadcast:
    """Broadcast a vocabulary file to all executors. Its size is independent of the data volume."""
    return spark.sparkContext.broadcast({"definition": Path(path).read_text("utf-8")})


def get_worker_encoder(vocabulary: Broadcast) -> Encoder:
    """Return this worker's encoder, stored in the broadcast value so that its cache is reused across tasks."""
    worker_state = vocabulary.value
    if "encoder" not in worker_state:
        # Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        worker_state["encoder"] = Encoder(worker_state["definition"])
    return worker_state["encoder"]


def _splits_at_word_boundaries(definition: dict) -> bool:
    pre_tokenizer = definition["pre_tokenizer"] or {}
    plain_added_tokens = all(
        all(
            "!" <= character <= "~" and character not in ",."
            for character in token["content"]
        )
        and not (token["lstrip"] or token["rstrip"])
        for token in definition["added_tokens"]
    )
    return (
        definition["normalizer"] is None
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
        and not definition["model"].get("end_of_word_suffix")
        and not definition["model"].get("continuing_subword_prefix")
        and plain_added_tokens
    )


def _find_word_boundaries(data: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
    """Return byte offsets that no token can span, including the text boundaries.

    A split is safe where ASCII whitespace follows a character known not to be whitespace, or where
    a comma or period follows a lowercase ASCII letter.
    """
    is_non_space = data > ord(" ")
    non_ascii_indices = np.flatnonzero(data >= 0x80)
    is_non_space[non_ascii_indices] = ~np.isin(
        data[non_ascii_indices - 1], _UNICODE_SPACE_BYTES
    )
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = is_non_space[:-1] & is_whitespace(data[1:])
    is_boundary[1:-1] |= within(data[:-1], "a", "z") & (
        (data[1:] == ord(",")) | (data[1:] == ord("."))
    )
    is_boundary[text_offsets] = True
    return np.flatnonzero(is_boundary)
