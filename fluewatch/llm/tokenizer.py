"""Batch tokenization using a vocabulary file from the `tokenizers` library."""

import hashlib
import json
import os
from dataclasses import dataclass
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from fluewatch.llm.batches import (
    to_binary_array,
    lengths_to_offsets,
    flatten_text_bytes,
    sanitize_utf8,
)
from fluewatch.llm.shipping import ship_code

DEFAULT_TOKENIZER_FILE = "byte_bpe_50k.json"
_REMEMBERED_BYTES = 48 << 20
_WORDS_PER_TEXT = 256

# Bytes that never start a whitespace character in UTF-8.
_IS_WORD_START_BYTE = np.array(
    [byte > 0x20 and byte not in (0xC2, 0xE1, 0xE2, 0xE3) for byte in range(256)]
)


@dataclass(frozen=True)
class Vocabulary:
    """A tokenizer file, read on the driver and broadcast. Its `version` includes a content hash."""

    version: str
    definition: Broadcast

    @classmethod
    def load(cls, spark: SparkSession, path: str | None = None) -> "Vocabulary":
        """Load and broadcast a tokenizer file. Defaults to the byte-level vocabulary in TOKENIZER_DIR."""
        ship_code(spark)
        file = Path(path or Path(os.environ["TOKENIZER_DIR"]) / DEFAULT_TOKENIZER_FILE)
        content = file.read_bytes()
        version = f"{file.stem}@{hashlib.sha256(content).hexdigest()[:12]}"
        return cls(version, spark.sparkContext.broadcast(content.decode()))

    def encode(
        self, texts: pa.Array, end_id: int | None = None
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return concatenated uint32 token ids and per-text offsets. No special token is added except `end_id`."""
        ids, offsets = _get_cached_encoder(self.definition.value).encode(
            sanitize_utf8(texts)
        )
        if end_id is None:
            return ids, offsets
        return np.insert(ids, offsets[1:], end_id), offsets + np.arange(len(offsets))


@lru_cache(maxsize=2)
def _get_cached_encoder(definition: str) -> "_TextEncoder":
    """Return an encoder cached in the Python worker, so that later tasks reuse its word cache."""
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    settings = json.loads(definition)
    return (
        _CachingWordEncoder(definition)
        if _CachingWordEncoder.suits(settings)
        else _TextEncoder(definition)
    )


class _TextEncoder:
    def __init__(self, definition: str):
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        ids = self.id_lists(pc.fill_null(texts, ""))
        return ids.values.to_numpy(), ids.offsets.to_numpy().astype(np.int64)

    def id_lists(self, texts: pa.Array) -> pa.ListArray:
        strings = texts.cast(pa.string()).to_pylist()
        id_type = pa.uint32()
        text_batches = (
            strings[start : start + 64] for start in range(0, len(strings), 64)
        )
        encodings = (
            self.tokenizer.encode_batch_fast(batch, add_special_tokens=False)
            for batch in text_batches
        )
        return pa.array(
            [np.array(enc.ids, np.uint32) for batch in encodings for enc in batch],
            pa.list_(id_type),
        )


class _CachingWordEncoder(_TextEncoder):
    """Produces the same token ids several times faster by calling the tokenizer only for uncached words.

    A byte-level tokenizer always starts a new token at a space that precedes a visible character, so
    a text can be split into words at those boundaries and their token ids concatenated.
    """

    def __init__(self, definition: str):
        super().__init__(definition)
        vocabulary = self.tokenizer.get_vocab()
        self.token_bytes = np.zeros(max(vocabulary.values()) + 1, np.int64)
        self.token_bytes[list(vocabulary.values())] = list(map(len, vocabulary))
        # Whitespace before an added token is tokenized as if it ended the text, so it must not be split.
        self.starts_word = _IS_WORD_START_BYTE.copy()
        for token in self.tokenizer.get_added_tokens_decoder().values():
            self.starts_word[ord(token.content[0])] = False
        self.known_words = pa.array([], pa.binary())
        self.known_ids = pa.array([], pa.list_(pa.uint32()))

    @staticmethod
    def suits(settings: dict) -> bool:
        pre_tokenizer = settings["pre_tokenizer"] or {}
        model = settings["model"]
        return (
            {"type": "ByteLevel", "use_regex": True, "add_prefix_space": False}.items()
            <= pre_tokenizer.items()
            and settings["normalizer"] is None
            and model["type"] == "BPE"
            and sum(len(token) == 1 for token in model["vocab"]) == 256
            and not any(
                model.get(name)
                for name in (
                    "dropout",
                    "continuing_subword_prefix",
                    "end_of_word_suffix",
                )
            )
            and all(
                all("!" <= char <= "~" for char in token["content"])
                for token in settings["added_tokens"]
            )
            and not any(
                token["lstrip"] or token["rstrip"] for token in settings["added_tokens"]
            )
        )

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        data, offsets = flatten_text_bytes(texts)
        is_boundary = np.zeros(len(data) + 1, bool)
        spaces = np.flatnonzero(data[:-1] == 0x20)
        is_boundary[spaces] = self.starts_word[data[spaces + 1]]
        is_boundary[offsets[offsets > 0] - 1] = False
        is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        words = to_binary_array(data, boundaries).dictionary_encode()
        ids = self._recall(words.dictionary).take(words.indices)
        return ids.values.to_numpy(), ids.offsets.to_numpy()[
            np.searchsorted(boundaries, offsets)
        ].astype(np.int64)

    def _recall(self, words: pa.Array) -> pa.ListArray:
        """Look up the token ids of distinct words, encoding and caching any misses.

        A full cache evicts its most recently added words, which tend to be the rarest.
        """
        if self.known_words.nbytes + self.known_ids.nbytes > _REMEMBERED_BYTES:
            n_retained = len(self.known_words) * 2 // 3
            self.known_words, self.known_ids = (
                self.known_words[:n_retained],
                self.known_ids[:n_retained],
            )
        word_indices = pc.fill_null(pc.index_in(self.known_words, words), -1).to_numpy()
        cache_indices = np.full(len(words), -1)
        hits = np.flatnonzero(word_indices >= 0)
        cache_indices[word_indices[hits]] = hits
        misses = np.flatnonzero(cache_indices < 0)
        cache_indices[misses] = len(self.known_words) + np.arange(len(misses))
        self.known_ids = pa.concat_arrays(
            [self.known_ids, self._learn(words.take(misses))]
        )
        self.known_words = pa.concat_arrays([self.known_words, words.take(misses)])
        return self.known_ids.take(cache_indices)

    def _learn(self, words: pa.Array) -> pa.ListArray:
        """Tokenize uncached words.

        Words that start at a space boundary are concatenated, encoded in bulk, and split again by token length.
        """
        data, offsets = flatten_text_bytes(words)
        second_bytes = data[np.minimum(offsets[:-1] + 1, offsets[1:] - 1)]
        at_boundary = (data[offsets[:-1]] == 0x20) & self.starts_word[second_bytes]
        data, offsets = flatten_text_bytes(words.filter(at_boundary))
        ids = self.id_lists(
            to_binary_array(data, np.append(offsets[:-1:_WORDS_PER_TEXT], offsets[-1]))
        ).values
        id_offsets = np.searchsorted(
            lengths_to_offsets(self.token_bytes[ids.to_numpy()]), offsets
        ).astype(np.int32)
        encoded = pa.concat_arrays(
            [
                pa.ListArray.from_arrays(id_offsets, ids),
                self.id_lists(words.filter(~at_boundary)),
            ]
        )
        return encoded.take(
            np.where(
                at_boundary,
                np.cumsum(at_boundary),
                at_boundary.sum() + np.cumsum(~at_boundary),
            )
            - 1
        )
