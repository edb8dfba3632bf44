"""Vectorized word tokenization for batches of text, using NumPy arrays."""

import re
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from fluewatch.llm.batches import to_binary_array, lengths_to_offsets


class TokenizedWords(NamedTuple):
    """Dictionary-encoded words for a batch of texts.

    `starts` holds each word's byte offset and `codes` its index in `distinct`. `offsets` holds the
    index of each text's first word.
    """

    starts: np.ndarray
    codes: np.ndarray
    distinct: pa.Array
    offsets: np.ndarray

    def owners(self) -> np.ndarray:
        """Return the index of the text that contains each word."""
        return np.repeat(np.arange(len(self.offsets) - 1), np.diff(self.offsets))


def build_translation_table(byte_pattern: bytes) -> bytes:
    """Build a table that lowercases A-Z and maps every byte not matching `byte_pattern` to a space."""
    return bytes(
        byte if re.match(byte_pattern, bytes([byte])) else 0x20 for byte in range(256)
    ).lower()


def split_words(data: np.ndarray, offsets: np.ndarray, table: bytes) -> TokenizedWords:
    """Normalize `flatten_text_bytes` output with a table from `build_translation_table`, then split on spaces."""
    normalized = np.frombuffer(data.tobytes().translate(table), np.uint8)
    in_word = normalized != 0x20
    continues_word = np.zeros(len(data) + 1, bool)
    continues_word[1:-1] = in_word[1:] & in_word[:-1]
    continues_word[offsets] = False
    starts = np.flatnonzero(in_word & ~continues_word[:-1])
    ends = np.flatnonzero(in_word & ~continues_word[1:])
    word_bytes = np.frombuffer(normalized.tobytes().translate(None, b" "), np.uint8)
    encoded = to_binary_array(
        word_bytes, lengths_to_offsets(ends - starts + 1)
    ).dictionary_encode()
    return TokenizedWords(
        starts,
        encoded.indices.to_numpy().astype(np.int64),
        encoded.dictionary,
        starts.searchsorted(offsets),
    )


def factorize_pairs(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Encode (left, right) pairs as integer codes in order of first occurrence. Values must fit in 32 bits."""
    return (
        pa.array(left << 32 | right)
        .dictionary_encode()
        .indices.to_numpy()
        .astype(np.int64)
    )


def is_first_occurrence(codes: np.ndarray) -> np.ndarray:
    """Return a mask marking the first occurrence of each code from `factorize_pairs`."""
    return np.diff(np.maximum.accumulate(codes), prepend=-1) > 0
