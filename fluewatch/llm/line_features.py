"""Per-line text features: a small set of metrics, each discretised into bins.

No metric depends on a language's vocabulary. Ratios are relative to a line's byte or word count, and a repeat is
anything that occurred earlier in the same text.
"""

import re
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from fluewatch.llm.batches import (
    to_binary_array,
    lengths_to_offsets,
    flatten_text_bytes,
)
from fluewatch.llm.words import (
    build_translation_table,
    is_first_occurrence,
    factorize_pairs,
    split_words,
)

_WORD_BYTES = build_translation_table(rb"[0-9A-Za-z\x80-\xff]")
_CHAR_CLASSES = {
    "capitals": rb"[A-Z]",
    "digits": rb"[0-9]",
    "spaces": rb"[ \t]",
    "stops": rb"[.?]",
    "pauses": rb"[,;:]",
    "exclamations": rb"!",
    "separators": rb"[|/\\_=~^+-]",
    "symbols": rb"[#*$%&@<>{}\[\]]",
}
_CHAR_CLASS_TABLES = {
    name: bytes(bool(re.match(pattern, bytes([n]))) for n in range(256))
    for name, pattern in _CHAR_CLASSES.items()
}

# Bin edges for each metric. A value must exceed an edge to fall into the next bin.
BIN_THRESHOLDS = {
    **dict.fromkeys(_CHAR_CLASSES, (0, 0.01, 0.03, 0.07, 0.12, 0.2, 0.4)),
    "characters": (0, 8, 20, 50, 120, 400, 1500),
    "bytes_per_word": (3, 4.5, 6, 7.5, 9, 12, 20),
    "short_words": (0, 0.05, 0.12, 0.2, 0.3, 0.5, 0.75),
    "words_repeated_in_line": (0, 0.1, 0.2, 0.35, 0.5, 0.7, 0.9),
    "repeated_phrases": (0, 0.03, 0.1, 0.25, 0.5, 0.75, 0.95),
    "repeated_phrases_in_text": (0, 0.03, 0.1, 0.2, 0.35, 0.5, 0.75),
    "is_repeated": (0,),
    "starts_with_capital": (0,),
    "ends_sentence": (0,),
}
N_METRICS = len(BIN_THRESHOLDS)
# Padding bin, one past the highest real bin, for the missing neighbour of a first or last line.
_NO_LINE_BIN = 8
N_FEATURES = 3 * N_METRICS * (_NO_LINE_BIN + 1)


class LineFeatures(NamedTuple):
    """Each line's metric bins and length in code points, and each text's line offset. Texts have at least one line."""

    levels: np.ndarray
    lengths: np.ndarray
    offsets: np.ndarray


def extract_line_features(texts: pa.Array) -> LineFeatures:
    """Split texts on line feeds and compute binned metrics per line. A null or empty text has one empty line."""
    data, offsets = flatten_text_bytes(texts)
    data = np.insert(data, offsets[1:], 0x0A)
    offsets = offsets + np.arange(len(offsets))
    bounds = np.append(0, np.flatnonzero(data == 0x0A) + 1)
    content = data.tobytes()
    starts = bounds[:-1]
    sizes = np.diff(bounds) - 1
    line_offsets = bounds.searchsorted(offsets)
    line_to_text = np.repeat(np.arange(len(texts)), np.diff(line_offsets))

    def count_per_line(mask: bytes | np.ndarray) -> np.ndarray:
        return np.diff(np.flatnonzero(np.frombuffer(mask, bool)).searchsorted(bounds))

    line_codes = to_binary_array(data, bounds).dictionary_encode().indices.to_numpy()
    last_bytes = np.where(
        data[bounds[1:] - 2] == 0x0D,
        data[np.maximum(bounds[1:] - 3, 0)],
        data[bounds[1:] - 2],
    )
    metrics = {
        name: count_per_line(content.translate(table)) / np.maximum(sizes, 1)
        for name, table in _CHAR_CLASS_TABLES.items()
    }
    metrics |= _compute_word_metrics(data, bounds, line_offsets, line_to_text) | {
        "characters": sizes - count_per_line(data & 0xC0 == 0x80),
        "is_repeated": ~is_first_occurrence(factorize_pairs(line_to_text, line_codes))
        & (sizes > 0),
        "starts_with_capital": np.frombuffer(_CHAR_CLASS_TABLES["capitals"], bool)[
            data[starts]
        ],
        "ends_sentence": np.isin(last_bytes, list(b'.!?"')),
    }
    bins = [
        np.searchsorted(thresholds, metrics[name]).astype(np.uint8)
        for name, thresholds in BIN_THRESHOLDS.items()
    ]
    return LineFeatures(np.column_stack(bins), metrics["characters"], line_offsets)


def _compute_word_metrics(
    data: np.ndarray,
    bounds: np.ndarray,
    line_offsets: np.ndarray,
    line_to_text: np.ndarray,
) -> dict:
    words = split_words(data, bounds, _WORD_BYTES)
    word_to_line = words.owners()
    # A phrase is the 4-gram ending at a word. Its code includes the text index, so repeats never cross texts.
    phrase_codes = factorize_pairs(line_to_text[word_to_line], words.codes)
    positions = (
        np.arange(len(word_to_line))
        - words.offsets[line_offsets][line_to_text[word_to_line]]
    )
    for lag in (1, 2):
        phrase_codes = factorize_pairs(
            np.where(positions >= lag, np.roll(phrase_codes, lag) + 1, 0), phrase_codes
        )

    def compute_ratio(
        mask: np.ndarray, offsets: np.ndarray = words.offsets
    ) -> np.ndarray:
        return np.diff(lengths_to_offsets(mask)[offsets]) / np.maximum(
            np.diff(offsets), 1
        )

    is_repeat = ~is_first_occurrence(phrase_codes)
    return {
        "bytes_per_word": np.diff(bounds) / np.maximum(np.diff(words.offsets), 1),
        "short_words": compute_ratio(
            (np.diff(flatten_text_bytes(words.distinct)[1]) <= 3)[words.codes]
        ),
        "words_repeated_in_line": compute_ratio(
            ~is_first_occurrence(factorize_pairs(word_to_line, words.codes))
        ),
        "repeated_phrases": compute_ratio(is_repeat),
        "repeated_phrases_in_text": compute_ratio(
            is_repeat, words.offsets[line_offsets]
        )[line_to_text],
    }


def build_context_features(bins: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return each line's features as weight indices: its own bins and those of the previous and next lines."""
    prev_bins = np.roll(bins, 1, axis=0)
    next_bins = np.roll(bins, -1, axis=0)
    prev_bins[offsets[:-1]] = next_bins[offsets[1:] - 1] = _NO_LINE_BIN
    return np.hstack([bins, prev_bins, next_bins]) + np.arange(
        0, N_FEATURES, _NO_LINE_BIN + 1, np.int16
    )
