"""Language identification: assign each text the language whose PPM model encodes it in the fewest bits."""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fluewatch.llm.batches import flatten_text_bytes
from fluewatch.llm.ppm import MAX_ORDER, ContextTree, iter_ngrams
from fluewatch.llm.rows import wrap_rows, opened
from fluewatch.llm.scratch import Scratch
from fluewatch.llm.shared_arrays import SharedArrays
from fluewatch.llm.shipping import ship_code

UNDETERMINED = "und"
_PREDICTION_FIELDS = {"lang_pred": "string", "score": "double", "code_bits": "double"}
_PREDICTION_TYPE = ", ".join(
    f"{name} {dtype}" for name, dtype in _PREDICTION_FIELDS.items()
)


@dataclass(frozen=True)
class LanguageModels:
    """One context tree per language, sorted by language name."""

    order: int
    trees: dict[str, ContextTree]

    def code_lengths(self, texts: pa.Array) -> np.ndarray:
        """Return a (text, language) matrix of code lengths in bits. Each distinct n-gram is scored once."""
        data, offsets = flatten_text_bytes(texts)
        bits = np.zeros((len(texts), len(self.trees)))
        for start, ngrams in iter_ngrams(data, offsets, self.order):
            bounds = np.clip(offsets - start, 0, len(ngrams))
            text_idx = np.flatnonzero(np.diff(bounds))
            encoded = pa.array(ngrams).dictionary_encode()
            distinct = encoded.dictionary.to_numpy()
            inverse = encoded.indices.to_numpy().astype(np.intp)
            for lang_idx, tree in enumerate(self.trees.values()):
                bits[text_idx, lang_idx] += np.add.reduceat(
                    tree.code_lengths(distinct).take(inverse), bounds[text_idx]
                )
        return bits


@dataclass(frozen=True)
class SerializedLanguageModels:
    """Context trees serialised in `languages` order to a file that workers memory-map."""

    order: int
    languages: tuple[str, ...]
    arrays: SharedArrays

    def opened(self) -> LanguageModels:
        arrays = iter(self.arrays.opened())
        return LanguageModels(
            self.order,
            {lang: ContextTree.thawed(arrays, self.order) for lang in self.languages},
        )


def train_language_models(
    labelled_df: DataFrame, order: int = 3
) -> SerializedLanguageModels:
    """Train one model per `lang` by counting every byte of its texts in contexts of up to `order` bytes.

    Rows with a null text or language are ignored. Rows are not deduplicated and counts are not pruned. Trees are
    built and written one language at a time, so only one language's distinct n-grams are in memory at once.
    """
    if not 0 <= order <= MAX_ORDER:
        raise ValueError(f"the order must be from 0 to {MAX_ORDER}")
    ship_code(labelled_df.sparkSession)
    counts = labelled_df.select("lang", "text").dropna()
    counts = counts.mapInArrow(
        partial(_count_ngrams, order=order), "lang string, gram long, n long"
    )
    with Scratch(labelled_df.sparkSession) as scratch:
        counts = scratch.store(
            counts.groupBy("lang", "gram")
            .agg(F.sum("n").alias("n"))
            .sortWithinPartitions("lang")
        )
        languages = tuple(
            sorted(lang for (lang,) in counts.select("lang").distinct().collect())
        )
        count_tables = (
            counts.filter(F.col("lang") == lang).drop("lang").toArrow()
            for lang in languages
        )
        trees = (
            ContextTree(table["gram"].to_numpy(), table["n"].to_numpy(), order)
            for table in count_tables
        )
        arrays = SharedArrays.of(
            labelled_df.sparkSession,
            (array for tree in trees for array in tree.frozen()),
        )
    return SerializedLanguageModels(order, languages, arrays)


def identify_languages(docs: DataFrame, models: SerializedLanguageModels) -> DataFrame:
    """Add `lang_pred`, its posterior `score` under a uniform prior, and the text's `code_bits` under its model.

    Uses only the text column, in a single scan. Ties are broken by language name. Null texts, texts with no
    letters, and all texts if no language was trained, get `und` with score 0 and null `code_bits`.
    """
    ship_code(docs.sparkSession)

    @F.arrow_udf(_PREDICTION_TYPE)
    def predict_language(texts: pa.Array) -> pa.Array:
        bits = (
            models.opened().code_lengths(texts)
            if models.languages
            else np.zeros((len(texts), 1))
        )
        return _build_predictions(texts, bits, list(models.languages))

    # Mark the UDF nondeterministic so that a downstream filter does not make Spark evaluate it twice.
    df = wrap_rows(docs).select(
        "row", predict_language.asNondeterministic()("row.text").alias("prediction")
    )
    return opened(df.select("row", "prediction.*"), *_PREDICTION_FIELDS)


def _count_ngrams(
    batches: Iterator[pa.RecordBatch], order: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for lang in batch["lang"].unique():
            for _, ngrams in iter_ngrams(
                *flatten_text_bytes(
                    batch["text"].filter(pc.equal(batch["lang"], lang))
                ),
                order,
            ):
                distinct, counts = pa.array(ngrams).value_counts().flatten()
                yield pa.record_batch(
                    {
                        "lang": pa.repeat(lang, len(distinct)),
                        "gram": distinct,
                        "n": counts,
                    }
                )


def _build_predictions(
    texts: pa.Array, bits: np.ndarray, languages: list[str]
) -> pa.StructArray:
    has_letter = pc.fill_null(
        pc.match_substring_regex(texts, r"\p{L}"), False
    ).to_numpy(zero_copy_only=False)
    is_known = has_letter & bool(languages)
    min_bits = bits.min(axis=1)
    labels = pa.array([*languages, UNDETERMINED]).take(
        np.where(is_known, bits.argmin(axis=1), len(languages))
    )
    scores = is_known / np.exp2(min_bits[:, None] - bits).sum(axis=1)
    return pa.StructArray.from_arrays(
        [labels, pa.array(scores), pa.array(min_bits, mask=~is_known)],
        list(_PREDICTION_FIELDS),
    )
