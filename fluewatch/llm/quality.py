"""Quality filtering by weak supervision, with built-in expressions only.

No single heuristic rejects a document. Each votes for it, against it or abstains, `label_model` learns
from the corpus how far each can be trusted, and the posterior probability of good quality decides.
"""

from collections.abc import Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fluewatch.llm.label_model import LabelModel
from fluewatch.llm.rows import with_columns_evaluated_once, wrap_rows, opened
from fluewatch.llm.scratch import stored

BASE_SIGNALS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
_BASE_FAILED_CONDITION = "n_words < 20 or 100 * n_repeat_words > 30 * n_words"
_REPEAT_NGRAM_SIZE = 8
# Letters with the punctuation of prose. The first alternative is only a quicker way to match most such words.
_PLAIN_WORD_PATTERN = (
    r"""(?:[a-z]++|["'(«“‘¿¡]?\p{L}++[\p{L}\p{M}'’-]*+["')»”]?[.,;:!?]?["')»”]?)"""
)

# The commonest function words of English, German, French and Spanish.
_STOP_WORDS = """
    the of and to a in is that it for with as was on be by this are from have
    der die das und zu den von mit ist nicht ein eine auf für im dem als
    le la les de des du et un une en que qui est dans pour pas sur par
    el los las y del se por con para una es no lo al su
""".split()


class QualityRule(NamedTuple):
    """Two SQL conditions on the signals. A rule abstains where neither holds."""

    name: str
    bad_if: str
    good_if: str = "false"


# Most limits are those of Rae et al., "Scaling Language Models" (2021). The mere absence of a fault earns no vote.
QUALITY_RULES = (
    QualityRule("length", "n_words < 20"),
    QualityRule("word_length", "word_chars < 3 * n_words or word_chars > 10 * n_words"),
    QualityRule("symbols", "n_symbols > 0.1 * n_words"),
    QualityRule("words_with_letters", "n_letter_words < 0.8 * n_words"),
    QualityRule(
        "letters",
        "n_stray_chars > 0.2 * word_chars",
        "n_stray_chars < 0.1 * word_chars",
    ),
    QualityRule(
        "plain_words", "n_plain_words < 0.6 * n_words", "n_plain_words > 0.8 * n_words"
    ),
    QualityRule(
        "stop_words", "n_stop_words < 0.05 * n_words", "n_stop_words > 0.1 * n_words"
    ),
    QualityRule("capitals", "n_capitals > 0.4 * word_chars"),
    QualityRule("sentences", "n_words > 100 * (n_sentences + 1)"),
    QualityRule("vocabulary", "n_distinct_words < 2 * sqrt(n_words)"),
    QualityRule("repeated_lines", "n_dup_lines > 0.3 * n_lines"),
    QualityRule("repeated_phrases", "n_repeat_words > 0.2 * n_words"),
)


def apply_quality_rules(
    docs: DataFrame,
    rules: Sequence[QualityRule] = QUALITY_RULES,
    min_quality: float = 0.5,
    carry: Sequence[str] | None = None,
) -> DataFrame:
    """Add each document's signals, votes (one per rule), quality (0 to 1), base_failed and kept.

    A document is kept if its quality reaches `min_quality`, unless it fails the base test: fewer than 20
    words, or over 30% of them in a run of 8 that occurs twice. A null or empty text has no words, so it
    fails. Repeated rows all count towards the model, and are judged alike.

    The signals are computed once and stored, with the input's columns or only those in `carry`.
    """
    rows = _with_quality_signals(wrap_rows(docs))
    if carry is not None:
        rows = rows.withColumn(
            "row", F.struct(*(F.col("row")[name].alias(name) for name in carry))
        )
    votes = (
        F.when(F.expr(rule.bad_if), -1).when(F.expr(rule.good_if), 1).otherwise(0)
        for rule in rules
    )
    rows = stored(
        rows.withColumns(
            {"votes": F.array(*votes), "base_failed": F.expr(_BASE_FAILED_CONDITION)}
        )
    )
    quality = LabelModel.fit(rows, F.col("votes"), len(rules)).posterior(F.col("votes"))
    rows = rows.withColumns(
        {"quality": quality, "kept": ~F.col("base_failed") & (quality >= min_quality)}
    )
    return opened(rows, *rows.columns[1:])


def _with_quality_signals(rows: DataFrame) -> DataFrame:
    """Counts over each whole text. Words are parted by ASCII white space, and only lines with a word count.

    One scan picks out the words that are not plain. In prose they are few, and hold all the symbols.
    """
    text = F.coalesce("row.text", F.lit(""))
    spaced = reduce(
        lambda so_far, space: F.replace(so_far, F.lit(space), F.lit(" ")),
        "\t\n\v\f\r",
        text,
    )
    rows = with_columns_evaluated_once(
        rows, spaced=F.concat(F.lit(" "), spaced, F.lit(" "))
    )
    rows = with_columns_evaluated_once(
        rows,
        words=F.array_remove(F.split("spaced", " "), ""),
        odd_words=F.array_join(
            F.regexp_extract_all(
                "spaced", F.lit(f" (?!{_PLAIN_WORD_PATTERN} )[^ ]++"), 0
            ),
            "",
        ),
        lines=F.filter(
            F.split(text, "\n"), lambda line: F.btrim(line, F.lit(" \t\v\f\r")) != ""
        ),
    )

    def occurrences(pattern: str, within: str) -> Column:
        return F.regexp_count(within, F.lit(pattern))

    signals = {
        "n_words": F.size("words"),
        "word_chars": F.length(F.array_join("words", "")),
        "n_symbols": occurrences("[#*$%&|<>]", "odd_words"),
        "n_dup_lines": F.size("lines") - F.size(F.array_distinct("lines")),
        "n_lines": F.size("lines"),
        "n_sentences": occurrences("[.!?。！？]", "spaced"),
        "n_capitals": occurrences(r"\p{Lu}", "spaced"),
        "n_stray_chars": occurrences(r"[^ \p{L}\p{M}]", "odd_words"),
        "n_plain_words": F.size("words") - occurrences(" ", "odd_words"),
        "n_letter_words": F.size("words")
        - occurrences(r" [^ \p{L}]++(?!\p{L})", "odd_words"),
        "n_stop_words": F.size(F.filter("words", lambda word: word.isin(_STOP_WORDS))),
        "n_distinct_words": F.size(F.array_distinct("words")),
    }
    rows = rows.select(
        "row",
        "words",
        *(value.cast("long").alias(name) for name, value in signals.items()),
    )
    return _with_repeated_word_count(rows).select(
        "row", *signals, F.col("n_repeat_words").cast("long")
    )


def _with_repeated_word_count(rows: DataFrame) -> DataFrame:
    """Hashes of 2, 4 and then 8 words name each window. Only a text in which two are equal has to sort them."""
    hashes = "words"
    for covered in (1, 2, 4):
        n = F.greatest(F.size(hashes) - covered, F.lit(0))
        pairs = F.zip_with(
            F.slice(hashes, 1, n),
            F.slice(hashes, covered + 1, n),
            lambda a, b: F.xxhash64(a, b),
        )
        hashes = f"hashes_of_{2 * covered}"
        rows = with_columns_evaluated_once(rows, **{hashes: pairs})
    numbered = F.transform(
        hashes,
        lambda value, start: F.struct(value.alias("value"), start.alias("start")),
    )
    has_repeat = F.size(F.array_distinct(hashes)) < F.size(hashes)
    rows = with_columns_evaluated_once(
        rows, windows=F.when(has_repeat, F.sort_array(numbered)).otherwise(F.array())
    )

    def has_twin(window: Column, place: Column) -> Column:
        return window["value"].isin(
            F.get("windows", place - 1)["value"], F.get("windows", place + 1)["value"]
        )

    rows = with_columns_evaluated_once(
        rows, starts=F.sort_array(F.filter("windows", has_twin)["start"])
    )
    new_words = F.transform(
        "starts",
        lambda start, i: F.least(
            F.get("starts", i + 1) - start, F.lit(_REPEAT_NGRAM_SIZE)
        ),
    )
    return rows.withColumn(
        "n_repeat_words",
        F.aggregate(new_words, F.lit(0), lambda total, more: total + more),
    )
