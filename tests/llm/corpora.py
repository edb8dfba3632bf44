"""Small test corpora. All texts are synthetic."""

import random
from collections import Counter

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
EMBEDDING_SCHEMA = "vec_id long, embedding array<float>, label int"

# Names that collide with the operators' internal columns, plus one that needs quoting.
CONFLICTING_COLUMNS = (
    "row",
    "key",
    "size",
    "group",
    "words",
    "sequence",
    "findings",
    "prediction",
    "remainder",
    "odd.name",
)


def generate_text(
    seed: int, n_words: int, syllables: str = "ka lo mi ren tu sa vel dor pa ni"
) -> str:
    """Generate sentences of random pseudo-words mixed with English stop words."""
    rng = random.Random(seed)
    syllable_list = syllables.split()

    def generate_word(index: int) -> str:
        if index % 4 == 1:
            return rng.choice(["the", "of", "and", "to", "with"])
        return "".join(rng.choices(syllable_list, k=rng.randint(2, 4))) + "." * (
            index % 12 == 11
        )

    return " ".join(map(generate_word, range(n_words)))


def apply_random_edits(text: str, seed: int, n_edits: int) -> str:
    rng, words = random.Random(seed), text.split(" ")
    for edit_index in range(n_edits):
        words[rng.randrange(len(words))] = f"edit{seed}x{edit_index}"
    return " ".join(words)


# Null, empty and very long texts, unusual characters, duplicate rows, and null or duplicate IDs.
EDGE_CASE_ROWS = [
    (1, None),
    (2, ""),
    (3, " \t\r\n\v\f"),
    (4, "Word"),
    (5, "wORD"),
    (6, generate_text(1, 150)),
    (6, generate_text(1, 150)),
    (6, generate_text(2, 90)),
    (None, generate_text(2, 90)),
    (None, generate_text(3, 40)),
    (None, None),
    (-7, "Élan ÉLAN 日本語 😀 a\x00b\xa0c d <|endoftext|> it's  12,5\n\n end "),
    (2**62, generate_text(4, 30_000)),
    (8, "é" * 3000),
    (9, "again and " * 400),
]


def documents(spark, id_text_pairs, clashing: bool = False):
    """Build a documents DataFrame coalesced to three partitions, with some nulls in the metadata columns."""
    rows = [
        (
            doc_id,
            text,
            ("en", "de", None)[n_chars % 3],
            (None, "web")[n_chars % 2],
            n_chars or None,
        )
        for doc_id, text in id_text_pairs
        for n_chars in [len(text or "")]
    ]
    docs = spark.createDataFrame(rows, DOCUMENT_SCHEMA).coalesce(3)
    return docs.selectExpr(
        "*", *(f"'mine' AS `{name}`" for name in CONFLICTING_COLUMNS if clashing)
    )


def collect_multiset(df, *columns) -> Counter:
    """Collect the given columns as a multiset of rows, converting arrays to tuples."""
    rows = df.select(*columns).collect()
    return Counter(
        tuple(tuple(value) if isinstance(value, list) else value for value in row)
        for row in rows
    )


def assert_preserves_input(result, docs) -> None:
    """Assert that the result contains exactly the input rows, with every input column unchanged."""
    columns = [f"`{name}`" for name in docs.columns]
    assert collect_multiset(result, *columns) == collect_multiset(docs, *columns)
