"""Recognising licences sentence by sentence, with built-in expressions only and without a shuffle.

The method is that of German et al., "A Sentence-Matching Method for Automatic License Identification of
Source Code Files" (2010). A text is cut into sentences, each is normalised and mapped to the identifier
of a known licence sentence, and the sequence of identifiers is matched against ordered rules. Writing
each identifier as one character makes the sequence a string, and each rule a regular expression.
"""

import json
import re
from collections.abc import Iterable, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fluewatch.llm.license_catalog import (
    UNKNOWN_NOTICE,
    LicenseCatalog,
    LicenseRule,
    build_standard_catalog,
)
from fluewatch.llm.rows import with_columns_evaluated_once, wrap_rows, opened

_UNKNOWN_SYMBOL = "_"
_SENTENCE_END_PATTERN = r"""[.!?:](?<!\bv\.|identifier:|licen[sc]e:)["')\]]?(?=\s|$)|\n[^\p{L}\p{N}\n]*+\n"""

# Rewrites of a whole text in lower case, which make a sentence of each licence that a tag line names.
_TAG_REWRITES = (
    (
        r"(?m)(?:^[^\p{L}\n]*+licen[sc]e\"?|spdx-license-identifier):([^\n]*\w[^\n]*)",
        ". spdx-identifier:$1. ",
    ),
    (
        r"((?:spdx-identifier:|\G(?!\A))[^\n]*?) (?:or|and) (?!\(?(?:later|any|at your|newer))",
        "$1. spdx-identifier: ",
    ),
)
# Rewrites that give equivalent wordings one form, applied in this order to a sentence.
_NORMALISATION_REWRITES = (
    (r"(?<=\d)\+", " or later"),
    (r"[^\p{L}\p{N}]+|(?<=\w)$", " "),
    (r"\bunder (?:the terms of )?th(?:e|is|at|e same) licen[sc]e ", "thereunder "),
    (r"\b(?:the|an?|licen[sc]e|version|v|international|unported) |\bv(?=\d)|^ ", ""),
    (
        r"^neither name of .{1,100}? nor names of ",
        "neither name of holder nor names of ",
    ),
)
# What stands before a licence's name in a normalised notice: a grant, a tag, or nothing in a dated title.
_GRANT_PATTERN = (
    r"\b(?<!not |not be |never )(?:(?:licen[sc]ed|released|distributed|published|available|provided|modify it|to you) "
    r"under|governed by|subject to(?= terms of)|spdx identifier) (?:terms (?:and conditions )?of |either (?:of )?)*+"
)
_TITLE_PATTERN = r"^(?=(?:\w+ ){2,7}(?:january|february|june|november) \d{4}\b)"
# What stands between one name and the next.
_ALTERNATIVE_PATTERN = (
    r"\G(?!\A)(?: \w+){0,12}? (?:or|and) (?:at your option |under |terms of )*+"
)
_GRANT_KEYWORDS = ("under", "spdx", "governed", "licen")


def scan_licenses(
    docs: DataFrame, catalog: LicenseCatalog | None = None, max_gap: int = 2
) -> DataFrame:
    """Add the licences that each text states.

    Adds sentence_ids (its known sentences, in order), license_rules (the rules that they match), licenses
    (distinct SPDX identifiers, in order) and license_category (that of the most restrictive, or `none`).
    Up to `max_gap` unknown sentences may lie between two of a rule's. A sentence serves one match only.

    Case, punctuation, comment marks and line wrapping do not matter. An SPDX expression states every licence in it,
    without its exceptions. A grant of a licence that the catalog lacks is `unknown`. Merely naming a licence
    states none, and neither does a null or empty text: their lists are empty.
    """
    catalog = catalog or build_standard_catalog()
    identifiers = [*catalog.sentences, *catalog.notices, UNKNOWN_NOTICE]
    symbols = {name: chr(0x4E00 + number) for number, name in enumerate(identifiers)}
    patterns = [_rule_to_regex(rule, symbols, max_gap) for rule in catalog.rules]
    restriction = {
        spdx: rank
        for rank, members in enumerate(catalog.categories.values())
        for spdx in members
    }

    def of_rules(values: list) -> Column:
        return F.transform(
            "matched",
            lambda number: F.element_at(_string_array_literal(values), number),
        )

    rows = with_columns_evaluated_once(
        wrap_rows(docs), lowered=F.lower(F.coalesce("row.text", F.lit("")))
    )
    sequence = F.when(
        _has_license_keyword("lowered", catalog),
        _encode_sentences("lowered", catalog, symbols),
    ).otherwise("")
    rows = with_columns_evaluated_once(rows, sequence=sequence)
    matches = F.regexp_extract_all("sequence", F.lit("|".join(patterns)), 0)
    rows = with_columns_evaluated_once(
        rows,
        matched=F.transform(matches, lambda match: _first_match_index(match, patterns)),
    )
    known = F.regexp_extract_all("sequence", F.lit(f"[^{_UNKNOWN_SYMBOL}]"), 0)
    names = F.map_from_arrays(
        _string_array_literal(list(symbols.values())),
        _string_array_literal(list(symbols)),
    )
    strictest = F.array_max(
        of_rules([restriction[rule.license] for rule in catalog.rules]).cast(
            "array<int>"
        )
    )
    results = {
        "sentence_ids": F.transform(known, lambda symbol: names[symbol]),
        "license_rules": of_rules([rule.name for rule in catalog.rules]),
        "licenses": F.array_distinct(
            of_rules([rule.license for rule in catalog.rules])
        ),
        "license_category": F.coalesce(
            F.get(_string_array_literal(list(catalog.categories)), strictest),
            F.lit("none"),
        ),
    }
    return opened(rows.withColumns(results), *results)


def _string_array_literal(values: list) -> Column:
    """An array of strings that the optimizer folds into one literal."""
    return F.from_json(F.lit(json.dumps(values)), "array<string>")


def _apply_rewrites(text: Column, rewrites: Sequence[tuple[str, str]]) -> Column:
    return F.trim(
        reduce(
            lambda so_far, rewrite: F.regexp_replace(so_far, *rewrite), rewrites, text
        )
    )


def _first_match_index(text: Column, patterns: Iterable[str]) -> Column:
    """The number, from 1, of the first pattern that the whole text matches; 0 if none does."""
    return F.array_position(
        F.array(*(text.rlike(f"^(?:{pattern})$") for pattern in patterns)), True
    ).cast("int")


def _contains_any(text: Column, words: Iterable[str]) -> Column:
    return reduce(or_, map(text.contains, sorted(words)))


def _has_license_keyword(text: str, catalog: LicenseCatalog) -> Column:
    """Every known sentence has one of these words, so the texts without any need not be taken apart."""
    wordings = (
        wording.lower()
        for wordings in catalog.sentences.values()
        for wording in wordings
    )
    longest_words = (max(re.findall(r"\w+", wording), key=len) for wording in wordings)
    return _contains_any(F.col(text), {*_GRANT_KEYWORDS, *longest_words})


def _encode_notices(
    sentence: Column, catalog: LicenseCatalog, symbols: dict[str, str]
) -> Column:
    """A symbol for each licence that the sentence grants by name, or for an unknown one if it grants another."""
    if not catalog.notices:
        return F.lit("")
    named = f"(?:{_GRANT_PATTERN}|{_TITLE_PATTERN}|{_ALTERNATIVE_PATTERN})({'|'.join(catalog.notices.values())})\\b"
    by_number = _string_array_literal([symbols[name] for name in catalog.notices])

    def granted_in(normalised: Column) -> Column:
        names = F.regexp_extract_all(normalised, F.lit(named))
        known = F.transform(
            names,
            lambda name: F.get(
                by_number, _first_match_index(name, catalog.notices.values()) - 1
            ),
        )
        is_grant = _contains_any(sentence, ("licen", "spdx")) & normalised.rlike(
            _GRANT_PATTERN
        )
        return F.regexp_replace(
            F.array_join(known, ""),
            "^$",
            F.when(is_grant, symbols[UNKNOWN_NOTICE]).otherwise(""),
        )

    # As a lambda's argument the sentence is normalised once.
    found = F.transform(
        F.array(_apply_rewrites(sentence, _NORMALISATION_REWRITES)), granted_in
    )[0]
    return F.when(_contains_any(sentence, _GRANT_KEYWORDS), found).otherwise("")


def _encode_sentences(
    text: str, catalog: LicenseCatalog, symbols: dict[str, str]
) -> Column:
    """One symbol per sentence. Within one, a known sentence may also begin at a line's start or fill a line."""
    entries = [
        (wording.lower(), symbols[name])
        for name, wordings in catalog.sentences.items()
        for wording in wordings
    ]
    # One line each, so that the whole catalog goes through the same rewrites as a single constant.
    listed = F.lit("\n".join(wording for wording, _ in entries))
    for pattern, replacement in _NORMALISATION_REWRITES:
        listed = F.regexp_replace(
            listed, "(?m)" + pattern.replace(r"\p{N}]", r"\p{N}\n]"), replacement
        )
    known = F.split(F.trim(listed), " *\n")
    known_symbols = _string_array_literal([symbol for _, symbol in entries])
    most_lines = max(len(re.findall(r"\w+", wording)) for wording, _ in entries)

    def symbol_of(sentence: Column) -> Column:
        return F.get(
            known_symbols,
            F.array_position(
                known, _apply_rewrites(sentence, _NORMALISATION_REWRITES)
            ).cast("int")
            - 1,
        )

    def symbols_of(lines: Column) -> Column:
        def starting_at(line: Column, number: Column) -> Column:
            rest = F.array_join(F.slice(lines, number + 1, most_lines), " ")
            wrapped = F.when(
                (F.size(lines) - number).between(2, most_lines), symbol_of(rest)
            )
            return F.coalesce(wrapped, symbol_of(line))

        return F.array_join(F.transform(lines, starting_at), "")

    def identified(sentence: Column) -> Column:
        fixed = F.transform(F.array(F.split(sentence, "\n")), symbols_of)[0]
        return F.regexp_replace(
            F.concat(fixed, _encode_notices(sentence, catalog, symbols)),
            "^$",
            _UNKNOWN_SYMBOL,
        )

    sentences = F.split(
        _apply_rewrites(F.col(text), _TAG_REWRITES), _SENTENCE_END_PATTERN
    )
    return F.array_join(
        F.transform(
            F.filter(sentences, lambda sentence: sentence.rlike(r"\p{L}")), identified
        ),
        "",
    )


def _rule_to_regex(rule: LicenseRule, symbols: dict[str, str], max_gap: int) -> str:
    gap = f"{_UNKNOWN_SYMBOL}{{0,{max_gap}}}"
    parts = []
    has_begun = False
    for name in rule.sentences:
        symbol = symbols[name.removesuffix("?")]
        is_optional = name.endswith("?")
        part = gap + symbol if has_begun else symbol + gap * is_optional
        parts.append(f"(?:{part})?" if is_optional else part)
        has_begun |= not is_optional
    return "".join(parts)
