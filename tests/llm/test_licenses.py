"""Test license detection on real-world license texts and near misses. Copyright holder names are fictional."""

import random
import textwrap
from collections import Counter

from fluewatch.llm.license_catalog import (
    LicenseCatalog,
    LicenseRule,
    build_standard_catalog,
)
from fluewatch.llm.licenses import scan_licenses
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    assert_preserves_input,
    collect_multiset,
    documents,
    generate_text,
)

SENTENCES = {
    name: variants[0] for name, variants in build_standard_catalog().sentences.items()
}

APACHE_HEADER = """/*
 * Copyright 2020 Example Widgets
 * Licensed under the Apache License, Version 2.0 (the "License");
 * you may not use this file except in compliance with the License.
 * You may obtain a copy of the License at
 *
 *     http://www.apache.org/licenses/LICENSE-2.0
 */"""

GPL_HEADER = """# This program is free software: you can redistribute it and/or modify\r
# it under the terms of the GNU\r
# General Public License as published by the Free Software Foundation, either version 3\r
# of the License, or (at your option) any later version.\r
"""


def bsd(*clauses: str) -> str:
    numbered_clauses = [
        f"{number}. {SENTENCES[clause]}." for number, clause in enumerate(clauses, 1)
    ]
    paragraphs = [
        "Copyright (c) Example Widgets\nAll rights reserved.",
        f"{SENTENCES['bsd-grant']}:",
        *numbered_clauses,
    ]
    text = "\n\n".join(
        textwrap.fill(paragraph, 60, replace_whitespace=False)
        for paragraph in paragraphs
    )
    return text.replace("the copyright holder", "Example Widgets")


def test_detects_declared_licenses_and_categories(spark):
    grant = SENTENCES["mit-grant"]
    notice = SENTENCES["mit-keep-notice"]
    cases = {
        APACHE_HEADER: (["Apache-2.0"], "permissive"),
        GPL_HEADER: (["GPL-3.0-or-later"], "copyleft"),
        bsd("bsd-source", "bsd-binary"): (["BSD-2-Clause"], "permissive"),
        bsd("bsd-source", "bsd-binary", "bsd-no-endorsement"): (
            ["BSD-3-Clause"],
            "permissive",
        ),
        bsd("bsd-binary", "bsd-source"): (["All-Rights-Reserved"], "reserved"),
        f"{grant}: One. Two. {notice}.": (["MIT"], "permissive"),
        f"{grant}: One. Two. Three. {notice}.": ([], "none"),
        f"{notice}. {grant}.": ([], "none"),
        "// SPDX-License-Identifier: GPL-2.0-or-later\nint main;": (
            ["GPL-2.0-or-later"],
            "copyleft",
        ),
        "no full stop\nRELEASED under the  MIT licence\nmore": (["MIT"], "permissive"),
        "Distributed under GPLv3. Licensed under CC BY-NC 4.0. Released under GPL v3.": (
            ["GPL-3.0", "CC-BY-NC-4.0"],
            "restricted",
        ),
        f"{generate_text(0, 20_000)}\nThis work is licensed under a Creative Commons Attribution 4.0 International License.": (
            ["CC-BY-4.0"],
            "permissive",
        ),
        "This is not licensed under the MIT License. We compared the Apache License, Version 2.0.": (
            [],
            "none",
        ),
        "Licensed under the Apache License, Version 9.0.": (["unknown"], "unknown"),
    }
    actual = scan_licenses(documents(spark, enumerate(cases))).collect()
    assert [(row.licenses, row.license_category) for row in actual] == list(
        cases.values()
    )


# Common source file notices, mapped to the licenses they grant.
EXPECTED_LICENSES_BY_NOTICE = {
    "// SPDX-License-Identifier: MIT OR Apache-2.0": ["MIT", "Apache-2.0"],
    "/* SPDX-License-Identifier: GPL-2.0 WITH Linux-syscall-note */": ["GPL-2.0"],
    "# SPDX-License-Identifier: (LGPL-2.1+ AND Made-Up-1.0) OR EPL-2.0": [
        "LGPL-2.1-or-later",
        "unknown",
        "EPL-2.0",
    ],
    "SPDX-License-Identifier: GPL-3.0-only": ["GPL-3.0-only"],
    "License: MIT": ["MIT"],
    " * License: GPL v2 or later": ["GPL-2.0-or-later"],
    '  "license": "ISC",': ["ISC"],
    "Widgets is free software; you can redistribute it and/or modify\n * it under the terms of the GNU General Public "
    "License version 2 as\n * published by the Free Software Foundation.": [
        "GPL-2.0-only"
    ],
    'Example Widgets licenses this file to You under the Apache License, Version 2.0 (the "License"); you may not '
    "use this file except in compliance with the License.": ["Apache-2.0"],
    "Use of this source code is governed by a BSD-style\n// license that can be found in the LICENSE file.": [
        "BSD"
    ],
    "This Source Code Form is subject to the terms of the Mozilla Public\n * License, v. 2.0.": [
        "MPL-2.0"
    ],
    "Dual licensed under the MIT and GPL licenses.": ["MIT", "GPL"],
    "GNU GENERAL PUBLIC LICENSE\n   Version 3, 29 June 2007": ["GPL-3.0"],
    "Distributed under the Example Widgets Community License.": ["unknown"],
    'Software distributed under the License is distributed on an "AS IS" BASIS.': [],
    "The prisoners were released under guard.": [],
}


def test_detects_notices_with_variable_parts(spark):
    actual = scan_licenses(
        documents(spark, enumerate(EXPECTED_LICENSES_BY_NOTICE))
    ).collect()
    assert {row.text: row.licenses for row in actual} == EXPECTED_LICENSES_BY_NOTICE


def brute_force_rule_matches(sentence_ids: list, rules, max_gap: int = 2) -> list[str]:
    """Return matching rule names, trying the rules in order at each sentence. None marks an unknown sentence."""

    def find_match_end(pattern, pos: int, has_started: bool):
        if not pattern:
            return pos
        for skip in range(max_gap + 1 if has_started else 1):
            if sentence_ids[pos : pos + skip + 1] == [None] * skip + [
                pattern[0].removesuffix("?")
            ]:
                if end := find_match_end(pattern[1:], pos + skip + 1, True):
                    return end
        return pattern[0].endswith("?") and find_match_end(
            pattern[1:], pos, has_started
        )

    matched_rules, pos = [], 0
    while pos < len(sentence_ids):
        matches = (
            (rule.name, end)
            for rule in rules
            if (end := find_match_end(rule.sentences, pos, False))
        )
        name, pos = next(matches, (None, pos + 1))
        matched_rules += filter(None, [name])
    return matched_rules


def test_rule_matches_agree_with_brute_force_on_generated_texts(spark):
    rng = random.Random(0)
    known_sentences = {
        name: (f"{wording}.", [name]) for name, wording in SENTENCES.items()
    }
    notices = [
        (text, [f"{spdx}-notice" for spdx in spdx_ids] or [None])
        for text, spdx_ids in EXPECTED_LICENSES_BY_NOTICE.items()
    ]
    sequences = [
        [known_sentences[name] for name in SENTENCES if name.startswith(prefix)]
        for prefix in ("bsd", "mit", "rights")
    ] * 4
    sequences += [[sentence] for sentence in (*known_sentences.values(), *notices)]
    samples = []
    for _ in range(300):
        selected = (
            sentence
            for sequence in rng.choices(sequences, k=4)
            for sentence in sequence
            if rng.random() < 0.9
        )
        samples.append(
            [
                entry
                for sentence in selected
                for entry in [
                    sentence,
                    *[("Filler.", [None])] * rng.choice([0, 0, 2, 3]),
                ]
            ]
        )
    actual = scan_licenses(
        documents(
            spark,
            enumerate("\n\n".join(text for text, _ in sample) for sample in samples),
        )
    ).collect()
    rules = build_standard_catalog().rules
    assert [row.license_rules for row in actual] == [
        brute_force_rule_matches(sum((ids for _, ids in sample), []), rules)
        for sample in samples
    ]


def test_every_catalog_variant_maps_to_its_sentence_id(spark):
    rows = [
        (name, f"{variant}.")
        for name, variants in build_standard_catalog().sentences.items()
        for variant in variants
    ]
    actual = scan_licenses(
        spark.createDataFrame(rows, "name string, text string")
    ).collect()
    assert [row.sentence_ids for row in actual] == [[name] for name, _ in rows]


def test_custom_catalog_uses_first_matching_rule(spark):
    rules = [
        LicenseRule("both", "Strict", ["look", "touch"]),
        LicenseRule("one", "Lax", ["look"]),
    ]
    sentences = {"look": ["You may look"], "touch": ["Never touch"]}
    catalog = LicenseCatalog(sentences, rules, {"open": ["Lax"], "closed": ["Strict"]})
    docs = documents(spark, [(1, "You may look. Never touch! You may look.")])
    assert collect_multiset(
        scan_licenses(docs, catalog), "license_rules", "license_category"
    ) == {(("both", "one"), "closed"): 1}


def test_edge_case_rows_have_no_license_and_plan_has_no_python_udf_or_shuffle(odd_docs):
    result = scan_licenses(odd_docs.selectExpr("*", "1 AS Licenses"))
    assert collect_multiset(result, "licenses", "license_category") == Counter(
        {((), "none"): len(EDGE_CASE_ROWS)}
    )
    assert_preserves_input(result, odd_docs)
    plan = result._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan and "EvalPython" not in plan
