import random
import re
from functools import cache
from itertools import pairwise

import pytest

from matinee.llm import queries
from matinee.llm.corpus import read_table
from matinee.llm.license_scan import scan_licenses
from matinee.llm.license_templates import default_templates, read_templates
from tests.llm.support import (
    documents,
    preserves_conflicting_columns,
    prose,
    add_conflicting_columns,
)
from tests.support import records, collect_sorted_tuples

FULL_LICENSE_TEXTS = dict(default_templates()[:6])
LICENSE_NOTICES = {
    "This work is licensed under the GNU General Public License, version 3.": "GPL-3.0",
    "Licensed under the Apache License, Version 2.0.": "Apache-2.0",
    "Licensed under CC BY-NC 4.0.": "CC-BY-NC-4.0",
    "Released under the MIT License.": "MIT",
    "All rights reserved.": "LicenseRef-All-Rights-Reserved",
}


def bigrams(text):
    words = re.findall(r"[^\W_]+", text.lower())
    return set(zip(words, words[1:]))


@cache
def naming(wording):
    return set().union(*map(bigrams, re.findall("«([^»]*)»", wording)))


def compute_best_window_score(text):
    """Return the best Dice score of any template-sized window matching both template ends."""
    words = re.findall(r"[^\W_]+", text.lower())
    scores = [0]
    text_bigrams = list(pairwise(words))
    for _, wording in default_templates():
        template = list(pairwise(re.findall(r"[^\W_]+", wording.lower())))
        template_set = set(template)
        edge_size = max(len(template) // 5, 1)
        for start in range(len(text_bigrams) - len(template) + 1):
            window = set(text_bigrams[start : start + len(template)])
            matches_ends = window & set(template[:edge_size]) and window & set(
                template[-edge_size:]
            )
            if matches_ends and naming(wording) <= window:
                scores.append(
                    2 * len(window & template_set) / (len(window) + len(template_set))
                )
    return max(scores)


def test_pruning_preserves_best_dice_score(spark):
    rng, texts = random.Random(1), {}
    for doc_id, (_, wording) in enumerate(
        default_templates() + list(FULL_LICENSE_TEXTS.items()) * 20
    ):
        noise_rate = rng.uniform(0, 0.2)
        words = re.findall(r"[^\W_]+", wording)
        mutated = (
            rng.choice(["", "x"]) if rng.random() < noise_rate else word
            for word in words
        )
        texts[doc_id] = " ".join(mutated)
    templates = [
        (bigrams(wording), naming(wording)) for _, wording in default_templates()
    ]
    actual = collect_sorted_tuples(
        scan_licenses(documents(spark, texts)), "doc_id", "dice"
    )
    assert 50 < sum(dice is None for _, dice in actual) < 250
    for doc_id, dice in actual:
        doc_bigrams = bigrams(texts[doc_id])
        candidates = [
            template for template, required in templates if required <= doc_bigrams
        ]
        best = max(
            (
                2 * len(doc_bigrams & c) / (len(doc_bigrams) + len(c))
                for c in candidates
            ),
            default=0,
        )
        if best < 0.8:
            best = compute_best_window_score(texts[doc_id])
        assert dice == (pytest.approx(best) if best >= 0.8 else None)


def test_detects_licenses_inside_longer_texts(spark):
    def as_comment(text):
        return " * " + text.replace("Software", "Library", 1).replace("\n", "\n * ")

    cases = [(name, as_comment(text)) for name, text in FULL_LICENSE_TEXTS.items()]
    cases += [
        (
            "GPL-2.0",
            "A tool. RELEASED UNDER THE GNU GENERAL PUBLIC LICENCE (VERSION 2). Have fun!",
        ),
        (
            "LGPL-3.0",
            "\n  GNU LESSER GENERAL PUBLIC LICENSE\n    Version 3, 29 June 2007\n",
        ),
        (None, "He was released under the bridge and lost his license."),
    ]
    texts = [f"{prose(600, 1)}\n{text}\n{prose(600, 2)}" for _, text in cases]
    rows = records(scan_licenses(documents(spark, enumerate(texts))).orderBy("doc_id"))
    assert [row["license"] for row in rows] == [name for name, _ in cases]
    assert [rows[0]["licenses"][0][field] for field in ("first_line", "last_line")] == [
        51,
        64,
    ]


def test_detects_licenses_within_line_or_sentence(spark):
    cases = [
        ([name], " ".join(text.split())) for name, text in FULL_LICENSE_TEXTS.items()
    ]
    cases += [([name], line.rstrip(".")) for line, name in LICENSE_NOTICES.items()]
    edited = " ".join(FULL_LICENSE_TEXTS["MIT"].replace("free of charge,", "").split())
    cases += [
        (
            ["LicenseRef-All-Rights-Reserved"],
            "Copyright 2020 Acme Inc, all rights reserved",
        ),
        (["MIT", "ISC"], f"{edited} and released under the ISC License"),
        ([], "this work is licensed under the terms of our contract"),
        ([], "as in the Eclipse Public License version 2.0"),
    ]
    texts = [
        f"{prose(120, 1)}\n{prose(300, 2, 300)} {t} {prose(300, 3, 300)}"
        for _, t in cases
    ]
    rows = records(scan_licenses(documents(spark, enumerate(texts))).orderBy("doc_id"))
    for row, (names, _) in zip(rows, cases, strict=True):
        actual = [
            (match["license"], match["first_line"], match["last_line"])
            for match in row["licenses"]
        ]
        assert actual == [(name, 10, 10) for name in names]


def test_unknown_license_or_version_is_not_misclassified(spark):
    cases = {
        "This project is licensed under the SSPL": None,
        "This work is licensed under the Eclipse Public License, Version 2.0": None,
        "This work is licensed under the Apache License, Version 1.1": None,
        "This work is licensed under the Mozilla Public License, Version 1.1": "MPL-1.1",
        "This work is licensed under CC BY-NC 3.0": None,
        "Licensed under a Creative Commons Attribution-ShareAlike 3.0 International License": None,
        "This software is released under the GNU General Public License, version 1": None,
    }
    texts = [
        fmt.format(notice) for fmt in ("{}", "Note that {} for now") for notice in cases
    ]
    actual = collect_sorted_tuples(
        scan_licenses(documents(spark, enumerate(texts))), "doc_id", "license"
    )
    assert actual == list(enumerate([*cases.values()] * 2))


def test_query_detects_all_notices_without_false_positives(spark, data_root):
    data_dir = str(data_root / "sf0.01")
    texts = collect_sorted_tuples(
        read_table(spark, data_dir, "documents"), "doc_id", "text"
    )
    expected = {
        i: {name for line, name in LICENSE_NOTICES.items() if line in text}
        for i, text in texts
    }
    actual = collect_sorted_tuples(
        queries.license_findings(spark, data_dir), "doc_id", "licenses.license"
    )
    assert {doc_id: set(names) for doc_id, names in actual} == expected


def test_custom_templates_and_tie_breaking(spark, tmp_path):
    for name, wording in {
        "A": "Do as you like.",
        "B": "do as you like",
        "C": "Free",
    }.items():
        (tmp_path / f"{name}.txt").write_text(wording)
    docs = documents(spark, {1: "Do as you like!", 2: "Free"})
    assert collect_sorted_tuples(
        scan_licenses(docs, read_templates(tmp_path)), "license"
    ) == [(None,), ("B",)]
    assert collect_sorted_tuples(scan_licenses(docs, []), "license") == [
        (None,),
        (None,),
    ]


def test_preserves_edge_case_rows(spark):
    notices = "\n".join(LICENSE_NOTICES)
    rows = [(1, None), (1, None), (2, ""), (3, "..."), (None, notices + "\n" + notices)]
    rows += [(4, f"{prose(100_000, 1)}\n{notices}")]
    actual = records(scan_licenses(add_conflicting_columns(documents(spark, rows))))
    assert sorted(len(row["licenses"]) for row in actual) == [0, 0, 0, 0, 5, 5]
    assert preserves_conflicting_columns(actual)
    assert records(scan_licenses(documents(spark, {}))) == []
