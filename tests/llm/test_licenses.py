"""Licence scans against a plain word search, and licence expressions worked by hand."""

from __future__ import annotations

import random
import re

import pytest

from carepulse.llm import licenses

MAIN = {("cc", "by"): "cc-by", ("general", "public", "license"): "gpl", ("all", "rights", "reserved"): "reserved"}


def made_up_notices() -> dict[int, str | None]:
    dice = random.Random(4)
    parts = ["cc", "by", "CC-BY", "nc", "general", "public", "license", "All Rights", "reserved", "all", "rights", "\n", "É", "(c)", "lesser"]
    texts: dict[int, str | None] = {i: dice.choice([" ", "--"]).join(dice.choices(parts, k=dice.randint(0, 60))) for i in range(150)}
    return texts | {200: None, 201: "", 202: "...", 203: "cc by cc by", 204: "accc by", 205: "cc byé", 206: "x " * 200_000 + "cc by"}


def test_notices_match_a_word_search(spark):
    texts = made_up_notices()
    rows = [(i, t, "old", 1) for i, t in texts.items()] + [(203, texts[203], "old", 1)]
    df = spark.createDataFrame(rows, "doc_id bigint, text string, licenses string, main int")
    got = licenses.license_report(df).collect()
    assert len(got) == len(rows)
    for r in got:
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda c: c[0].lower(), texts[r.doc_id] or ""))
        found = [(k, label) for phrase, label in MAIN.items() for k in range(len(words)) if tuple(words[k : k + len(phrase)]) == phrase]
        starts = [k for k, _ in found]
        base = sorted({label for _, label in found})
        assert (r.n_words, r.n_base, r.first_word, r.last_word) == (len(words), len(found), min(starts, default=None), max(starts, default=None))
        assert r.base_labels == ",".join(base) and set(base) <= set(r["labels"].split(",")) | {""} and 0 <= r.score <= 1
    assert licenses.license_report(df.limit(0)).count() == 0


@pytest.mark.parametrize(
    "expression, strictness, names",
    [
        ("MIT", 0.2, ["mit"]),
        ("MIT OR GPL-3.0-only AND MPL-2.0", 0.2, ["mit", "gpl-3.0-only", "mpl-2.0"]),
        ("(MIT or GPL-3.0-only) and MPL-2.0", 0.5, ["mit", "gpl-3.0-only", "mpl-2.0"]),
        ("GPL-2.0-only WITH Classpath-exception-2.0 AND MIT", 0.5, ["gpl-2.0-only", "mit"]),
        ("CC-BY-NC-4.0 AND (CC0-1.0", 0.9, ["cc-by-nc-4.0", "cc0-1.0"]),
        ("MIT AND", 0.2, ["mit"]),
        ("MIT AND (", 0.2, ["mit"]),
        ("MIT) OR Own-Terms", 0.2, ["mit", "own-terms"]),
        ("Own-Terms and more words", 1.0, ["own-terms", "more"]),
        ("AND MIT", 0.0, []),
        ("()", 0.0, []),
    ],
)
def test_expressions(expression, strictness, names):
    assert licenses.evaluate(expression) == (strictness, names)


def test_tags_and_longer_notices_set_the_terms(spark):
    texts = [
        "// SPDX-License-Identifier: MIT OR Apache-2.0\ncode",
        "/* spdx-license-identifier: GPL-2.0-only */ All rights reserved.",
        "GNU Lesser General Public License",
        "nothing here",
    ]
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    got = [(r["labels"], r.score, r.expressions) for r in licenses.license_report(df).orderBy("doc_id").collect()]
    assert got == [
        ("apache-2.0,mit", 0.2, ["MIT OR Apache-2.0"]),
        ("gpl-2.0-only,reserved", 1.0, ["GPL-2.0-only"]),
        ("gpl,lgpl", 0.5, []),
        ("", 0.0, []),
    ]
