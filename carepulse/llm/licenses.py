"""Find out under which licences a text stands.

One Aho-Corasick pass over the words of a text finds notice phrases ("all rights reserved")
and identifier tags (SPDX-License-Identifier). The expression behind a tag, such as
``(MIT OR Apache-2.0) AND GPL-2.0-only WITH Classpath-exception-2.0``, is parsed with the
shunting-yard algorithm.
"""

from __future__ import annotations

import re

import ahocorasick
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Phrases, as lower-case words, and the licences that they name.
PHRASES = {
    "cc by": "cc-by",
    "general public license": "gpl",
    "all rights reserved": "reserved",
}
FURTHER_PHRASES = {
    "affero general public license": "agpl",
    "apache license": "apache",
    "bsd license": "bsd",
    "cc by nc": "cc-by-nc",
    "cc by nd": "cc-by-nd",
    "cc by sa": "cc-by-sa",
    "creative commons attribution": "cc-by",
    "creative commons zero": "cc0",
    "lesser general public license": "lgpl",
    "mit license": "mit",
    "mozilla public license": "mpl",
    "public domain": "public-domain",
}

# How much a licence restricts reuse, by the longest beginning of its name that fits: 0 for
# none, 0.2 attribution, 0.5 changed files stay open, 0.7 the whole work stays open, 0.9 no
# business use or no changes, 1 no reuse.
RESTRICTIONS = {
    "0bsd": 0.0,
    "agpl": 0.7,
    "apache": 0.2,
    "bsd": 0.2,
    "cc-by": 0.2,
    "cc-by-nc": 0.9,
    "cc-by-nd": 0.9,
    "cc-by-sa": 0.7,
    "cc0": 0.0,
    "epl": 0.5,
    "gpl": 0.7,
    "isc": 0.2,
    "lgpl": 0.5,
    "mit": 0.2,
    "mpl": 0.5,
    "public-domain": 0.0,
    "reserved": 1.0,
    "unlicense": 0.0,
    "zlib": 0.2,
}
# An exception ("with") lets a work be linked with others, so it restricts no more than this.
WITH_EXCEPTION = 0.5

_TAG = "spdx license identifier"
_TAGGED = re.compile(r"spdx-license-identifier:[ \t]*([A-Za-z0-9.+\-() \t]+)", re.ASCII | re.IGNORECASE)
_TOKEN = re.compile(r"[()]|[A-Za-z0-9.+\-]+")
_BINDING = {"or": 1, "and": 2, "with": 3}

# Maps A-Z to a-z, and all bytes that end a word to a space. Bytes from 0x80 on belong to words.
_WORD_BYTES = bytes(
    b + 32 if 0x41 <= b <= 0x5A else b if 0x30 <= b <= 0x39 or 0x61 <= b <= 0x7A or b >= 0x80 else 0x20 for b in range(256)
)

_FOUND = pa.struct(
    {
        "n_words": pa.int64(),
        "notices": pa.list_(
            pa.struct({"phrase": pa.string(), "places": pa.int64(), "first_word": pa.int64(), "last_word": pa.int64()})
        ),
        "expressions": pa.list_(pa.string()),
        "labels": pa.list_(pa.string()),
        "restriction": pa.float64(),
    }
)


def restriction(name: str) -> float:
    """How much a licence restricts reuse, from 0 to 1; an unknown one allows nothing."""
    fitting = [known for known in RESTRICTIONS if name.startswith(known)]
    return RESTRICTIONS[max(fitting, key=len)] if fitting else 1.0


def evaluate(expression: str) -> tuple[float, list[str]]:
    """How much a licence expression restricts reuse, and the licences it names.

    "or" leaves the choice, so the freer side counts; with "and" the stricter one does. "with"
    binds tighter than "and", and that tighter than "or". The expression ends at a word that
    cannot follow; operators without a right side and unmatched parentheses are passed over.
    """
    values: list[float] = []
    waiting: list[str] = []
    names: list[str] = []

    def apply(operator: str) -> None:
        right, left = values.pop(), values.pop()
        values.append({"or": min(left, right), "and": max(left, right), "with": min(left, WITH_EXCEPTION)}[operator])

    want_licence = True
    for token in _TOKEN.findall(expression.lower()):
        if token == "(" and want_licence:
            waiting.append(token)
        elif token == ")" and not want_licence:
            while waiting and waiting[-1] != "(":
                apply(waiting.pop())
            if waiting:
                waiting.pop()
        elif token in _BINDING and not want_licence:
            while waiting and _BINDING.get(waiting[-1], 0) >= _BINDING[token]:
                apply(waiting.pop())
            waiting.append(token)
            want_licence = True
        elif token not in _BINDING and token not in "()" and want_licence:
            if waiting[-1:] != ["with"]:
                names.append(token)
            values.append(restriction(token))
            want_licence = False
        else:
            break
    if want_licence:
        while waiting and waiting[-1] == "(":
            waiting.pop()
        if waiting:
            waiting.pop()
    for operator in reversed(waiting):
        if operator != "(":
            apply(operator)
    return (values[0] if values else 0.0), names


def _automaton(phrases: dict[str, str]) -> ahocorasick.Automaton:
    machine = ahocorasick.Automaton()
    for phrase in [*phrases, _TAG]:
        machine.add_word(f" {phrase} ", phrase)
    machine.make_automaton()
    return machine


def _scan(text: str, phrases: dict[str, str], machine: ahocorasick.Automaton) -> dict:
    words = b" ".join(text.encode().translate(_WORD_BYTES).split()).decode("latin-1")
    n_words = words.count(" ") + 1 if words else 0
    words = f" {words} "
    places: dict[str, list[int]] = {}
    spans = []
    tagged = False
    at = word = 0
    for end, phrase in machine.iter(words):
        if phrase == _TAG:
            tagged = True
            continue
        start = end - len(phrase) - 1
        # Matches come in order of their ends, so a start may lie a little before the last one.
        word += words.count(" ", at, start) if start >= at else -words.count(" ", start, at)
        at = start
        found = places.setdefault(phrase, [0, word, word])
        found[0] += 1
        found[1], found[2] = min(found[1], word), max(found[2], word)
        spans.append((start, -end, phrase))

    # A phrase within a longer one ("lesser general public license") sets no terms of its own.
    terms = [0.0]
    reached = -1
    for _, end, phrase in sorted(spans):
        if -end > reached:
            terms.append(restriction(phrases[phrase]))
            reached = -end
    labels = {phrases[phrase] for phrase in places}
    expressions = [e.strip() for e in _TAGGED.findall(text)] if tagged else []
    for expression in expressions:
        strictness, names = evaluate(expression)
        terms.append(strictness)
        labels.update(names)
    return {
        "n_words": n_words,
        "notices": [{"phrase": p, "places": n, "first_word": a, "last_word": b} for p, (n, a, b) in places.items()],
        "expressions": expressions,
        "labels": sorted(labels),
        "restriction": max(terms),
    }


def with_licenses(documents: DataFrame, phrases: dict[str, str] | None = None) -> DataFrame:
    """Append what each text says about its licence, as a struct `licenses`.

    It holds n_words (runs of ASCII letters and digits and of any other characters than ASCII),
    notices (each phrase found, with its number of places and first and last word, from 0),
    expressions (behind identifier tags, as written), labels (the licences of both, sorted) and
    restriction (of the strictest, 0 to 1; 0 if there is none). Null and empty texts have no
    words and no licence. A column named `licenses` is replaced.
    """
    phrases = phrases or PHRASES | FURTHER_PHRASES
    kind = (
        "struct<n_words:bigint,notices:array<struct<phrase:string,places:bigint,first_word:bigint,last_word:bigint>>,"
        "expressions:array<string>,labels:array<string>,restriction:double>"
    )

    @F.arrow_udf(kind)
    def scan(texts: pa.Array) -> pa.Array:
        machine = _automaton(phrases)
        return pa.array([_scan(text.as_py() or "", phrases, machine) for text in texts], _FOUND)

    return documents.withColumn("licenses", scan("text"))


def license_report(documents: DataFrame) -> DataFrame:
    """Per document: places of the three main notices, all licences named, and how much the
    strictest restricts reuse (`score`)."""
    found = with_licenses(documents.select("doc_id", "text")).select("doc_id", "licenses.*")
    main = F.filter("notices", lambda notice: notice["phrase"].isin(*PHRASES))
    label = F.create_map(*[F.lit(part) for item in PHRASES.items() for part in item])

    def of(field: str) -> Column:
        return F.transform("main", lambda notice: notice[field])

    return found.withColumn("main", main).select(
        "doc_id",
        "n_words",
        F.aggregate(of("places"), F.lit(0).cast("long"), lambda total, n: total + n).alias("n_base"),
        F.array_min(of("first_word")).alias("first_word"),
        F.array_max(of("last_word")).alias("last_word"),
        F.array_join(F.array_sort(F.transform(of("phrase"), lambda phrase: label[phrase])), ",").alias("base_labels"),
        F.array_join("labels", ",").alias("labels"),
        F.col("restriction").alias("score"),
        "expressions",
    )
