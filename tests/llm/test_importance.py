"""Importance resampling against a plain version, and CRCs against zlib."""

from __future__ import annotations

import hashlib
import math
import random
import re
import zlib
from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from carepulse.llm import importance


def features(text: str | None) -> list[str]:
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda c: c[0].lower(), text or ""))
    return words + [f"{a} {b}" for a, b in zip(words, words[1:], strict=False)]


def test_crcs_of_spans_equal_zlib():
    dice = random.Random(8)
    data = np.frombuffer(dice.randbytes(60_000), np.uint8)
    cuts = sorted(dice.sample(range(60_000), 700))
    spans = [(a, b) for a, b in zip(cuts[::2], cuts[1::2], strict=True)] + [(59_999, 60_000)]
    starts, ends = np.array(spans).T
    assert importance.span_crcs(data, starts, ends).tolist() == [zlib.crc32(data[a:b].tobytes()) for a, b in spans]


def made_up_texts() -> dict[int, str | None]:
    dice = random.Random(9)
    words = [f"w{i}" for i in range(60)] + ["É", "Straße", "WORD-two", "x" * 70, "y" * 300]
    texts: dict[int, str | None] = {i: dice.choice([" ", ", "]).join(dice.choices(words, k=dice.randint(0, 60))) for i in range(200)}
    return texts | {300: None, 301: "", 302: "...", 303: texts[7], 304: texts[7], -5: "z" * 100_000 + " end", 305: "one"}


def test_draw_matches_a_plain_version(spark):
    texts = made_up_texts()
    target = ["w1 w2 w3 " * 20, None, "É w5", ""]
    documents = spark.createDataFrame([(i, t, 1, 2) for i, t in texts.items()], "doc_id bigint, text string, row int, score int")
    targets = spark.createDataFrame([(t,) for t in target], "text string")
    got = {r.doc_id: r for r in importance.importance_report(documents, targets).collect()}

    def counted(all_texts):
        return Counter(zlib.crc32(f.encode()) % 10_000 for t in all_texts for f in features(t))

    s, t = counted(texts.values()), counted(target)
    all_s, all_t = sum(s.values()), sum(t.values())
    expected, long_enough = {}, []
    for i, text in texts.items():
        found = features(text)
        buckets = [zlib.crc32(f.encode()) % 10_000 for f in found]
        gains = [math.floor(1000 * math.log((t[b] + 1) * (all_s + 10_000) / ((s[b] + 1) * (all_t + 10_000)))) for b in buckets]
        weight = sum(gains) // len(gains) if gains else 0
        h = int(hashlib.sha256(f"7:{i}".encode()).hexdigest()[:8], 16)
        expected[i] = (len(found), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296))))
        if len(found) >= 39:  # 20 words and their 19 pairs
            long_enough.append(i)
    order = sorted(long_enough, key=lambda i: (-expected[i][2], i))[: 25 * len(long_enough) // 100]
    ranks = {i: n + 1 for n, i in enumerate(order)}
    assert {i: tuple(r)[1:] for i, r in got.items()} == {i: (*e, ranks.get(i)) for i, e in expected.items()}

    drawn = importance.drawn_documents(documents, targets)
    assert drawn.columns == documents.columns and sorted(r.doc_id for r in drawn.collect()) == sorted(order)


def test_empty_tables_and_missing_ids(spark):
    rows = [(None, "a b " * 20), (None, "a b " * 20), (1, "a b " * 20), (1, "a b " * 20)]
    documents = spark.createDataFrame(rows, "doc_id bigint, text string")
    got = importance.importance_report(documents, documents.limit(0)).collect()
    assert len(got) == 4 and [r["rank"] for r in got if r["rank"]] == [1]
    assert importance.importance_report(documents.limit(0), documents).count() == 0
    short = documents.withColumn("text", F.lit("too short"))
    assert [r["rank"] for r in importance.importance_report(short, documents).collect()] == [None] * 4
