"""Neighbouring events across time buckets against a plain sort."""

from __future__ import annotations

import datetime as dt
import random

from carepulse.operators.sequence import with_neighbors


def test_neighbors_cross_bucket_boundaries(spark):
    rng = random.Random(7)
    base = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)
    rows = []
    for i in range(600):
        key = 1 if i % 3 else rng.randint(2, 6)  # key 1 is hot
        t = base + dt.timedelta(minutes=rng.randint(0, 60 * 24 * 3))
        rows.append((i, key, t))
    rows.append((1000, 1, rows[0][2]))  # a tie in time, broken by id
    df = spark.createDataFrame(rows, "id long, k long, t timestamp")
    got = {r.id: (r.prev.id if r.prev else None, r.next.id if r.next else None)
           for r in with_neighbors(df, "k", "t", "id", [], bucket_micros=3_600_000_000).collect()}
    expected = {}
    for key in {k for _, k, _ in rows}:
        seq = sorted((t, i) for i, k, t in rows if k == key)
        for j, (_, i) in enumerate(seq):
            expected[i] = (seq[j - 1][1] if j else None, seq[j + 1][1] if j + 1 < len(seq) else None)
    assert got == expected
