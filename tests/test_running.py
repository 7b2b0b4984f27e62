"""Running totals across ranges equal plain running totals, hot and null keys included."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from carepulse.operators.running import with_rank, with_running


def test_running_totals_equal_a_plain_loop(spark):
    dice = random.Random(3)
    rows = [(dice.choice(["a", "a", "a", "b", None]), i, dice.choice([None, 1, 2, 5])) for i in range(2000)]
    df = spark.createDataFrame(dice.sample(rows, len(rows)), "k string, i int, v int")
    got = with_running(df, ["i"], {"total": ("sum", F.col("v")), "top": ("max", F.struct("v", "i")), "low": ("min", F.col("v"))}, ["k"], {"last": ("max", F.col("i"))})
    assert got.columns == ["k", "i", "v", "total", "top", "low", "last"]
    seen: dict = {}
    expected = []
    for k, i, v in rows:
        old = seen.get(k, [])
        seen[k] = old + [(v, i)]
        known = [x for x, _ in seen[k] if x is not None]
        top = max(seen[k], key=lambda x: (x[0] is not None, x[0] or 0, x[1]))
        expected.append((k, i, v, sum(known) if known else None, top, min(known, default=None), old[-1][1] if old else None))
    assert sorted(map(tuple, got.collect()), key=lambda r: r[1]) == expected


def test_ranks_run_over_the_whole_table(spark):
    df = spark.range(5000).withColumn("x", F.hash("id"))
    got = with_rank(df, [F.desc("x"), "id"]).orderBy("rank").collect()
    assert [r["rank"] for r in got] == list(range(1, 5001))
    assert [r.id for r in got] == [r.id for r in sorted(got, key=lambda r: (-r.x, r.id))]
    assert with_rank(df.limit(0), ["id"]).count() == 0
