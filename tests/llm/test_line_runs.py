"""Lines are found in the runs of earlier calls, and a long text takes time in proportion."""

from __future__ import annotations

import time

from carepulse.llm.line_dedup import LineRuns, drop_repeated_lines

FOOTER = "a footer that every page repeats"


def texts(df):
    return {r.row.doc_id: r.row.text for r in df.collect()}


def test_a_later_call_finds_the_lines_of_earlier_ones(spark, tmp_path):
    folder = str(tmp_path / "it's runs")
    schema = "doc_id bigint, text string"
    first = spark.createDataFrame([(i, f"text {i}\n{FOOTER}") for i in range(1, 4)], schema)
    assert texts(drop_repeated_lines(first, runs=LineRuns(spark, folder))) == {1: "text 1", 2: "text 2", 3: f"text 3\n{FOOTER}"}
    # Opened again: document 3 keeps the line, so a larger doc_id loses it.
    second = spark.createDataFrame([(9, f"{FOOTER}\nnew"), (8, "a line that is seen only once or twice"), (None, FOOTER)], schema)
    kept = texts(drop_repeated_lines(second, runs=LineRuns(spark, folder)))
    assert kept == {9: "new", 8: "a line that is seen only once or twice", None: FOOTER}
    third = spark.createDataFrame([(i, "a line that is seen only once or twice") for i in (6, 7)], schema)
    assert texts(drop_repeated_lines(third, runs=LineRuns(spark, folder))) == {6: "", 7: ""}
    assert [level for level, _ in LineRuns(spark, folder).runs] == [1, 1, 1]  # of 12 batches


def test_runs_are_not_shuffled_for_a_batch(spark, tmp_path):
    runs = LineRuns(spark, str(tmp_path))
    lines = spark.range(1000).selectExpr("id as doc_id", "id as hash", "id as check", "true as first")
    runs.add(lines)
    runs.add(lines)
    plan = runs.repeated(lines, 2)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("SortMergeJoin") == 2 and plan.count("Exchange") == 1
    assert runs.repeated(lines, 2).count() == 1000 and runs.repeated(lines, 3).count() == 0


def test_time_grows_with_the_lines_of_a_text(spark):
    def seconds(n):
        text = "\n".join(f"line {i} of a very long text" for i in range(n))
        df = spark.createDataFrame([(i, text) for i in range(4)], "doc_id bigint, text string")
        start = time.time()
        assert sorted(len(t) for t in texts(drop_repeated_lines(df)).values()) == [0, 0, 0, len(text)]
        return time.time() - start

    seconds(1000)
    assert seconds(100_000) < 30
