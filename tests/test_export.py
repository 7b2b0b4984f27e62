"""CSV export: minimal quoting in the file bytes and an exact round trip."""

from __future__ import annotations

import glob
import os

from carepulse.operators.export import export_csv, read_csv

# Made-up practice names covering every quoting case.
ROWS = [
    (1, "hello", 1.5),
    (2, "a,b", 2.0),
    (3, 'say "hi"', 3.25),
    (4, "line\nbreak", 4.0),
    (5, "  padded  ", -1.0),
    (6, "Clínica São José", 0.0),
    (7, None, None),
    (8, "#hash 'single'", 1e7),
]


def test_minimal_quoting_and_round_trip(spark, tmp_path):
    df = spark.createDataFrame(ROWS, "id long, name string, amount double").coalesce(1)
    path = export_csv(df, str(tmp_path / "out"))
    files = glob.glob(os.path.join(path, "*.csv"))
    assert len(files) == 1
    text = open(files[0], encoding="utf-8").read()
    lines = text.split("\n")
    assert lines[0] == "id,name,amount"
    assert "1,hello,1.5" in lines
    assert '2,"a,b",2.0' in lines
    assert '3,"say ""hi""",3.25' in lines
    assert '4,"line' in lines and 'break",4.0' in lines
    assert "5,  padded  ,-1.0" in lines
    assert "6,Clínica São José,0.0" in lines
    assert "7,," in lines
    assert "8,#hash 'single',1.0E7" in lines
    back = sorted(tuple(r) for r in read_csv(spark, path, df.schema).collect())
    assert back == sorted(ROWS)


def test_one_header_per_file(spark, tmp_path):
    df = spark.createDataFrame(ROWS, "id long, name string, amount double").repartition(3)
    path = export_csv(df, str(tmp_path / "parts"))
    files = glob.glob(os.path.join(path, "*.csv"))
    for f in files:
        assert open(f, encoding="utf-8").read().count("id,name,amount") == 1
    assert read_csv(spark, path, df.schema).count() == len(ROWS)
