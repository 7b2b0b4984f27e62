"""Cases at the edge of a rule: halves in percent text and empty names."""

from __future__ import annotations

from pyspark.sql import functions as F

from carepulse.functions.text import pct_display
from carepulse.operators.sketches import distinct_count


def test_percent_text_rounds_halves_away_from_zero(spark):
    values = spark.createDataFrame([(0.1235,), (0.2875,), (-0.1235,), (12.25,), (None,)], "v double")
    texts = [r[0] for r in values.select(pct_display(F.col("v"))).collect()]
    assert texts[:4] == ["12.4%", "28.8%", "-12.4%", "12.3%"]


def test_an_empty_name_counts_as_a_name(spark):
    names = spark.createDataFrame([("",), ("a",), ("a",), (None,)], "actor string")
    assert names.agg(distinct_count("actor")).first()[0] == 2
