"""Readers, table locations and report-date settings."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from carepulse.functions.dates import AS_OF_CONF, resolve_as_of, resolve_cutoff
from carepulse.sources import SCHEMAS, read_table, stored_table, table_location, warehouse, write_table


def test_tables_read_with_declared_schemas(spark, small_dir):
    for name, schema in SCHEMAS.items():
        df = read_table(spark, small_dir, name)
        assert [f.name for f in df.schema] == [f.name for f in schema]
        assert [f.dataType for f in df.schema] == [f.dataType for f in schema]
    with pytest.raises(KeyError):
        read_table(spark, small_dir, "no_such_table")


def test_tables_of_different_sources_are_kept_apart(spark):
    a = table_location(spark, "lead_deal_book", "/data/a")
    b = table_location(spark, "lead_deal_book", "/data/b")
    assert a != b and a.startswith(warehouse(spark)) and b.startswith(warehouse(spark))
    assert table_location(spark, "lead_deal_book", "/data/a") == a


def test_report_date_resolution(spark):
    assert resolve_as_of(spark, "2025-03-04") == dt.date(2025, 3, 4)
    assert resolve_as_of(spark, dt.datetime(2025, 3, 4, 23, 59)) == dt.date(2025, 3, 4)
    spark.conf.set(AS_OF_CONF, "2024-06-15")
    try:
        assert resolve_as_of(spark) == dt.date(2024, 6, 15)
        assert resolve_cutoff(spark) == dt.datetime(2024, 6, 15, tzinfo=dt.timezone.utc)
    finally:
        spark.conf.unset(AS_OF_CONF)
    assert resolve_as_of(spark) == dt.datetime.now(dt.timezone.utc).date()
    assert resolve_cutoff(spark, "2025-01-02T03:04:05").hour == 3


def test_a_failed_write_leaves_the_last_table(spark):
    location = table_location(spark, "failing")
    with pytest.raises(Exception, match="PATH_NOT_FOUND"):
        stored_table(spark, location)
    before = write_table(spark.range(3), "failing")
    halfway = spark.range(100).select(F.when(F.col("id") < 99, F.col("id")).otherwise(F.raise_error(F.lit("lost"))).alias("id"))
    with pytest.raises(Exception, match="lost"):
        write_table(halfway, "failing")
    assert stored_table(spark, location).count() == 3
    write_table(spark.range(5), "failing")
    assert (stored_table(spark, location).count(), before.count()) == (5, 3)


def test_a_reload_replaces_its_days_only(spark):
    def load(*rows):
        days = spark.createDataFrame(rows, "spend double, day int")
        return sorted(map(tuple, write_table(days, "reloaded", ["day"], replace_partitions=True).collect()))

    assert load((1.0, 1), (2.0, 1), (3.0, 2)) == [(1.0, 1), (2.0, 1), (3.0, 2)]
    assert load((4.0, 1), (5.0, 3)) == [(3.0, 2), (4.0, 1), (5.0, 3)]
    assert load((6.0, 3)) == [(3.0, 2), (4.0, 1), (6.0, 3)]
