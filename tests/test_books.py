"""Books and merges: idempotent snapshot merge, the refresh job and the CSV round trip."""

from __future__ import annotations

from pyspark.sql import functions as F

from carepulse.operators.tasks import STATE_COLUMNS, snapshot_merge
from carepulse.plans import leads, portfolio
from carepulse.sources import read_table


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_merging_the_same_events_twice_changes_nothing(spark, odd_dir):
    tasks = read_table(spark, odd_dir, "tasks")
    events = read_table(spark, odd_dir, "task_events")
    once = snapshot_merge(tasks, events)
    twice = snapshot_merge(once, events)
    assert _rows(once.select(*STATE_COLUMNS)) == _rows(twice.select(*STATE_COLUMNS))
    assert once.count() == tasks.count()


def test_refresh_reports_rows_written(spark, small_dir):
    out = {r.output: r.n_rows for r in portfolio.score_all_books(spark, small_dir).collect()}
    assert set(out) == {name for name, _ in portfolio.BOOK_JOBS}
    assert out["lead_deal_book"] == read_table(spark, small_dir, "practice_leads").count()
    assert out["task_snapshot_merge"] == read_table(spark, small_dir, "tasks").count()
    assert out["state_expansion_board"] == read_table(spark, small_dir, "state_ratings").count()
    again = {r.output: r.n_rows for r in portfolio.score_all_books(spark, small_dir).collect()}
    assert again == out


def test_lead_book_csv_round_trip(spark, odd_dir):
    back = leads.lead_book_csv_export(spark, odd_dir)
    book = leads.lead_book(spark, odd_dir).select(*leads.CSV_COLUMNS)
    # CSV cannot tell empty text from null: both come back as null.
    blank_as_null = [F.when(F.col(c) == "", None).otherwise(F.col(c)).alias(c) if t == "string" else F.col(c)
                     for c, t in book.dtypes]
    assert _rows(back) == _rows(book.select(*blank_as_null))
