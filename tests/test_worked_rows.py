"""Jobs and reports on a few small rows whose results were worked out by hand."""

from __future__ import annotations

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from carepulse.operators import aggregates, reports
from carepulse.operators.graph import latest_blockers
from carepulse.plans import audit, loans, mso, tasks, trials
from carepulse.plans.backtest import ranking_quality
from carepulse.plans.history import state_periods
from carepulse.sources import SCHEMAS, read_table, stored_table, table_location

D = dt.date


def utc(*args):
    return dt.datetime(*args, tzinfo=dt.timezone.utc)


@pytest.fixture
def folder(spark, tmp_path):
    """Write tables of rows given as dicts; columns left out are null."""

    def write(**tables):
        for name, rows in tables.items():
            schema = StructType([StructField(f.name, f.dataType) for f in SCHEMAS[name]])
            data = [tuple(row.get(c) for c in schema.names) for row in rows]
            spark.createDataFrame(data, schema).write.parquet(f"{tmp_path}/{name}.parquet")
        return str(tmp_path)

    return write


def rows(df):
    return sorted(map(tuple, df.collect()), key=str)


def test_overdue_trend_counts_the_last_day_and_open_tasks_only(spark, folder):
    work = [
        {"task_id": 1, "status": "Open", "due_date": D(2024, 1, 15), "updated_at": utc(2024, 1, 1)},
        {"task_id": 2, "status": "Closed", "due_date": D(2024, 1, 1), "updated_at": utc(2024, 1, 1)},
        {"task_id": 3, "status": None, "due_date": D(2024, 2, 29), "updated_at": utc(2024, 1, 1)},
    ]
    # Task 1 is done late on the last day of February.
    done = {"event_id": 1, "task_id": 1, "event_time": utc(2024, 2, 29, 23, 30), "event_type": "status_change", "new_status": "Complete"}
    got = tasks.task_overdue_trend(spark, folder(tasks=work, task_events=[done])).orderBy("month_end").limit(3).collect()
    assert [tuple(r) for r in got] == [(D(2024, 1, 31), 2, 1), (D(2024, 2, 29), 1, 0), (D(2024, 3, 31), 1, 1)]


def test_periods_of_a_task(spark, folder):
    work = [{"task_id": 1, "status": "b", "priority": "High", "updated_at": utc(2024, 1, 5)}]
    log = [
        (1, 1, utc(2024, 1, 1), "status_change", "a"),
        (1, 1, utc(2024, 1, 1), "status_change", "a"),  # delivered twice
        (2, 1, utc(2024, 1, 2), "status_change", "x"),
        (3, 1, utc(2024, 1, 2), "status_change", "a"),  # the larger id wins, so nothing changes
        (4, 1, utc(2024, 1, 3), "comment", None),
        (5, 1, utc(2024, 1, 5), "status_change", "overruled"),
        (6, 1, utc(2024, 1, 9), "status_change", None),
        (7, 2, utc(2024, 1, 1), "status_change", "unknown task"),
    ]
    events = [dict(zip(("event_id", "task_id", "event_time", "event_type", "new_status"), e, strict=True)) for e in log]
    data = folder(tasks=work, task_events=events)
    got = state_periods(read_table(spark, data, "tasks"), read_table(spark, data, "task_events"))
    got = got.select("task_id", F.unix_seconds("valid_from"), F.unix_seconds("valid_to"), "status", "priority")
    day = [int(utc(2024, 1, d).timestamp()) for d in range(1, 10)]
    assert rows(got) == [(1, day[0], day[4], "a", None), (1, day[4], day[8], "b", "High"), (1, day[8], None, None, "High")]


def test_last_period_is_the_merged_snapshot(spark, odd_dir):
    from carepulse.plans.history import task_history

    fields = ["task_id", "status", "priority", "due_date", "financial_impact"]
    last = task_history(spark, odd_dir).where("valid_to is null").select(*fields)
    merged = tasks.task_snapshot_merge(spark, odd_dir).select(*fields).distinct()
    assert last.exceptAll(merged).count() == merged.exceptAll(last).count() == 0


def test_latest_blocker_equals_a_walk_on_random_chains_and_cycles(spark):
    dice = random.Random(11)
    days = [None] + [D(2024, 1, d) for d in range(1, 20)]
    graph = {i: (dice.choice([None, i, *range(60), *range(60), 999]), dice.choice(days)) for i in range(60)}
    graph |= {i: (i + 1, D(2025, 1, 1) if i == 180 else None) for i in range(100, 200)}
    df = spark.createDataFrame([(i, *v) for i, v in graph.items()], "task_id bigint, depends_on bigint, due_date date")
    got = {r.task_id: (r.latest_due, r.blocking_task_id) for r in latest_blockers(df).collect()}
    for i, (first, _) in graph.items():
        seen, at = set(), first
        while at in graph and at not in seen:
            seen.add(at)
            at = graph[at][0]
        due = sorted((-graph[j][1].toordinal(), j) for j in seen if graph[j][1])
        assert got.get(i, (None, None)) == ((graph[due[0][1]][1], due[0][1]) if due else (None, None))


def test_ranking_quality_counts_all_pairs(spark):
    dice = random.Random(12)
    data = [(dice.choice("ab"), dice.choice([None, 0.0, 0.1, 0.5, 0.7]), dice.choice([True, False, None])) for _ in range(300)]
    data += [("only true", 1.0, True)]
    got = {r.predictor: r for r in ranking_quality(spark.createDataFrame(data, "predictor string, prediction double, outcome boolean")).collect()}
    for name in "ab":
        true = [p for n, p, o in data if n == name and o and p is not None]
        false = [p for n, p, o in data if n == name and o is False and p is not None]
        pairs = [1 if t > f else 0.5 if t == f else 0 for t in true for f in false]
        assert (got[name].n_true, got[name].n_false) == (len(true), len(false))
        assert got[name].auc == pytest.approx(sum(pairs) / len(pairs))
    assert tuple(got["only true"]) == ("only true", 1, 0, None)


def test_enrollment_forecast(spark, folder):
    start = {"start_date": D(2024, 1, 1), "enrollment_target": 30}
    studies = [{"trial_id": i, "enrolled": n, **start} for i, n in enumerate([15, 14, 31, None, 9])]
    plans = [{"trial_id": i, "counted_on": D(2024, 1, 11), "planned_end": D(2024, 1, 21)} for i in (0, 1, 3)]
    plans.append({"trial_id": 2, "counted_on": D(2024, 3, 1), "planned_end": D(2024, 2, 1)})
    got = trials.trial_enrollment_forecast(spark, folder(trials=studies, trial_plans=plans))
    assert rows(got) == [(0, 30.0, 0.0, False), (1, 28.0, 2.0, True), (2, 31.0, 0.0, False), (3, 0.0, 30.0, True), (4, None, None, None)]


def test_loan_maturity_without_broadcasting_schedules(spark, folder):
    """A small table of loans fans out to many months, which must not be collected for a join."""
    book = [
        {"loan_id": 1, "lender": "A", "principal": 800.0, "months": 8, "monthly_rate": 0.0, "originated_on": D(2024, 1, 31)},
        {"loan_id": 2, "lender": "A", "principal": 90.0, "months": 1, "originated_on": D(2024, 3, 1)},
    ]
    got = loans.loan_book_maturity(spark, folder(practice_loans=book))
    assert "Join" not in got._jdf.queryExecution().toString()
    assert rows(got) == [("A", D(2024, 3, 31), 2, 690.0), ("A", D(2024, 6, 30), 1, 300.0), ("A", D(2024, 9, 30), 0, 0.0)]


def test_loan_coverage(spark, folder):
    leads = [{"lead_id": 1, "estimated_ebitda": 2400.0, "estimated_revenue": 24000.0, "asking_price": 1000.0}, {"lead_id": 2}]
    book = [
        {"loan_id": 1, "lead_id": 1, "principal": 1200.0, "months": 12, "monthly_rate": 0.0},
        {"loan_id": 2, "lead_id": 1, "principal": 1000.0, "months": 1, "monthly_rate": 12.0},  # 12% a year
        {"loan_id": 3, "lead_id": 9, "principal": 5.0, "months": 1},
    ]
    (got,) = loans.lead_loan_coverage(spark, folder(practice_leads=leads, practice_loans=book)).collect()
    # Payments of 100 and 1010 a month; planned debt is 78% of the price.
    assert tuple(got) == pytest.approx((1, 2, 2200.0, 13320.0, 2400 / 13320, 4800 / 13320, 1420.0))


def test_recurring_revenue_by_month(spark, folder):
    book = [
        {"contract_id": 1, "signed_on": D(2024, 1, 31), "contract_term": 2, "fixed_monthly_fee": 100.0},
        {"contract_id": 2, "signed_on": D(2024, 2, 1), "contract_term": None, "fixed_monthly_fee": 0.1},
        {"contract_id": 3, "signed_on": D(2024, 5, 9), "contract_term": 1, "fixed_monthly_fee": 7.0},
    ]
    got = mso.mso_recurring_revenue(spark, folder(mso_contracts=book)).orderBy("month").collect()
    assert [tuple(r) for r in got] == [
        (D(2024, 1, 1), 1, 100.0, 100.0, 0.0),
        (D(2024, 2, 1), 2, 100.1, 0.1, 0.0),
        (D(2024, 3, 1), 0, 0.0, 0.0, 100.1),
        (D(2024, 4, 1), 0, 0.0, 0.0, 0.0),
        (D(2024, 5, 1), 1, 7.0, 7.0, 0.0),
    ]


def test_audit_lists_the_rows_to_correct(spark, folder):
    tables = {name: [] for name in ("markets", "trials", "research_sites", "task_events", "tasks", "trial_plans", "practice_loans")}
    tables["state_ratings"] = [{"state": "TX"}]
    tables["practice_leads"] = [{"lead_id": 5, "state": " tx", "medicare_pct": 45.0}, {"lead_id": 6, "state": ""}]
    tables["mso_contracts"] = [{"contract_id": 7, "state": "N/A", "mso_fee_pct": 1.0}]
    tables["tasks"] = [{"task_id": 1, "depends_on": 2}, {"task_id": 3, "depends_on": 1}]
    data = folder(**tables)
    got = {(r.table_name, r.column_name): (r.n_missing, r.n_bad) for r in audit.raw_data_audit(spark, data).collect()}
    assert len(got) == 15 and got["practice_leads", "medicare_pct"] == (1, 1) and got["mso_contracts", "churn_probability"] == (1, 0)
    assert rows(stored_table(spark, table_location(spark, "raw_data_faults", data))) == [
        ("mso_contracts", "state", "unknown_state", "N/A", 7),
        ("practice_leads", "medicare_pct", "percent", "45.0", 5),
        ("practice_leads", "state", "unknown_state", "", 6),
        ("tasks", "depends_on", "orphan", "2", 1),
    ]


def test_grouped_reports(spark):
    work = spark.createDataFrame(
        [
            ("ann", D(2024, 1, 1), "Open", 3.0, 4.0),
            ("ann", D(2024, 1, 9), "blocked", 1.0, None),
            ("ann", D(2024, 1, 1), "Incomplete", None, 0.0),
            ("", None, None, 2.0, 0.0),
        ],
        "owner string, due_date date, status string, won double, tried double",
    )
    assert rows(reports.overdue_aging(work, "owner", D(2024, 1, 11))) == [("Unknown", 1, 0, 0, 0), ("ann", 3, 2, 12, 10)]
    assert rows(aggregates.ratio_by(work, "owner", "won", "tried")) == [("Unknown", 2.0, 0.0, 0.0), ("ann", 4.0, 4.0, 1.0)]
    assert rows(reports.status_breakdown(work, "status")) == [
        ("gray", "Open", 1), ("gray", "Unknown", 1), ("green", "Incomplete", 1), ("red", "blocked", 1),
    ]
    measures = [reports.Measure("fee", F.sum("won"), "money"), reports.Measure("rate", F.lit(12.25), "pct")]
    assert rows(reports.kpi_report(work.where("owner = 'ann'"), "owner", measures)) == [("ann", "fee", 4.0, "$4"), ("ann", "rate", 12.25, "12.3%")]

    book = [("a", 1200.0, 0.0, 12), ("a", 1000.0, 0.01, 1), ("a", 0.0, 0.01, 5), (None, 50.0, 0.5, 0)]
    got = reports.debt_service(spark.createDataFrame(book, "lender string, principal double, monthly_rate double, months int"), "lender")
    assert {r.lender: tuple(r)[1:] for r in got.collect()} == {"a": pytest.approx((3, 2200.0, 1110.0, 13320.0)), "Unknown": (1, 50.0, 0.0, 0.0)}
