"""Approximate jobs against exact answers computed by DuckDB, within their error bounds."""

from __future__ import annotations

import pytest

from carepulse.plans import events, tasks, trials
from sqlcheck import duck


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request, data_root):
    return f"{data_root}/{request.param}"


def test_busiest_tasks_bounds(spark, folder):
    con = duck(folder)
    n = con.execute("SELECT count(*) FROM task_events").fetchall()[0][0]
    exact = dict(con.execute("SELECT task_id, count(*) FROM task_events GROUP BY 1").fetchall())
    got = {r.task_id: r.est_events for r in events.approx_busiest_tasks(spark, folder).collect()}
    assert {t for t, c in exact.items() if c >= 0.01 * n} <= set(got)
    assert all(exact[t] >= 0.009 * n for t in got)
    assert all(exact[t] <= got[t] <= exact[t] + 0.001 * n for t in got)


def test_distinct_actors_within_bounds(spark, folder):
    con = duck(folder)
    exact = dict(
        con.execute(
            "SELECT CAST(timezone('UTC', event_time) AS DATE), count(DISTINCT actor) FROM task_events GROUP BY 1"
        ).fetchall()
    )
    got = {r.day: r.actors for r in events.approx_distinct_actors_by_day(spark, folder).collect()}
    assert got.keys() == exact.keys()
    for day, want in exact.items():
        if want < 100:
            assert got[day] == want
        else:
            assert abs(got[day] - want) <= 0.05 * want


def _rank_ok(values, got, q):
    """got is a value of the group whose rank is within 1% of n of the exact rank q*n."""
    values = sorted(values)
    n = len(values)
    lo = sum(v < got for v in values) + 1
    hi = sum(v <= got for v in values)
    target = q * n
    return got in values and (lo - 0.01 * n - 1 <= target <= hi + 0.01 * n)


def test_impact_quantiles_rank_error(spark, folder):
    con = duck(folder)
    rows = con.execute(
        "SELECT CASE WHEN priority IS NULL OR priority = '' THEN 'Unknown' ELSE priority END, financial_impact "
        "FROM tasks WHERE financial_impact IS NOT NULL"
    ).fetchall()
    groups: dict[str, list[float]] = {}
    for k, v in rows:
        groups.setdefault(k, []).append(v)
    got = tasks.approx_impact_quantiles_by_priority(spark, folder).collect()
    assert {r.priority for r in got} == set(groups)
    for r in got:
        for q, value in ((0.25, r.p25), (0.5, r.p50), (0.75, r.p75), (0.95, r.p95)):
            assert _rank_ok(groups[r.priority], value, q), (r.priority, q)


def test_median_revenue_rank_error(spark, folder):
    con = duck(folder)
    rows = con.execute(
        "SELECT sponsor, net_projected_revenue FROM trials WHERE sponsor IS NOT NULL AND net_projected_revenue IS NOT NULL"
    ).fetchall()
    groups: dict[str, list[float]] = {}
    for k, v in rows:
        groups.setdefault(k, []).append(v)
    for r in trials.approx_median_revenue_by_sponsor(spark, folder).collect():
        assert r.n_trials == len(groups[r.sponsor])
        assert _rank_ok(groups[r.sponsor], r.median_revenue, 0.5)
