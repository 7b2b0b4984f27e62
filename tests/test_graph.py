"""Dependency-chain jobs against a brute-force walk on a hand-built graph."""

from __future__ import annotations

import pytest

from carepulse.operators.graph import chain_roots, waiting_rollup

# (task_id, depends_on, financial_impact): a long chain, a self-loop, a cycle with a
# tail and a branch, an edge to an unknown id, a null impact and a lone task.
EDGES = (
    [(i, i + 1, float(i)) for i in range(1, 40)]
    + [(40, None, 40.0)]
    + [(100, 100, 5.0), (101, 100, 6.0)]
    + [(200, 201, 1.0), (201, 202, 2.0), (202, 200, 3.0), (203, 200, 4.0), (204, 203, None), (205, 201, 7.0)]
    + [(300, 999, 8.0), (301, 300, 9.0)]
    + [(400, None, 10.0)]
)


def brute_force():
    succ = {t: d for t, d, _ in EDGES}
    impact = {t: (v or 0.0) for t, _, v in EDGES}
    roots, waiting = {}, {}
    for t, d, _ in EDGES:
        if d is None:
            continue
        path, cur, seen, depth = [], d, {t}, 1
        while True:
            path.append(cur)
            if cur not in succ or succ[cur] is None:
                roots[t] = (cur, depth)
                break
            if cur in seen:
                roots[t] = (None, None)
                break
            seen.add(cur)
            cur, depth = succ[cur], depth + 1
        for node in set(path):
            if node != t:
                waiting.setdefault(node, set()).add(t)
    rollup = {n: (len(s), sum(impact[x] for x in s)) for n, s in waiting.items()}
    return roots, rollup


@pytest.fixture(scope="module")
def tasks(spark):
    return spark.createDataFrame(EDGES, "task_id long, depends_on long, financial_impact double")


def test_chain_roots_match_brute_force(tasks):
    expected, _ = brute_force()
    got = {r.task_id: (r.root_id, r.depth) for r in chain_roots(tasks).collect()}
    assert got == expected


def test_waiting_rollup_matches_brute_force(tasks):
    _, expected = brute_force()
    got = {r.task_id: (r.n_waiting, r.impact_waiting) for r in waiting_rollup(tasks).collect()}
    assert got.keys() == expected.keys()
    for k, (n, v) in expected.items():
        assert got[k][0] == n and got[k][1] == pytest.approx(v)
