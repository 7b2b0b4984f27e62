"""Purchases within a budget, nearest peers and sums that may lose parts, against plain versions on small rows."""

from __future__ import annotations

import itertools
import random

import pytest

from carepulse.operators.budget import within_budget
from carepulse.operators.nearest import nearest_peers, pairs_within
from carepulse.operators.risk import quantiles_with_losses
from carepulse.plans.acquisition import acquisition_plan, purchase_candidates


def best_with_parts(items, budget):
    """The greatest gain if items could also be bought in part."""
    gained = 0.0
    for _, cost, gain in sorted(items, key=lambda i: -i[2] / i[1]):
        share = min(1.0, budget / cost)
        gained, budget = gained + share * gain, budget - share * cost
    return gained


def check_choice(items, chosen, budget):
    items = [i for i in items if i[1] <= budget]
    assert set(chosen) <= set(items) and len(set(chosen)) == len(chosen)
    left = budget - sum(cost for _, cost, _ in chosen)
    assert left >= -1e-6
    assert all(cost > left for _, cost, _ in set(items) - set(chosen))
    if items:
        assert sum(gain for *_, gain in chosen) >= best_with_parts(items, budget) - max(gain for *_, gain in items)


@pytest.mark.parametrize("budget", [0.5, 10.0, 55.0, 1e6])
def test_purchases_fit_and_gain_most(spark, budget):
    rng = random.Random(7)
    items = [(i, float(rng.randint(1, 30)), float(rng.randint(1, 50))) for i in range(60)]
    table = spark.createDataFrame(items, "id long, cost double, gain double").repartition(5)
    check_choice(items, [tuple(r) for r in within_budget(table, "id", "cost", "gain", budget).collect()], budget)


def test_purchase_plan_of_leads(spark, small_dir):
    items = [tuple(r) for r in purchase_candidates(spark, small_dir).collect()]
    check_choice(items, [tuple(r) for r in acquisition_plan(spark, small_dir).collect()], 10_000_000.0)


def test_no_purchases_without_items(spark):
    nothing = spark.createDataFrame([], "id long, cost double, gain double")
    assert within_budget(nothing, "id", "cost", "gain", 5.0).count() == 0


def test_nearest_peers_are_exact(spark):
    """Peers crowd at one place and along an edge; some places are far from all of them."""
    rng = random.Random(3)
    crowd = [(0.0, 0.0)] * 15 + [(rng.random() / 20, 0.0) for _ in range(200)] + [(rng.random(), rng.random()) for _ in range(40)]
    peers = [(x, y, i) for i, (x, y) in enumerate(crowd)]
    rng.shuffle(peers)
    places = [(0.0, 0.0), (0.0, 0.0), (1.0, 1.0), (0.031, 0.0), (0.5, 0.01)] + [(rng.random(), rng.random()) for _ in range(20)]
    rows = spark.createDataFrame(places, "x double, y double")
    found = nearest_peers(rows, spark.createDataFrame(peers, "x double, y double, id long"), ["x", "y"], "id", 4)
    wanted = set()
    for x, y in places:
        near = sorted((round(abs(x - a) + abs(y - b), 6), i) for a, b, i in peers)[:4]
        wanted |= {(x, y, i) for _, i in near}
    got = [tuple(r) for r in found.select("x", "y", "id").collect()]
    assert len(got) == len(set(got)) and set(got) == wanted


def test_only_near_pairs_are_kept(spark):
    """Adjoining cells hold many peers that are farther than a cell is wide; none of these is sorted."""
    grid = spark.range(1600).selectExpr("id", "(id % 40) / 40D x", "floor(id / 40) / 40D y")
    pairs = pairs_within(grid.select("x", "y"), grid, ["x", "y"], 0.06)
    # Two steps of the grid are 0.05: a place, its 4 neighbours and the 8 at two steps.
    steps = [(a, b) for a in range(-2, 3) for b in range(-2, 3) if abs(a) + abs(b) <= 2]
    assert pairs.count() == sum((40 - abs(a)) * (40 - abs(b)) for a, b in steps)


def test_quantiles_match_all_outcomes(spark):
    groups = {
        "few": [(100.0, 0.3), (50.0, 0.5), (-20.0, 0.1), (7.0, 0.0), (9.0, 1.0), (30.0, 0.9)],
        "one": [(10.0, 0.04)],
        "sure": [(10.0, 0.0), (5.0, 1.0)],
        None: [(float(i), i / 12) for i in range(1, 12)],
    }
    parts = [(g, 100 * n + i, *part) for n, (g, ps) in enumerate(groups.items()) for i, part in enumerate(ps)]
    table = spark.createDataFrame(parts, "g string, id long, amount double, chance double").repartition(3)
    found = {r.g: r for r in quantiles_with_losses(table, "g", "id", "amount", "chance").collect()}
    assert set(found) == set(groups)
    for group, ps in groups.items():
        outcomes = []
        for lost in itertools.product((False, True), repeat=len(ps)):
            likelihood = 1.0
            for gone, (_, chance) in zip(lost, ps, strict=True):
                likelihood *= chance if gone else 1 - chance
            outcomes.append((sum(a for gone, (a, _) in zip(lost, ps, strict=True) if not gone), likelihood))
        row = found[group]
        assert row.n == len(ps) and row.full == pytest.approx(sum(a for a, _ in ps))
        assert row.expected == pytest.approx(sum(x * p for x, p in outcomes))
        for q, value in ((0.05, row.p05), (0.5, row.p50), (0.95, row.p95)):
            assert sum(p for x, p in outcomes if x <= value + 1e-6) >= q - 0.02
            assert sum(p for x, p in outcomes if x < value - 1e-6) <= q + 0.02


def test_large_groups_need_no_simulation(spark):
    """The number of heads of 20,000 coins: mean 10,000 and standard deviation 70.7."""
    coins = spark.range(20_000).selectExpr("'coins' as g", "id", "1D as amount", "0.5D as chance")
    row = quantiles_with_losses(coins, "g", "id", "amount", "chance", scenarios=1).first()
    assert (row.p05, row.p50, row.p95) == pytest.approx((9883.7, 10_000, 10_116.3), abs=0.1)
