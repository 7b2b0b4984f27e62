"""How far a sum can fall when some of its parts may be lost."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carepulse.functions.numeric import col

# Standard normal quantiles.
NORMAL = {0.05: -1.6448536269514722, 0.5: 0.0, 0.95: 1.6448536269514722}


def _simulated_losses(scenarios: int):
    """Sums of lost amounts per group and scenario over the rows of one task.

    Each part draws from a generator seeded with its id, so a task that runs again after an
    executor was lost returns the same sums. A closure: executors need not have this package."""

    def simulate(batches):
        import numpy as np
        import pandas as pd

        losses = {}
        for batch in batches:
            for group, part, amount, chance in batch.itertuples(index=False, name=None):
                lost = np.random.default_rng(part % 2**64).random(scenarios) < chance
                key = group if isinstance(group, str) else None
                losses.setdefault(key, np.zeros(scenarios))[lost] += amount
        for key, sums in losses.items():
            yield pd.DataFrame({"group": [key], "losses": [sums]})

    return simulate


def quantiles_with_losses(
    parts: DataFrame, group: str, part: str, amount: str, chance: str, scenarios: int = 20_000, normal_error: float = 0.005
) -> DataFrame:
    """Per group (text; null is a group) the sum of its amounts when each is lost with its own
    chance, independently: n, full (nothing is lost), expected (the exact mean), p05, p50 and p95.

    The sum of many parts, none of which stands out, is close to normal. The Berry-Esseen
    theorem bounds the error of that; where the bound is within `normal_error`, quantiles follow from
    mean and variance, at the cost of one aggregate however large the group. Other groups are
    simulated: each task adds up its own parts per scenario, and a group ends with `scenarios`
    sums. With 20,000 of them a quantile is off by 0.004 in probability (one standard deviation) at most.
    `part` is a whole number that tells parts apart.
    """
    a, p = col(amount), col(chance)
    variance = p * (1 - p)
    groups = parts.groupBy(col(group).alias("group")).agg(
        F.count(F.lit(1)).alias("n"),
        F.sum(a).alias("full"),
        F.sum(a * (1 - p)).alias("expected"),
        F.sum(F.when(p < 1, a).otherwise(0.0)).alias("_most"),
        F.sqrt(F.sum(a * a * variance)).alias("_sd"),
        F.sum(F.abs(a * a * a) * variance * (p * p + (1 - p) * (1 - p))).alias("_third"),
    )
    stands_out = (col("_sd") > 0) & (0.56 * col("_third") > normal_error * F.pow("_sd", F.lit(3.0)))
    simulated = groups.where(stands_out).select(col("group").alias("_group"))

    uncertain = parts.where((p > 0) & (p < 1)).join(simulated, col(group).eqNullSafe(col("_group")), "left_semi")
    rows = uncertain.select(col(group).alias("group"), col(part).cast("long"), a.cast("double"), p.cast("double"))
    losses = rows.mapInPandas(_simulated_losses(scenarios), "group string, losses array<double>")
    scenario = losses.select(col("group").alias("_group"), F.posexplode("losses").alias("_scenario", "_loss"))
    totals = scenario.groupBy("_group", "_scenario").agg(F.sum("_loss").alias("_loss"))

    def loss(q: float) -> Column:
        return F.expr(f"percentile_disc({1 - q:.2f}) WITHIN GROUP (ORDER BY _loss)")

    found = totals.groupBy("_group").agg(*[loss(q).alias(f"_loss{i}") for i, q in enumerate(NORMAL)])
    joined = groups.join(found, col("group").eqNullSafe(col("_group")), "left")
    quantiles = [
        F.coalesce(col("_most") - col(f"_loss{i}"), col("expected") + z * col("_sd")).alias(f"p{round(q * 100):02d}")
        for i, (q, z) in enumerate(NORMAL.items())
    ]
    return joined.select(col("group").alias(group), "n", "full", "expected", *quantiles)
