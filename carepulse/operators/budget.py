"""Choosing what to buy with a given budget."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carepulse.functions.numeric import col
from carepulse.operators.running import with_running
from carepulse.sources.storage import cut_lineage

_EXACT = "decimal(28,10)"


def within_budget(items: DataFrame, key: str, cost: str, gain: str, budget: float) -> DataFrame:
    """The items to buy so that their gains are greatest, costs adding up to `budget` at most.

    Items are taken by gain per cost until one does not fit. If parts could be bought, a part of
    that one would complete the best choice; so what is lost against it is less than the gain of one
    item. What is left of the budget then buys the cheapest of the rest, until not even the next
    cheapest fits: nothing left out could still be bought. Both steps are running totals over
    sorted ranges, so no task sees all items.

    `key` tells items apart and settles ties. Costs must be above 0.
    """
    affordable = items.where(col(cost) <= budget)
    by_value = [(col(gain) / col(cost)).desc(), col(key)]
    ranked = cut_lineage(with_running(affordable, by_value, {"_spent": ("sum", col(cost).cast(_EXACT))}))
    limit = F.lit(budget).cast(_EXACT)
    best = ranked.where(col("_spent") <= limit)
    spent = best.agg(F.max("_spent")).first()[0] or 0
    left = limit - F.lit(spent).cast(_EXACT)
    rest = ranked.where((col("_spent") > limit) & (col(cost).cast(_EXACT) <= left)).drop("_spent")
    added = with_running(rest, [col(cost), col(key)], {"_spent": ("sum", col(cost).cast(_EXACT))}).where(col("_spent") <= left)
    return best.unionByName(added).drop("_spent")
