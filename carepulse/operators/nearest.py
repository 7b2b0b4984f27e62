"""The rows of one table most similar to those of another, found exactly and without comparing all pairs."""

from __future__ import annotations

import math
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from carepulse.functions.numeric import col
from carepulse.sources.storage import written_step


def nearest_peers(rows: DataFrame, peers: DataFrame, place: list[str], key: str, k: int = 10) -> DataFrame:
    """The k peers nearest to every distinct place of `rows`: the place, and the peer's own columns.

    `place` are columns of both tables with values from 0 to 1. Distance is the sum of absolute
    differences, rounded to six decimals; equal distances go by the smaller `key`.

    Space is cut into cells, and peers are compared with the places of their own and adjoining cells
    only. Pairs nearer than a cell is wide are all among these; the others are dropped as they are
    compared, before any sorting. A place with k such pairs is settled. The rest goes on to cells twice
    as wide, up to the whole space, so no peer is missed. The first cells get narrower as the peers grow
    in number. Rows at one place share their search, and of peers at one place only the first k can count.
    """
    by_key = Window.partitionBy(*place).orderBy(key)
    peers = written_step(peers.withColumn("_nth", F.row_number().over(by_key)).where(col("_nth") <= k).drop("_nth"))
    others = [c for c in peers.columns if c not in place]
    open_places = written_step(rows.select(*place).distinct())
    nearest = Window.partitionBy(*place).orderBy("_distance", key)
    settled = []
    width = 2.0 ** -math.ceil(math.log(max(peers.count(), 1), 4))
    # No distance reaches the number of columns, so the last width leaves nothing out.
    while width <= len(place) and not open_places.isEmpty():
        pairs = pairs_within(open_places, peers, place, width)
        found = written_step(pairs.withColumn("_nth", F.row_number().over(nearest)).where(col("_nth") <= k))
        done = found.where(col("_nth") == k).select(*place)
        settled.append(found.join(done, place, "left_semi").select(*place, *others))
        open_places = written_step(open_places.join(done, place, "left_anti"))
        width *= 2
    pairs = pairs_within(open_places, peers, place, width)
    settled.append(pairs.withColumn("_nth", F.row_number().over(nearest)).where(col("_nth") <= k).select(*place, *others))
    return reduce(DataFrame.unionByName, settled)


def pairs_within(places: DataFrame, peers: DataFrame, place: list[str], width: float) -> DataFrame:
    """Each place with every peer nearer than `width`: the place, the peer's other columns and _distance."""
    others = [c for c in peers.columns if c not in place]
    cells = {f"_cell_{c}": F.floor(col(c) / width) for c in place}
    spread = peers.select(*others, *[col(c).alias(f"_peer_{c}") for c in place], *[x.alias(c) for c, x in cells.items()])
    for c in cells:
        spread = spread.withColumn(c, F.explode(F.array(*[col(c) + step for step in (-1, 0, 1)])))
    distance = F.round(reduce(Column.__add__, [F.abs(col(c) - col(f"_peer_{c}")) for c in place]), 6)
    # The copies for adjoining cells are many times the peers that the planner sees: too many to broadcast.
    pairs = places.withColumns(cells).join(spread.hint("merge"), list(cells))
    # A margin for the rounding of distances.
    return pairs.where(distance < width - 1e-6).select(*place, *others, distance.alias("_distance"))
