"""Dependency chains between tasks (each task waits on at most one other task).

The edges task_id -> depends_on form a functional graph: every node has at most one
successor, chains may be long and may end in cycles (self-references included).
Walking chains one edge per round would need as many Spark jobs as the longest
chain, so both jobs here use pointer doubling: after round k every pointer has
jumped 2^k edges, and the number of rounds grows with the logarithm of the longest
chain. Each round is one equi-join on the pointer (adaptive execution splits a
pointer shared by a third of all tasks) and the state is checkpointed to the
shared folder between rounds so the lineage stays one round long.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carepulse.functions.numeric import col, num
from carepulse.sources.storage import cut_lineage


def chain_roots(tasks: DataFrame) -> DataFrame:
    """For every task with a non-null depends_on: the task at the end of its chain
    (root_id; the missing id itself when the chain reaches an unknown task) and the
    number of edges followed (depth). Tasks whose chain enters a cycle get nulls.

    Returns (task_id, root_id, depth).
    """
    state = _doubled_pointers(tasks)
    return state.select(
        "task_id",
        F.when(col("done"), col("ptr")).alias("root_id"),
        F.when(col("done"), col("dist")).cast("int").alias("depth"),
    )


def _doubled_pointers(tasks: DataFrame) -> DataFrame:
    """Pointer doubling along depends_on until no chain finishes in a round.

    Returns (task_id, ptr, dist, done): finished chains point at their end, `dist`
    edges away; the others run into a cycle, and all of them have jumped the same
    2^rounds edges, so their pointers can be doubled further as one level.
    """
    nodes = tasks.select("task_id", "depends_on").where(col("task_id").isNotNull())
    edges = nodes.where(col("depends_on").isNotNull())
    # A successor is terminal when it is unknown or waits on nothing.
    succ = nodes.select(col("task_id").alias("ptr"), col("depends_on").alias("_next"), F.lit(True).alias("_known"))
    state = edges.select(col("task_id"), col("depends_on").alias("ptr"), F.lit(1).cast("long").alias("dist"))
    state = state.join(succ, "ptr", "left").select(
        "task_id",
        "ptr",
        "dist",
        (col("_known").isNull() | col("_next").isNull()).alias("done"),
    )
    state = cut_lineage(state)
    pending = state.where(~col("done")).count()
    while pending:
        hop = state.select(
            col("task_id").alias("ptr"), col("ptr").alias("_ptr2"), col("dist").alias("_dist2"), col("done").alias("_done2")
        )
        active = state.where(~col("done")).join(hop, "ptr", "left")
        moved = active.select(
            "task_id",
            col("_ptr2").alias("ptr"),
            (col("dist") + col("_dist2")).alias("dist"),
            col("_done2").alias("done"),
        )
        state = cut_lineage(state.where(col("done")).unionByName(moved))
        still = state.where(~col("done")).count()
        if still == pending:
            # No chain finished this round: every pending chain runs into a cycle.
            break
        pending = still
    return state


def latest_blockers(tasks: DataFrame) -> DataFrame:
    """For every task waiting on others of the table, directly or through others, the latest due
    date among these (latest_due) and the task due then (blocking_task_id, the smallest id).

    `tasks` has task_id, depends_on and due_date; a chain ends at an id missing from it. Round k
    knows the latest task within 2^k steps and adds what the one 2^k steps on knows. When
    that changes nothing anywhere, every task knows its whole chain; this also ends cycles. A
    task on a cycle may find itself there. Returns task_id, due_date, latest_due and
    blocking_task_id; both are null if no task waited on has a due date.
    """
    own = F.when(col("due_date").isNotNull(), F.struct(col("due_date").alias("due"), F.bitwise_not("task_id").alias("id")))
    nodes = tasks.where(col("task_id").isNotNull()).select("task_id", "depends_on", "due_date", own.alias("own"))
    further = nodes.select(col("task_id").alias("jump"), col("own").alias("latest"))
    state = cut_lineage(
        nodes.join(further, nodes["depends_on"] == further["jump"]).select("task_id", "due_date", "jump", "latest")
    )
    while True:
        hop = state.select(col("task_id").alias("jump"), col("jump").alias("_jump"), col("latest").alias("_latest"))
        latest = F.greatest("latest", "_latest")
        # A task whose chain has ended has no further jump.
        state = cut_lineage(
            state.join(hop, "jump", "left").select(
                "task_id", "due_date", col("_jump").alias("jump"), latest.alias("latest"), (~latest.eqNullSafe(col("latest"))).alias("_new")
            )
        )
        if state.where("_new").isEmpty():
            break
        state = state.drop("_new")
    return state.select(
        "task_id", "due_date", col("latest.due").alias("latest_due"), F.bitwise_not("latest.id").alias("blocking_task_id")
    )


def waiting_rollup(tasks: DataFrame) -> DataFrame:
    """For every node some other task waits on, directly or through others: how many
    distinct tasks wait on it (n_waiting) and their summed financial impact
    (impact_waiting, nulls as 0). Nodes include ids that are referenced but unknown.

    Method. Nodes on cycles are found first. Cutting the edges out of cycle nodes
    leaves a forest, in which the tasks waiting on a node are exactly its
    descendants, summed by pointer doubling (see :func:`_subtree_sums`). A node on
    a cycle is waited on by every task of its cycle's basin except itself.
    """
    base = tasks.select("task_id", "depends_on", num("financial_impact").alias("impact")).where(
        col("task_id").isNotNull()
    )
    known = base.select(col("task_id").alias("node"), col("depends_on").alias("parent"), "impact")
    unknown = (
        base.where(col("depends_on").isNotNull())
        .select(col("depends_on").alias("node"))
        .distinct()
        .join(known.select("node"), "node", "left_anti")
        .select("node", F.lit(None).cast("long").alias("parent"), F.lit(0.0).alias("impact"))
    )
    graph = cut_lineage(
        known.withColumn("is_task", F.lit(True)).unionByName(unknown.withColumn("is_task", F.lit(False)))
    )

    cycle_nodes = _cycle_nodes(graph)
    cyc = cycle_nodes.select(col("node"), col("cycle_id"))

    # The forest: parents of cycle nodes are removed.
    forest = cut_lineage(
        graph.join(cyc, "node", "left").select(
            "node",
            F.when(col("cycle_id").isNull(), col("parent")).alias("parent"),
            "impact",
            "is_task",
            "cycle_id",
        )
    )
    sums = _subtree_sums(forest)

    tree_part = sums.join(forest.select("node", "cycle_id", "impact", "is_task"), "node")
    # Basin totals per cycle: each cycle node's subtree including itself.
    basins = (
        tree_part.where(col("cycle_id").isNotNull())
        .groupBy("cycle_id")
        .agg(
            F.sum(col("n_below") + F.lit(1)).alias("_basin_n"),
            F.sum(col("impact_below") + col("impact")).alias("_basin_impact"),
        )
    )
    out = tree_part.join(basins, "cycle_id", "left").select(
        col("node").alias("task_id"),
        F.when(col("cycle_id").isNull(), col("n_below")).otherwise(col("_basin_n") - F.lit(1)).alias("n_waiting"),
        F.when(col("cycle_id").isNull(), col("impact_below"))
        .otherwise(col("_basin_impact") - col("impact"))
        .alias("impact_waiting"),
    )
    return out.where(col("n_waiting") > 0).select("task_id", col("n_waiting").cast("long"), "impact_waiting")


def _cycle_nodes(graph: DataFrame) -> DataFrame:
    """Nodes that lie on a cycle, with the smallest node id of their cycle (cycle_id).

    Pointers of nodes that never reach a chain end are doubled until the set of
    nodes they point at stops shrinking; that set is exactly the cycle nodes. The
    doubling continues from where the chain walk left those pointers.
    """
    state = _doubled_pointers(
        graph.where(col("is_task")).select(col("node").alias("task_id"), col("parent").alias("depends_on"))
    )
    ptr = cut_lineage(state.where(~col("done")).select(col("task_id").alias("node"), "ptr"))
    parent = graph.join(ptr.select("node"), "node", "left_semi").select("node", "parent")
    size = ptr.select("ptr").distinct().count()
    while True:
        step = ptr.join(ptr.select(col("node").alias("ptr"), col("ptr").alias("_next")), "ptr").select(
            "node", col("_next").alias("ptr")
        )
        step = cut_lineage(step)
        new_size = step.select("ptr").distinct().count()
        ptr = step
        if new_size == size:
            break
        size = new_size
    on_cycle = ptr.select(col("ptr").alias("node")).distinct()
    # Smallest id on each cycle: doubling of a running minimum along the cycle.
    cyc_parent = cut_lineage(
        on_cycle.join(parent, "node").select("node", col("parent").alias("jump"), F.least("node", "parent").alias("low"))
    )
    while True:
        other = cyc_parent.select(col("node").alias("jump"), col("jump").alias("_jump2"), col("low").alias("_low2"))
        nxt = cyc_parent.join(other, "jump").select(
            "node", col("_jump2").alias("jump"), F.least(col("low"), col("_low2")).alias("low")
        )
        nxt = cut_lineage(nxt)
        changed = nxt.join(cyc_parent.select("node", col("low").alias("_old")), "node").where(
            col("low") != col("_old")
        ).count()
        cyc_parent = nxt
        if changed == 0:
            break
    return cyc_parent.select("node", col("low").alias("cycle_id"))


def _subtree_sums(forest: DataFrame) -> DataFrame:
    """Per node of a forest (node, parent, impact, is_task): the number of task
    descendants (n_below) and their summed impact (impact_below).

    After round k a node holds the sums over its descendants fewer than 2^k steps below
    it, and `anc` is its ancestor 2^k steps up. The next round adds what the nodes 2^k
    steps below hold, themselves included, so each round is one sum per ancestor.
    """
    state = forest.select(
        "node",
        col("parent").alias("anc"),
        col("is_task").cast("long").alias("own_n"),
        col("impact").alias("own_impact"),
        F.lit(0).cast("long").alias("n_below"),
        F.lit(0.0).alias("impact_below"),
    )
    while not state.where(col("anc").isNotNull()).isEmpty():
        added = (
            state.where(col("anc").isNotNull())
            .groupBy(col("anc").alias("node"))
            .agg(F.sum(col("own_n") + col("n_below")).alias("_n"), F.sum(col("own_impact") + col("impact_below")).alias("_impact"))
        )
        further = state.where(col("anc").isNotNull()).select(col("node").alias("anc"), col("anc").alias("_up"))
        state = cut_lineage(
            state.join(added, "node", "left")
            .join(further, "anc", "left")
            .select(
                "node",
                col("_up").alias("anc"),
                "own_n",
                "own_impact",
                (col("n_below") + F.coalesce(col("_n"), F.lit(0))).alias("n_below"),
                (col("impact_below") + F.coalesce(col("_impact"), F.lit(0.0))).alias("impact_below"),
            )
        )
    return state.select("node", "n_below", "impact_below")
