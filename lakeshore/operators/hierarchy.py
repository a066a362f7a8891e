"""Reporting-tree operators over (employee_id, manager_id) edges.

Each employee has at most one manager, so the upward chain of an employee is
unique. Both operators double the length of the chains they have followed in
every round, so a chain of 10,000 steps takes 14 rounds and one row per
employee. They cut the lineage after every round with a reliable checkpoint
(``spark.checkpoint.dir``), so a lost executor recomputes one round, not the
whole loop. Ids may be of any type that has an order, structs included.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _parents(edges: DataFrame) -> DataFrame:
    """(node, parent): parent is the manager when the manager is itself a node, else NULL."""
    nodes = edges.select(F.col("employee_id").alias("_m"))
    return edges.join(nodes, edges["manager_id"] == nodes["_m"], "left").select(
        F.col("employee_id").alias("node"), F.col("_m").alias("parent")
    )


def chain_to_top(edges: DataFrame) -> DataFrame:
    """Depth of every node below its top, and the top's id, by pointer jumping.

    A top is a node whose manager is NULL or not a node. Each round doubles
    how far every pointer reaches, so a chain of depth d resolves in about
    log2(d) rounds. Nodes whose chain runs into a cycle never reach a top and
    get NULL depth and top. Returns (employee_id, depth, top_id).
    """
    parents = _parents(edges)
    state = parents.select(
        "node",
        F.coalesce("parent", "node").alias("ptr"),
        F.when(F.col("parent").isNull(), 0).otherwise(1).alias("dist"),
        F.col("parent").isNull().alias("done"),
    ).checkpoint()
    unresolved = state.filter(~F.col("done")).count()
    while unresolved:
        hop = state.select(
            F.col("node").alias("_n"),
            F.col("ptr").alias("_ptr"),
            F.col("dist").alias("_dist"),
            F.col("done").alias("_done"),
        )
        # Finished rows all point at a few tops, so they stay out of the join.
        moved = (
            state.filter(~F.col("done"))
            .join(hop, F.col("ptr") == F.col("_n"))
            .select("node", F.col("_ptr").alias("ptr"), (F.col("dist") + F.col("_dist")).alias("dist"),
                    F.col("_done").alias("done"))
        )
        state = state.filter("done").unionByName(moved).checkpoint()
        now = state.filter(~F.col("done")).count()
        # Depths along a chain are contiguous, so a round that resolves nothing
        # means every node left runs into a cycle.
        if now == unresolved:
            break
        unresolved = now
    return state.select(
        F.col("node").alias("employee_id"),
        F.when(F.col("done"), F.col("dist")).cast("int").alias("depth"),
        F.when(F.col("done"), F.col("ptr")).alias("top_id"),
    )


def cycles(links: DataFrame) -> DataFrame:
    """The nodes of ``links`` (node, ptr) that are their own ancestors, each with the least id of its cycle.

    Links that pass the top drop out. Once doubling them neither lowers the
    number of nodes they point at nor finds a lesser id on the way, they point
    at cycles only, and ``low`` has seen each cycle whole. Returns (node, cycle).
    """
    state = links.select("node", "ptr", F.col("node").alias("low")).checkpoint()
    targets = state.agg(F.count_distinct("ptr")).first()[0]
    while targets:
        onward = state.select(F.col("node").alias("_n"), F.col("ptr").alias("_ptr"), F.col("low").alias("_low"))
        state = (
            state.join(onward, F.col("ptr") == F.col("_n"))
            .select("node", F.col("_ptr").alias("ptr"), F.least("low", "_low").alias("low"),
                    (F.col("_low") < F.col("low")).alias("lowered"))
            .checkpoint()
        )
        now, lowered = state.agg(F.count_distinct("ptr"), F.max("lowered")).first()
        if now == targets and not lowered:
            break
        targets = now
    on_cycle = state.select(F.col("ptr").alias("node")).distinct()
    return state.join(on_cycle, "node", "left_semi").select("node", F.col("low").alias("cycle"))


def subtree_sizes(nodes: DataFrame, links: DataFrame) -> DataFrame:
    """Sum of the sizes of all nodes at or below each of ``nodes`` (node, size) in the forest of ``links`` (node, ptr).

    After each round a size covers twice as many levels: a node gains the
    sizes of those whose link, by then that long, points at it.
    """
    sizes = nodes
    links = links.checkpoint()
    while links.take(1):
        gains = links.join(sizes, "node").groupBy(F.col("ptr").alias("node")).agg(F.sum("size").alias("gain"))
        sizes = (
            sizes.join(gains, "node", "left")
            .select("node", (F.col("size") + F.coalesce("gain", F.lit(0))).alias("size"))
            .checkpoint()
        )
        onward = links.select(F.col("node").alias("_n"), F.col("ptr").alias("_ptr"))
        links = links.join(onward, F.col("ptr") == F.col("_n")).select("node", F.col("_ptr").alias("ptr")).checkpoint()
    return sizes


def managing(edges: DataFrame) -> DataFrame:
    """The employees who have reports, with their manager and number of direct reports.

    Only they can be on a chain between two others, so only they take part in
    the rounds; everyone else is counted with their manager.
    """
    reports = edges.filter("manager_id IS NOT NULL").groupBy(F.col("manager_id").alias("_m"))
    direct = reports.agg(F.count(F.lit(1)).alias("direct_reports"))
    return edges.join(direct, F.col("employee_id") == F.col("_m")).select("employee_id", "manager_id", "direct_reports")


def span_of_control(edges: DataFrame) -> DataFrame:
    """Per manager id: direct reports and everyone below in the reporting tree.

    Whoever is on a cycle has everyone on it and below it as reports, but not
    themselves. Managers need not be employees.
    """
    edges = edges.checkpoint()
    heads = managing(edges).checkpoint()
    links = _parents(heads).filter("parent IS NOT NULL").withColumnRenamed("parent", "ptr")
    rings = cycles(links).checkpoint()
    below_heads = links.groupBy(F.col("ptr").alias("node")).agg(F.count(F.lit(1)).alias("heads"))
    own = heads.withColumnRenamed("employee_id", "node").join(below_heads, "node", "left").select(
        "node", (F.col("direct_reports") - F.coalesce("heads", F.lit(0)) + 1).alias("size"))
    sizes = subtree_sizes(own, links.join(rings, "node", "left_anti")).withColumnRenamed("size", "below")
    # a report without reports of their own counts as one
    reports = (
        edges.filter("manager_id IS NOT NULL").groupBy("manager_id").agg(F.count(F.lit(1)).alias("direct_reports"))
    )
    more = (
        heads.filter("manager_id IS NOT NULL").join(sizes, F.col("employee_id") == F.col("node"))
        .groupBy("manager_id").agg(F.sum(F.col("below") - 1).alias("more"))
    )
    around = rings.join(sizes, "node").groupBy("cycle").agg((F.sum("below") - 1).alias("around"))
    ringed = rings.join(around, "cycle").select(F.col("node").alias("manager_id"), "around")
    total = F.coalesce("around", F.col("direct_reports") + F.coalesce("more", F.lit(0)))
    return reports.join(more, "manager_id", "left").join(ringed, "manager_id", "left").select(
        "manager_id", "direct_reports", total.alias("total_reports"))
