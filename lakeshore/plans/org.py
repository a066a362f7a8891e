"""Reporting-structure jobs over the current employees."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakeshore.operators.hierarchy import chain_to_top, span_of_control
from lakeshore.operators.layers import snapshots
from lakeshore.plans.export_sql import EXPORT_LAYERS_SQL
from lakeshore.plans.medallion import current_employees, typed
from lakeshore.plans.workforce import all_snapshots, calendar, manager_change_events

_W = "WITH RECURSIVE " + EXPORT_LAYERS_SQL + ", e AS (SELECT employee_id, manager_id FROM latest)"


def reporting_edges(spark: SparkSession, sf_dir: str) -> DataFrame:
    """(employee_id, manager_id) of the current employees."""
    return current_employees(spark, sf_dir).select("employee_id", "manager_id")


def manager_span_of_control(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per manager id: direct reports and all people below them in the current tree."""
    return span_of_control(reporting_edges(spark, sf_dir))


MANAGER_SPAN_OF_CONTROL_SQL = (
    _W
    + ", anc(employee_id, a) AS (SELECT employee_id, manager_id FROM e WHERE manager_id IS NOT NULL "
    "UNION SELECT anc.employee_id, e.manager_id FROM anc JOIN e ON e.employee_id = anc.a "
    "WHERE e.manager_id IS NOT NULL) "
    "SELECT d.manager_id, d.direct_reports, (SELECT count(DISTINCT employee_id) FROM anc "
    "WHERE anc.a = d.manager_id AND anc.employee_id <> d.manager_id) AS total_reports "
    "FROM (SELECT manager_id, count(*) AS direct_reports FROM e WHERE manager_id IS NOT NULL GROUP BY manager_id) d"
)


def manager_span_trend(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Direct and total reports per manager at every export date.

    An employee of one export is a node of its own, so all exports are one
    forest and take as many rounds as the deepest of them.
    """
    def node(c):
        return F.when(F.col(c).isNotNull(), F.struct("export_date", F.col(c).alias("id"))).alias(c)

    spans = span_of_control(snapshots(typed(spark, sf_dir)).select(node("employee_id"), node("manager_id")))
    return spans.select("manager_id.export_date", F.col("manager_id.id").alias("manager_id"), "direct_reports",
                        "total_reports")


MANAGER_SPAN_TREND_SQL = (
    "WITH RECURSIVE " + EXPORT_LAYERS_SQL
    + ", e AS (SELECT export_date AS d, employee_id, manager_id FROM snap WHERE manager_id IS NOT NULL), "
    "anc(d, employee_id, a) AS (SELECT d, employee_id, manager_id FROM e "
    "UNION SELECT anc.d, anc.employee_id, e.manager_id FROM anc JOIN e ON e.d = anc.d AND e.employee_id = anc.a), "
    "t AS (SELECT d, a, count(*) AS n FROM anc WHERE a <> employee_id GROUP BY d, a) "
    "SELECT e.d AS export_date, manager_id, count(*) AS direct_reports, coalesce(any_value(t.n), 0) AS total_reports "
    "FROM e LEFT JOIN t ON t.d = e.d AND t.a = manager_id GROUP BY e.d, manager_id"
)


def reporting_chain_depth(spark: SparkSession, sf_dir: str) -> DataFrame:
    """For each current employee: steps up to the top of their chain and who is at the top."""
    return chain_to_top(reporting_edges(spark, sf_dir))


REPORTING_CHAIN_DEPTH_SQL = (
    _W
    + ", par AS (SELECT e.employee_id, m.employee_id AS parent FROM e LEFT JOIN e m ON m.employee_id = e.manager_id), "
    "walk(employee_id, cur, steps) AS (SELECT employee_id, employee_id, 0 FROM par "
    "UNION ALL SELECT w.employee_id, p.parent, w.steps + 1 FROM walk w JOIN par p ON p.employee_id = w.cur "
    "WHERE p.parent IS NOT NULL AND w.steps <= (SELECT count(*) FROM par)), "
    "ends AS (SELECT w.employee_id, w.steps, w.cur FROM walk w JOIN par p ON p.employee_id = w.cur WHERE p.parent IS NULL) "
    "SELECT par.employee_id, CAST(ends.steps AS INTEGER) AS depth, ends.cur AS top_id FROM par "
    "LEFT JOIN ends USING (employee_id)"
)


# --------------------------------------------------------------------------- who answers for a move


def managers_as_of(snaps: DataFrame, dates: DataFrame) -> DataFrame:
    """Every manager at each of ``dates``: (export_date, id, manager_id, present).

    ``manager_id`` is taken from the manager's latest snapshot up to the date,
    so people who have left keep their last one; ``present`` tells whether the
    date's own snapshot has them. ``dates`` has a row per export.
    """
    ids = snaps.select(F.col("manager_id").alias("id")).filter("id IS NOT NULL").distinct()
    seen = snaps.select(F.col("employee_id").alias("id"), "export_date", F.struct("manager_id").alias("found")).join(ids, "id")
    days = [F.lit(r[0]) for r in dates.select("export_date").distinct().collect()]
    every = ids.select("id", F.explode(F.array(*days).cast("array<date>")).alias("export_date"))
    so_far = Window.partitionBy("id").orderBy("export_date").rowsBetween(Window.unboundedPreceding, 0)
    return every.join(seen, ["id", "export_date"], "left").select(
        "export_date", "id", F.last("found", ignorenulls=True).over(so_far)["manager_id"].alias("manager_id"),
        F.col("found").isNotNull().alias("present"))


def chains_upward(managers: DataFrame) -> DataFrame:
    """Each manager's chain at each date, from themselves upward: (export_date, id, chain of (id, present)).

    Every round doubles how far the chains reach. A chain ends at the top, or
    before it would repeat someone.
    """
    state = managers.select(
        "export_date", "id", F.array(F.struct("id", "present")).alias("chain"), F.col("manager_id").alias("next")).checkpoint()
    while state.filter("next IS NOT NULL").take(1):
        ahead = state.select("export_date", F.col("id").alias("next"), F.col("chain").alias("more"), F.col("next").alias("after"))
        open_ = state.filter("next IS NOT NULL").join(ahead, ["export_date", "next"])
        whole = F.concat("chain", "more")
        longer = open_.select("export_date", "id", F.array_distinct(whole).alias("chain"),
                              F.when(F.size(F.array_distinct(whole)) == F.size(whole), F.col("after")).alias("next"))
        state = state.filter("next IS NULL").unionByName(longer).checkpoint()
    return state.select("export_date", "id", "chain")


def manager_change_approver(spark: SparkSession, sf_dir: str) -> DataFrame:
    """For each change of manager, the lowest current manager above both the old and the new one.

    Either of the two may be it. ``from_steps`` and ``to_steps`` tell how far
    up each chain that is; all three are NULL if the chains share nobody who is
    still there.
    """
    moves = manager_change_events(spark, sf_dir).filter("from_manager IS NOT NULL AND to_manager IS NOT NULL").checkpoint()
    chains = chains_upward(managers_as_of(all_snapshots(spark, sf_dir), calendar(spark, sf_dir)))

    def chain_of(side: str) -> DataFrame:
        return chains.select("export_date", F.col("id").alias(f"{side}_manager"), F.col("chain").alias(f"{side}_chain"))

    both = moves.join(chain_of("from"), ["export_date", "from_manager"]).join(chain_of("to"), ["export_date", "to_manager"])
    shared = F.filter(F.array_intersect("from_chain", "to_chain"), lambda m: m["present"])
    found = both.withColumn("shared", F.get(shared, F.lit(0)))
    return found.select(
        "employee_id", "export_date", "from_manager", "to_manager", F.col("shared.id").alias("approver"),
        *((F.array_position(f"{side}_chain", F.col("shared")) - 1).cast("int").alias(f"{side}_steps") for side in ("from", "to")))
