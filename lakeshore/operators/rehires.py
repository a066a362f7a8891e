"""People who left and came back under another employee id.

Two ids are taken for one person if the second appears after the first has
gone, both agree in hire date or phone number, and their names differ by a
few typing errors. Candidates are found by shared pieces of the name, so
people hired on one day are never all compared with each other.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakeshore.session import new_workspace


def _pieces(length: Column, errors: int) -> Column:
    """Where a name of ``length`` is cut into ``errors + 1`` pieces: (piece, start from 0, size)."""
    parts = errors + 1
    return F.transform(F.sequence(F.lit(0), F.lit(errors)), lambda i: F.struct(
        i.alias("piece"),
        F.floor(i * length / parts).cast("int").alias("start"),
        (F.floor((i + 1) * length / parts) - F.floor(i * length / parts)).cast("int").alias("size"),
    ))


def _own_pieces(name: Column, errors: int) -> Column:
    """The pieces of a name, each with the name's length."""
    return F.transform(_pieces(F.length(name), errors), lambda p: F.struct(
        F.length(name).alias("length"), p["piece"].alias("piece"),
        F.substring(name, p["start"] + 1, p["size"]).alias("part")))


def _matching_pieces(name: Column, errors: int) -> Column:
    """Pieces of which a name within ``errors`` edits shares at least one with this one.

    Of ``errors + 1`` pieces some piece i (from 0) has no edit, at most i edits
    before it and at most ``errors - i`` behind it. That bounds how far it has
    moved from the start and from the end of the name.
    """
    lengths = F.sequence(F.greatest(F.length(name) - errors, F.lit(0)), F.length(name) + errors)
    shifts = F.sequence(F.lit(-errors), F.lit(errors))

    def at(length: Column, p: Column) -> Column:
        near = F.filter(shifts, lambda s: (F.abs(s) <= p["piece"])
                        & (F.abs(s - F.length(name) + length) <= errors - p["piece"]))
        starts = F.filter(F.transform(near, lambda s: p["start"] + s),
                          lambda a: (a >= 0) & (a + p["size"] <= F.length(name)))
        return F.transform(starts, lambda a: F.struct(
            length.alias("length"), p["piece"].alias("piece"), F.substring(name, a + 1, p["size"]).alias("part")))

    return F.array_distinct(F.flatten(F.transform(
        lengths, lambda n: F.flatten(F.transform(_pieces(n, errors), lambda p: at(n, p))))))


def _first_and_last(snaps: DataFrame) -> DataFrame:
    """Per employee id, name, hire date and phone number in the first and in the last snapshot."""
    name = F.lower(F.concat(F.coalesce("first_name", F.lit("")), F.lit(" "), F.coalesce("last_name", F.lit(""))))
    seen = F.struct(F.col("export_date").alias("seen"), name.alias("name"), "hire_date", "phone_number")
    return snaps.filter("export_date IS NOT NULL").groupBy("employee_id").agg(
        F.min_by(seen, "export_date").alias("first"), F.max_by(seen, "export_date").alias("last"))


def candidates(snaps: DataFrame, errors: int = 2) -> DataFrame:
    """Pairs of ids that may be one person: (old_id, new_id, last_seen, first_seen, distance).

    ``snaps`` has a row per export date and employee id. A missing hire date or
    phone number agrees with nothing; missing names count as empty.
    """
    folder = new_workspace(snaps.sparkSession, "rehires")
    _first_and_last(snaps).write.parquet(f"{folder}/people")
    people = snaps.sparkSession.read.parquet(f"{folder}/people")
    start, end = people.agg(F.min("first.seen"), F.max("last.seen")).first()

    def keyed(side: str, pieces) -> DataFrame:
        facts = F.array(F.struct(F.lit("hired").alias("fact"), F.col(f"{side}.hire_date").cast("string").alias("value")),
                        F.struct(F.lit("phone").alias("fact"), F.col(f"{side}.phone_number").alias("value")))
        return (
            people.select(F.col("employee_id").alias(f"{side}_id"), F.col(f"{side}.seen").alias(f"{side}_seen"),
                          F.col(f"{side}.name").alias(f"{side}_name"), F.explode(facts).alias("fact"))
            .filter("fact.value IS NOT NULL")
            .withColumn("piece", F.explode(pieces(F.col(f"{side}_name"), errors)))
            .withColumns({"piece": F.xxhash64("fact.fact", "piece"), "fact": F.col("fact.value")})
        )

    # Only people who left before the end can return, and only who came after the start can be back.
    gone = keyed("last", _own_pieces).filter(F.col("last_seen") < F.lit(end))
    came = keyed("first", _matching_pieces).filter(F.col("first_seen") > F.lit(start))
    # Each person has many pieces, so neither side is small, though the stored people may be.
    return (
        gone.hint("merge").join(came, ["piece", "fact"]).filter("last_seen < first_seen")
        .withColumn("distance", F.levenshtein("last_name", "first_name", errors)).filter("distance >= 0")
        .select(F.col("last_id").alias("old_id"), F.col("first_id").alias("new_id"), "last_seen", "first_seen", "distance")
        .distinct()
    )


def one_to_one(pairs: DataFrame) -> DataFrame:
    """The pairs left if the best is taken again and again, and others with one of its ids are dropped.

    Best is the smallest distance, then the latest ``last_seen``, then the
    smallest ids. Each round takes every pair that is the best of both its
    ids, which leads to the same choice. People of the same name and hire date
    who all come back take a round each.
    """
    order = F.struct("distance", F.datediff(F.lit("1970-01-01"), "last_seen").alias("age"), "old_id", "new_id")
    rest, taken = pairs.withColumn("order", order).checkpoint(), []
    while not rest.isEmpty():
        best = [rest.groupBy(side).agg(F.min("order").alias("order")).select("order") for side in ("old_id", "new_id")]
        taken.append(rest.join(best[0].intersect(best[1]), "order", "left_semi").checkpoint())
        for side in ("old_id", "new_id"):
            rest = rest.join(taken[-1].select(side), side, "left_anti")
        rest = rest.select(*pairs.columns, "order").checkpoint()
    found = rest
    for part in taken:
        found = found.unionByName(part)
    return found.select(*pairs.columns)


def returned_people(snaps: DataFrame, errors: int = 2) -> DataFrame:
    """One row per person found to have returned under a new id, each id used once as old and once as new.

    Columns: old_id, new_id, last_seen (of the old id), first_seen (of the new
    one), distance (characters by which the names differ, at most ``errors``).
    """
    return one_to_one(candidates(snaps, errors))
