"""De-identification: salted name pseudonyms, a token vault, re-identification and bands.

Pseudonymised is not anonymous: ids and hire dates survive, and anyone with
the salt can test guessed names. The vault holds clear text and must be
stored with stricter access than the release.
"""

from __future__ import annotations

import json
import secrets

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakeshore.functions.privacy import band, salted_token
from lakeshore.operators.layers import headcount, snapshots
from lakeshore.plans.export_sql import EXPORT_LAYERS_SQL, SALARY_BAND_SQL
from lakeshore.plans.medallion import current_employees, typed
from lakeshore.session import new_schema_name, new_workspace
from lakeshore.sources.releases import PART, Release
from lakeshore.sources.tables import read_if_exists, read_input, write_parquet

_W = "WITH " + EXPORT_LAYERS_SQL

# Session setting that holds the salt for name tokens.
SALT_SETTING = "lakeshore.privacy.salt"

# Salt of the reference SQL below. It is public, so it protects nothing: pass a secret one.
EXAMPLE_SALT = "lakeshore-example-salt"

# Vault labels of the tokenised columns, and the release columns they feed.
TOKENISED = (("FIRST_NAME", "first_name"), ("LAST_NAME", "last_name"))

RELEASE_COLUMNS = ("employee_id", "hire_date", "commission_pct", "manager_id", "department_id")

# Direct identifiers that never leave in a release.
IDENTIFYING_COLUMNS = ("first_name", "last_name", "email", "phone_number", "job_id", "salary")


def resolve_salt(spark: SparkSession, salt: str | None = None) -> str:
    """The salt from the argument, else from the session setting; fails without either."""
    if salt:
        return salt
    configured = spark.conf.get(SALT_SETTING, None)
    if configured:
        return configured
    raise ValueError(f"name tokens need a secret salt: pass one or set {SALT_SETTING}")


def pseudonymize(rows: DataFrame, salt: str) -> DataFrame:
    """Keep the release columns and add ``<name>_pseudo`` tokens; drop every identifier."""
    missing = [c for c in (*RELEASE_COLUMNS, *[c for _, c in TOKENISED]) if c not in rows.columns]
    if missing:
        raise ValueError(f"columns not found: {missing}")
    out = rows.select(
        *RELEASE_COLUMNS,
        *[salted_token(c, salt).alias(f"{c}_pseudo") for _, c in TOKENISED],
    )
    leaked = set(out.columns) & set(IDENTIFYING_COLUMNS)
    if leaked:
        raise ValueError(f"identifying columns in the release: {sorted(leaked)}")
    return out


def vault_entries(rows: DataFrame) -> DataFrame:
    """Distinct (column_name, value) pairs of the tokenised name columns, NULLs dropped."""
    pairs = rows.select(
        F.inline(F.array(*[F.struct(F.lit(label).alias("column_name"), F.col(c).alias("value")) for label, c in TOKENISED]))
    )
    return pairs.filter(F.col("value").isNotNull()).distinct()


def build_vault(rows: DataFrame, salt: str) -> DataFrame:
    """Token vault: one row per distinct (column_name, value) with its token.

    Tokens are computed after de-duplication, once per distinct name.
    """
    return vault_entries(rows).withColumn("token", salted_token("value", salt))


def reidentify(release: DataFrame, vault: DataFrame) -> DataFrame:
    """Restore clear names through the vault: one left join per token column.

    The vault is unique per (column_name, token), so the row count of the
    release is kept; an unknown or NULL token gives NULL.
    """
    out = release
    for label, c in TOKENISED:
        part = vault.filter(F.col("column_name") == label).select(
            F.col("token").alias(f"_{c}_token"), F.col("value").alias(c)
        )
        out = out.join(part, out[f"{c}_pseudo"] == part[f"_{c}_token"], "left").drop(f"_{c}_token")
    return out.select("employee_id", *[c for _, c in TOKENISED])


def deidentify_release(
    spark: SparkSession, sf_dir: str, salt: str | None = None, path: str | None = None, vault_path: str | None = None
) -> DataFrame:
    """Publish current employees with name pseudonyms at ``path``, and keep the token vault at ``vault_path``.

    Give the vault a folder that readers of the release can't open.
    """
    salt = resolve_salt(spark, salt)
    path = path or new_workspace(spark, "release")
    cur = current_employees(spark, sf_dir)
    write_parquet(pseudonymize(cur, salt), path)
    write_parquet(build_vault(cur, salt), vault_path or new_workspace(spark, "vault"))
    return spark.read.parquet(path)


DEIDENTIFY_RELEASE_SQL = (
    _W + f" SELECT employee_id, hire_date, commission_pct, manager_id, department_id, "
    f"sha256('{EXAMPLE_SALT}' || first_name) AS first_name_pseudo, "
    f"sha256('{EXAMPLE_SALT}' || last_name) AS last_name_pseudo FROM latest"
)


def token_vault_build(spark: SparkSession, sf_dir: str, salt: str | None = None, path: str | None = None) -> DataFrame:
    """Build and write the token vault for the current employees' names."""
    salt = resolve_salt(spark, salt)
    path = path or new_workspace(spark, "vault") + "/vault"
    write_parquet(build_vault(current_employees(spark, sf_dir), salt), path)
    return spark.read.parquet(path)


TOKEN_VAULT_BUILD_SQL = (
    _W + ", v AS (SELECT DISTINCT 'FIRST_NAME' AS column_name, first_name AS value FROM latest WHERE first_name IS NOT NULL "
    "UNION SELECT DISTINCT 'LAST_NAME', last_name FROM latest WHERE last_name IS NOT NULL) "
    f"SELECT column_name, value, sha256('{EXAMPLE_SALT}' || value) AS token FROM v"
)


def reidentify_release(spark: SparkSession, sf_dir: str, salt: str | None = None) -> DataFrame:
    """Publish a release and its vault, then restore the clear names through the vault."""
    vault_path = new_workspace(spark, "vault")
    release = deidentify_release(spark, sf_dir, salt, vault_path=vault_path)
    return reidentify(release, spark.read.parquet(vault_path))


REIDENTIFY_RELEASE_SQL = _W + " SELECT employee_id, first_name, last_name FROM latest"


def refresh_vault(spark: SparkSession, vault_path: str, rows: DataFrame, salt: str) -> None:
    """Merge the names of ``rows`` into the vault at ``vault_path``.

    Only names absent from the vault are appended, so existing tokens are
    never rewritten and merging the same rows twice adds nothing.
    """
    entries = vault_entries(rows)
    existing = read_if_exists(spark, vault_path)
    if existing is not None:
        entries = entries.join(existing.select("column_name", "value"), ["column_name", "value"], "left_anti")
    entries.withColumn("token", salted_token("value", salt)).write.mode("append").parquet(vault_path)


def vault_incremental_refresh(spark: SparkSession, sf_dir: str, salt: str | None = None, path: str | None = None) -> DataFrame:
    """Keep one vault for every name ever exported: merge every export's names into it."""
    salt = resolve_salt(spark, salt)
    path = path or new_workspace(spark, "vault") + "/vault"
    refresh_vault(spark, path, typed(spark, sf_dir), salt)
    return spark.read.parquet(path)


VAULT_INCREMENTAL_REFRESH_SQL = (
    _W + ", v AS (SELECT DISTINCT 'FIRST_NAME' AS column_name, first_name AS value FROM typed WHERE first_name IS NOT NULL "
    "UNION SELECT DISTINCT 'LAST_NAME', last_name FROM typed WHERE last_name IS NOT NULL) "
    f"SELECT column_name, value, sha256('{EXAMPLE_SALT}' || value) AS token FROM v"
)


# --------------------------------------------------------------------------- value bands


def banded(rows: DataFrame) -> DataFrame:
    """Add ``salary_band`` from ``salary``."""
    return rows.withColumn("salary_band", band("salary"))


def salary_band_release(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Current employees with salary generalised into five bands; only the two ids kept."""
    return banded(current_employees(spark, sf_dir)).select("employee_id", "department_id", "salary_band")


SALARY_BAND_RELEASE_SQL = _W + f" SELECT employee_id, department_id, {SALARY_BAND_SQL} AS salary_band FROM latest"


def salary_band_distribution(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Current employees per department and salary band."""
    return headcount(salary_band_release(spark, sf_dir), ["department_id", "salary_band"])


SALARY_BAND_DISTRIBUTION_SQL = (
    _W + f" SELECT department_id, {SALARY_BAND_SQL} AS salary_band, count(*) AS headcount FROM latest GROUP BY ALL"
)


def release_group_sizes(spark: SparkSession, sf_dir: str, k: int = 5) -> DataFrame:
    """Sizes of the groups sharing department, salary band and hire year; flags groups below ``k``."""
    rows = banded(current_employees(spark, sf_dir)).select(
        "department_id", "salary_band", F.year("hire_date").cast("int").alias("hire_year")
    )
    return headcount(rows, ["department_id", "salary_band", "hire_year"], "group_size").withColumn(
        "below_k", F.col("group_size") < F.lit(k)
    )


RELEASE_GROUP_SIZES_SQL = (
    _W + f" SELECT department_id, {SALARY_BAND_SQL} AS salary_band, CAST(year(hire_date) AS INTEGER) AS hire_year, "
    "count(*) AS group_size, count(*) < 5 AS below_k FROM latest GROUP BY ALL"
)


def k_anonymous(people: DataFrame, k: int) -> DataFrame:
    """``people`` with the ``level`` at which each may be released, NULL if never.

    Level 1 keeps department, band and hire year, level 2 department and band,
    level 3 the band alone. Whoever's group is smaller than ``k`` waits for the
    next level. Levels are found on one row per distinct combination.
    """
    keys = ["department_id", "salary_band", "hire_year"]
    levels = {1: keys, 2: ["department_id", "salary_band"], 3: ["salary_band"]}
    groups = people.groupBy(*keys).agg(F.count(F.lit(1)).alias("left"), F.lit(None).cast("int").alias("level"))
    for level, columns in levels.items():
        groups = groups.withColumn("size", F.sum("left").over(Window.partitionBy(*columns))).withColumn(
            "level", F.when((F.col("left") > 0) & (F.col("size") >= k), level).otherwise(F.col("level"))
        ).withColumn("left", F.when(F.col("level").isNull(), F.col("left")).otherwise(0))
    groups = groups.select(*[F.col(c).alias(f"_{c}") for c in keys], "level")
    return people.join(groups, [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in keys]).select(*keys, "level")


def k_anonymous_release(spark: SparkSession, sf_dir: str, k: int = 5, base: str | None = None) -> DataFrame:
    """Publish department, salary band and hire year so that at least ``k`` people share every row.

    Writes ``release`` and, with the number of employees in no such group,
    ``withheld`` under ``base``; returns the release.
    """
    base = base or new_workspace(spark, "k-anonymous")
    people = banded(current_employees(spark, sf_dir)).select(
        "department_id", "salary_band", F.year("hire_date").alias("hire_year"))
    levels = k_anonymous(people, k)
    release = levels.filter("level IS NOT NULL").select(
        "level",
        F.when(F.col("level") < 3, F.col("department_id")).alias("department_id"),
        "salary_band",
        F.when(F.col("level") < 2, F.col("hire_year")).alias("hire_year"),
    )
    write_parquet(release, f"{base}/release")
    write_parquet(levels.filter("level IS NULL").agg(F.count(F.lit(1)).alias("employees")), f"{base}/withheld")
    return spark.read.parquet(f"{base}/release")


K_ANONYMOUS_RELEASE_SQL = (
    _W + f", p AS (SELECT department_id AS d, {SALARY_BAND_SQL} AS b, CAST(year(hire_date) AS INTEGER) AS y FROM latest), "
    "a AS (SELECT *, count(*) OVER (PARTITION BY d, b, y) AS n FROM p), "
    "a2 AS (SELECT *, count(*) OVER (PARTITION BY d, b) AS n2 FROM a WHERE n < 5), "
    "a3 AS (SELECT *, count(*) OVER (PARTITION BY b) AS n3 FROM a2 WHERE n2 < 5) "
    "SELECT 1 AS level, d AS department_id, b AS salary_band, y AS hire_year FROM a WHERE n >= 5 "
    "UNION ALL SELECT 2, d, b, NULL FROM a2 WHERE n2 >= 5 UNION ALL SELECT 3, NULL, b, NULL FROM a3 WHERE n3 >= 5"
)


def salary_band_trend(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Headcount per salary band at every export date."""
    return headcount(banded(snapshots(typed(spark, sf_dir))), ["export_date", "salary_band"])


SALARY_BAND_TREND_SQL = (
    _W + f" SELECT export_date, {SALARY_BAND_SQL} AS salary_band, count(*) AS headcount FROM snap GROUP BY ALL"
)


# --------------------------------------------------------------------------- counts that hide single people


def geometric_noise(epsilon: float) -> F.Column:
    """A random integer k for each row, with a probability proportional to exp(-epsilon * |k|)."""
    def steps() -> F.Column:
        return F.floor(-F.log(1 - F.rand(secrets.randbits(63))) / epsilon)

    return steps() - steps()


def release_private_counts(
    exact: DataFrame, schema: str, table: str, count: str, epsilon: float = 1.0, budget: float = 10.0
) -> DataFrame:
    """Store ``exact`` as ``schema.table`` with noise added to its column ``count``; returns the stored rows.

    One person more or less changes the probability of any result by a factor
    of exp(epsilon) at most. Each release spends its epsilon. One that would take
    the sum above ``budget`` raises an error and writes nothing. Counts that were
    released before with the same epsilon come back as they were, at no cost:
    fresh noise each time would average out. Readers may see ``table``
    but not ``schema.releases``, which has checksums of exact counts.
    """
    if epsilon <= 0:
        raise ValueError("epsilon must be above 0")
    spark, release = exact.sparkSession, Release(exact.sparkSession, schema)
    rows = exact.agg(F.sum(F.xxhash64(*exact.columns).cast("decimal(38,0)")), F.count(F.lit(1))).first()
    about = {"table": table, "epsilon": epsilon, "input": f"{rows[0]}/{rows[1]}"}
    spent = 0.0
    for earlier in spark.table(f"{schema}.releases").select("parts", "note").collect():
        if json.loads(earlier["note"]) == about:
            stored = spark.table(f"{schema}.{table}_rows")
            return stored.filter(F.col(PART).isin(earlier["parts"][table])).select(exact.columns)
        spent += json.loads(earlier["note"])["epsilon"]
    if spent + epsilon > budget * (1 + 1e-9):
        raise PermissionError(f"{spent} of the privacy budget of {budget} is spent; {epsilon} more would exceed it")
    release.replace(table, exact.withColumn(count, F.col(count) + geometric_noise(epsilon)))
    return spark.table(release.publish(json.dumps(about))[table])


def private_headcount_release(
    spark: SparkSession, sf_dir: str, epsilon: float = 1.0, budget: float = 10.0, schema: str | None = None
) -> DataFrame:
    """Publish headcounts per listed department, and of everyone else, that hide whether any one person is employed."""
    listed = read_input(spark, sf_dir, "departments").select("department_id")
    counts = headcount(current_employees(spark, sf_dir), "department_id").select(
        F.col("department_id").cast("long").alias("id"), "headcount")
    joined = listed.withColumn("listed", F.lit(True)).join(counts, F.col("department_id") == F.col("id"), "full")
    others = joined.filter("listed IS NULL").agg(F.sum("headcount").alias("headcount")).select(
        F.lit(None).cast("long").alias("department_id"), "headcount")
    exact = joined.filter("listed").select("department_id", "headcount").union(others).select(
        "department_id", F.coalesce("headcount", F.lit(0)).alias("released_headcount"))
    return release_private_counts(
        exact, schema or new_schema_name("release"), "private_headcount", "released_headcount", epsilon, budget)
