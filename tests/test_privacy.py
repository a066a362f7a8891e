"""Salted tokens, the vault, re-identification and bands on hand-written rows."""

import hashlib
import tempfile
from collections import Counter

import pytest
from pyspark.sql import functions as F

from lakeshore.functions.privacy import SALARY_BAND_LABELS, band, salted_token
from lakeshore.plans.privacy import build_vault, k_anonymous, pseudonymize, refresh_vault, reidentify

SALT = "test-salt"  # made up for the test

ROWS = [
    # employee_id, first_name, last_name, hire_date, commission_pct, manager_id, department_id, email, phone, job, salary
    (1, "Ann", "Lee", None, None, None, 10, "ALEE", "1", "J", 3000.0),
    (2, "Ann", "Ann", None, None, 1, 10, "AANN", "2", "J", 2999.99),
    (3, None, "", None, None, 1, 20, "X", "3", "J", None),
    (4, "Zoë", "伟艳 王", None, None, 1, 20, "Z", "4", "J", 12000.0),
]
SCHEMA = ("employee_id bigint, first_name string, last_name string, hire_date date, commission_pct double, "
          "manager_id bigint, department_id int, email string, phone_number string, job_id string, salary double")


def _sha(value):
    return hashlib.sha256((SALT + value).encode("utf-8")).hexdigest()


def test_tokens_match_sha256_and_null_stays_null(spark):
    df = spark.createDataFrame([("Ann",), ("",), (None,), ("Zoë",)], "v string")
    got = [r[0] for r in df.select(salted_token("v", SALT)).collect()]
    assert got == [_sha("Ann"), _sha(""), None, _sha("Zoë")]
    other = [r[0] for r in df.select(salted_token("v", "another")).collect()]
    assert other[0] != got[0]
    with pytest.raises(ValueError):
        salted_token("v", None)


def test_release_has_no_identifiers_and_round_trips(spark):
    rows = spark.createDataFrame(ROWS, SCHEMA)
    release = pseudonymize(rows, SALT)
    assert set(release.columns) == {"employee_id", "hire_date", "commission_pct", "manager_id", "department_id",
                                    "first_name_pseudo", "last_name_pseudo"}
    vault = build_vault(rows, SALT)
    # "Ann" is both a first and a last name: one vault row under each column
    assert sorted((r[0], r[1]) for r in vault.collect()) == sorted(
        [("FIRST_NAME", "Ann"), ("FIRST_NAME", "Zoë"), ("LAST_NAME", "Lee"), ("LAST_NAME", "Ann"),
         ("LAST_NAME", ""), ("LAST_NAME", "伟艳 王")]
    )
    back = sorted(tuple(r) for r in reidentify(release, vault).collect())
    assert back == sorted((r[0], r[1], r[2]) for r in ROWS)


def test_unknown_token_gives_null(spark):
    rows = spark.createDataFrame(ROWS, SCHEMA)
    release = pseudonymize(rows, SALT).withColumn("first_name_pseudo", F.lit("0" * 64))
    back = reidentify(release, build_vault(rows, SALT))
    assert back.count() == len(ROWS)
    assert {r["first_name"] for r in back.collect()} == {None}


def test_bands_at_each_edge(spark):
    values = [None, 0.0, 2999.99, 3000.0, 4999.99, 5000.0, 7999.99, 8000.0, 11999.99, 12000.0, 1e9]
    df = spark.createDataFrame([(v,) for v in values], "s double")
    got = [r[0] for r in df.select(band("s")).collect()]
    a, b, c, d, e = SALARY_BAND_LABELS
    assert got == [None, a, a, b, b, c, c, d, d, e, e]
    assert b == "3000–4999"


def test_vault_refresh_is_idempotent_and_keeps_tokens(spark):
    path = tempfile.mkdtemp(prefix="vault-") + "/vault"
    first = spark.createDataFrame(ROWS[:2], SCHEMA)
    refresh_vault(spark, path, first, SALT)
    before = {(r[0], r[1]): r[2] for r in spark.read.parquet(path).collect()}
    refresh_vault(spark, path, first, SALT)
    refresh_vault(spark, path, spark.createDataFrame(ROWS, SCHEMA), SALT)
    after = {(r[0], r[1]): r[2] for r in spark.read.parquet(path).collect()}
    assert spark.read.parquet(path).count() == len(after) == 6
    assert all(after[k] == v for k, v in before.items())


def test_small_groups_wait_for_a_coarser_level(spark):
    # two share all three values; three share department and band; one more shares the band only; one is alone
    people = [(1, "low", 2001)] * 2 + [(2, "low", 2001), (2, "low", 2002), (None, "low", None), (3, "low", 2001), (1, None, 2001)]
    df = spark.createDataFrame(people, "department_id int, salary_band string, hire_year int")
    got = Counter(tuple(r) for r in k_anonymous(df, 2).collect())
    assert got == Counter({
        (1, "low", 2001, 1): 2, (2, "low", 2001, 2): 1, (2, "low", 2002, 2): 1,
        (None, "low", None, 3): 1, (3, "low", 2001, 3): 1, (1, None, 2001, None): 1,
    })
