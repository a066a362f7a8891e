import os
import sys
import tempfile

import pytest
from hypothesis import HealthCheck, settings
from pyspark.sql import SparkSession

from lakeshore.plans.privacy import EXAMPLE_SALT

sys.path.insert(0, os.path.dirname(__file__))

# Every example runs Spark jobs, so the default search is small; set
# HYPOTHESIS_PROFILE=thorough for a longer one.
for _name, _examples in (("spark", 6), ("thorough", 40)):
    settings.register_profile(
        _name, max_examples=_examples, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture]
    )
settings.load_profile(os.environ.get("HYPOTHESIS_PROFILE", "spark"))


@pytest.fixture(scope="session")
def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    session = (
        SparkSession.builder.master("local[8]")
        .appName("lakeshore-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("lakeshore.privacy.salt", EXAMPLE_SALT)
        .config("spark.sql.warehouse.dir", tempfile.mkdtemp(prefix="warehouse-"))
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    if not session.conf.get("spark.checkpoint.dir", None):
        folder = tempfile.mkdtemp(prefix="lakeshore-tests-")
        session.conf.set("spark.checkpoint.dir", folder)
        session.sparkContext.setCheckpointDir(folder)
    yield session


@pytest.fixture(autouse=True)
def no_views_left(request):
    """Temporary views belong to the shared session, so each test drops those it made."""
    yield
    if "spark" in request.fixturenames:
        session = request.getfixturevalue("spark")
        for table in session.catalog.listTables():
            if table.isTemporary:
                session.catalog.dropTempView(table.name)
