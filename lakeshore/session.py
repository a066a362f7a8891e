"""Where jobs keep the tables they write.

Managed tables go to the folder of their catalog schema, by default in the
warehouse (``spark.sql.warehouse.dir``). Everything without a path of its own,
such as models and streaming checkpoints, goes under the folder the cluster
names in ``spark.checkpoint.dir`` (a shared file system that every executor
and the driver can reach). Nothing is written to a machine-local temporary
folder.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def shared_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder every executor can reach"
        )
    return root.rstrip("/")


def new_workspace(spark: SparkSession, label: str) -> str:
    """A fresh folder under the shared root for one run of a job."""
    return f"{shared_root(spark)}/lakeshore/{label}-{uuid.uuid4().hex[:12]}"


def new_schema_name(label: str) -> str:
    """A fresh catalog schema name for one run of a job."""
    return f"{label}_{uuid.uuid4().hex[:10]}"


def ensure_schema(spark: SparkSession, schema: str, location: str | None = None) -> None:
    """Create a catalog schema if it is absent, optionally at a given folder."""
    if location:
        spark.sql(f"CREATE SCHEMA IF NOT EXISTS `{schema}` LOCATION '{location}'")
    else:
        spark.sql(f"CREATE SCHEMA IF NOT EXISTS `{schema}`")
