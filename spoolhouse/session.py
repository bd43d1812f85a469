"""Session settings and per-run work areas.

Jobs that store tables (landing, curated, change and bookmark tables) keep them
in a catalog database whose location lies under the cluster's shared
``spark.checkpoint.dir`` (or, when that is unset, the catalog warehouse folder);
the folder is read from the session, never invented.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.sql import SparkSession

DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(master: str | None = None, app_name: str = "spoolhouse",
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create or reuse a session with the settings the jobs assume (UTC clock, AQE on)."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for stored work: the session's checkpoint folder, else its warehouse."""
    root = (spark.sparkContext.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
            or spark.conf.get("spark.sql.warehouse.dir", None))
    if not root:
        raise RuntimeError("neither spark.checkpoint.dir nor spark.sql.warehouse.dir is set")
    return root.rstrip("/")


@dataclass(frozen=True)
class Workspace:
    """A catalog database used by one run to hold its stored tables."""

    database: str
    location: str

    def table(self, name: str) -> str:
        return f"`{self.database}`.`{name}`"


def new_workspace(spark: SparkSession, label: str) -> Workspace:
    """Create a fresh database located under the shared checkpoint folder."""
    token = uuid.uuid4().hex[:12]
    database = f"{label}_{token}".lower()
    location = f"{checkpoint_root(spark)}/spoolhouse/{database}"
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}` LOCATION '{location}'")
    return Workspace(database, location)
