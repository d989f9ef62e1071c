"""Spark session defaults and shared-storage locations for the jobs."""

from __future__ import annotations

from pyspark.sql import SparkSession

DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(master: str | None = None, app_name: str = "immunolytics", conf: dict | None = None) -> SparkSession:
    """A session with adaptive execution on; ``conf`` overrides the defaults."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for k, v in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(k, v)
    return builder.getOrCreate()


def warehouse_dir(spark: SparkSession) -> str:
    """The catalog's warehouse location (shared storage on a cluster)."""
    return spark.conf.get("spark.sql.warehouse.dir").rstrip("/")


def checkpoint_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder, from ``spark.checkpoint.dir``.

    When the session names none, a folder under the warehouse is used and
    recorded in the session so that later jobs agree on it.
    """
    current = spark.conf.get("spark.checkpoint.dir", None)
    if not current:
        current = f"{warehouse_dir(spark)}/_checkpoints"
        spark.conf.set("spark.checkpoint.dir", current)
    return current.rstrip("/")
