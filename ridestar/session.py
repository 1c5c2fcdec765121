"""Session settings and shared storage locations.

Jobs that materialise intermediate results (checkpoints, snapshot tables,
stream checkpoints) write them under the cluster's shared checkpoint folder,
read from ``spark.checkpoint.dir``. Only when a session has none (a local
run) is one chosen under the session's warehouse folder.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings every job of this library relies on: runtime re-planning, UTC
# rendering of dates and hours, and no web UI.
RECOMMENDED_CONF: dict[str, str] = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
}


def build_session(master: str = "local[*]", shuffle_partitions: int = 8,
                  app_name: str = "ridestar", extra: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the library's recommended settings."""
    builder = SparkSession.builder.master(master).appName(app_name)
    conf = dict(RECOMMENDED_CONF)
    conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for k, v in conf.items():
        builder = builder.config(k, v)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def checkpoint_root(spark: SparkSession, fallback: str | None = None) -> str:
    """Shared folder for checkpoints and work tables.

    Uses ``spark.checkpoint.dir`` when the session names one. Only when it is
    unset (a local run) is ``fallback`` used, or else a folder under the
    session's warehouse; the context's checkpoint folder is set to match.
    """
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = fallback or (spark.conf.get("spark.sql.warehouse.dir", "spark-warehouse").rstrip("/")
                            + "/_ridestar_checkpoints")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(root)
    return root


def fresh_dir(spark: SparkSession, purpose: str) -> str:
    """A new, unused folder under the shared checkpoint root."""
    root = checkpoint_root(spark)
    return f"{root.rstrip('/')}/{purpose}-{uuid.uuid4().hex[:12]}"


def saved(rows: DataFrame, purpose: str) -> DataFrame:
    """The same rows, computed once and kept as a table under the shared checkpoint root.

    For jobs that use them several times: each use then reads only the columns it needs.
    """
    path = fresh_dir(rows.sparkSession, purpose)
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def table_path(source_dir: str, name: str) -> str:
    """Path of a delivered table: ``name.parquet`` or ``name.json`` in a folder."""
    base = source_dir.rstrip("/")
    parquet = f"{base}/{name}.parquet"
    json_path = f"{base}/{name}.json"
    if base.startswith(("/", "file:")):
        local = base[5:] if base.startswith("file:") else base
        if not os.path.exists(f"{local}/{name}.parquet") and os.path.exists(f"{local}/{name}.json"):
            return json_path
    return parquet
