"""Session construction and shared-folder handling.

Jobs that cut lineage (surrogate keys, ranks) or write layer tables need a
folder that every executor can reach.  On a cluster that folder is the one
named by ``spark.checkpoint.dir``; it is read from the session and never
replaced.  Only a local session without that setting gets a private
scratch folder, which is what tests and single-machine runs use.
"""

from __future__ import annotations

import datetime as _dt
import os
import tempfile
import uuid

from pyspark.sql import SparkSession

# Business load date of the feeds: the clock the cleansing rules compare
# against (future birth dates, recency, ages).  One value per run.
LOAD_DATE = _dt.datetime(2025, 1, 1, 0, 0, 0)


def build_session(master: str = "local[*]", shuffle_partitions: int = 8,
                  app_name: str = "starloom", extra: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the warehouse relies on.

    Adaptive execution re-plans joins and coalesces partitions at run time,
    skew-join splitting handles hot keys in sort-merge joins, and the
    session time zone is pinned so date arithmetic never depends on the host.
    Generated methods above 8000 bytes of bytecode -- the size the JVM stops
    compiling -- make Spark split the stage instead of running one huge
    method in the interpreter; cleaning expressions inlined into filters
    otherwise hit that limit.
    """
    builder = (SparkSession.builder.master(master).appName(app_name)
               .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
               .config("spark.sql.adaptive.enabled", "true")
               .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
               .config("spark.sql.adaptive.skewJoin.enabled", "true")
               .config("spark.sql.session.timeZone", "UTC")
               .config("spark.sql.codegen.hugeMethodLimit", "8000")
               .config("spark.ui.enabled", "false")
               .config("spark.sql.ansi.enabled", "true"))
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def shared_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and written tables.

    Uses ``spark.checkpoint.dir`` when the session names one.  A local
    session without it gets a fresh scratch folder (set once per session);
    a cluster session without it is an error, because a machine-local
    folder would not survive the loss of an executor.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        if not spark.sparkContext.getCheckpointDir():
            spark.sparkContext.setCheckpointDir(configured)
        return configured.rstrip("/")
    if not _is_local(spark):
        raise RuntimeError("spark.checkpoint.dir must name a shared folder on a cluster")
    scratch = tempfile.mkdtemp(prefix="starloom-")
    spark.conf.set("spark.checkpoint.dir", scratch)
    spark.sparkContext.setCheckpointDir(os.path.join(scratch, "checkpoints"))
    return scratch


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Make sure reliable ``DataFrame.checkpoint()`` has a shared folder."""
    root = shared_root(spark)
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(os.path.join(root, "checkpoints"))


def new_work_dir(spark: SparkSession, purpose: str) -> str:
    """A new, unique folder path under the shared root for one run's output."""
    return f"{shared_root(spark)}/{purpose}-{uuid.uuid4().hex[:12]}"


def as_of_literal(as_of: _dt.datetime):
    """The load time as a TIMESTAMP_NTZ literal, independent of time zones."""
    from pyspark.sql import functions as F
    return F.lit(as_of.strftime("%Y-%m-%d %H:%M:%S")).cast("timestamp_ntz")
