"""Session helpers: a tuned SparkSession builder and the shared work folder."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings every dockflow job relies on.  AQE re-plans joins and coalesces small shuffle
# partitions at run time, and splits skewed join partitions (one hub station can carry a
# large share of all rows).
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(master: str | None = None, app_name: str = "dockflow",
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a SparkSession with dockflow's defaults, overridable by ``conf``."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def work_dir(spark: SparkSession) -> str:
    """Return the shared folder for materialised intermediates.

    This is the cluster's ``spark.checkpoint.dir``: a folder every executor can reach,
    so written tables and checkpoints survive the loss of an executor.
    """
    path = spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        path = spark.sparkContext.getCheckpointDir()
    if not path:
        raise RuntimeError("spark.checkpoint.dir is not set; dockflow needs a shared folder")
    return path


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Make ``DataFrame.checkpoint`` usable, pointing it at ``spark.checkpoint.dir``."""
    sc = spark.sparkContext
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(work_dir(spark))
    return work_dir(spark)


def new_run_dir(spark: SparkSession, label: str) -> str:
    """A fresh, uniquely named folder below the shared work folder for one run."""
    base = work_dir(spark).rstrip("/")
    return f"{base}/dockflow-{label}-{uuid.uuid4().hex[:12]}"


def saved(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` as Parquet to the shared work folder and return it as read from there.

    Later steps then survive the loss of an executor without repeating the work before it.
    """
    path = new_run_dir(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def shuffled(df: DataFrame) -> DataFrame:
    """Let joins with ``df`` shuffle both sides, however small its files are.

    Spark judges a saved table by its compressed size.  Columns of repeated numbers take many times
    that room once the driver builds a table of them to broadcast.
    """
    return df.hint("merge")
