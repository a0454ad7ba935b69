"""Session settings and the shared scratch location for jobs that write tables."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings the jobs are designed for: adaptive execution re-plans joins and partition counts at
# runtime and splits skewed join partitions (one retailer can hold a large share of the sales).
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
}


def build_session(master: str = "local[*]", shuffle_partitions: int = 8, app_name: str = "salesmart",
                  extra: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the recommended settings; for local runs and tests."""
    builder = (SparkSession.builder.master(master).appName(app_name)
               .config("spark.ui.enabled", "false").config("spark.ui.showConsoleProgress", "false")
               .config("spark.sql.shuffle.partitions", str(shuffle_partitions)))
    for key, value in {**RECOMMENDED_CONF, **(extra or {})}.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    ensure_checkpoint_dir(spark)
    return spark


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Return the cluster's shared checkpoint folder, from `spark.checkpoint.dir`.

    Only a local session without the setting gets a fresh folder of its own; a cluster session
    must name a shared folder, because executors and restarts have to see the same files. A
    session without a SparkContext (Spark Connect) must have the setting.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    try:
        sc = spark.sparkContext
    except Exception:
        if not configured:
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
        return configured
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = configured or sc.getConf().get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir()
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
    folder = tempfile.mkdtemp(prefix="salesmart-ckpt-")
    sc.setCheckpointDir(folder)
    return sc.getCheckpointDir()


def write_once(df: DataFrame, label: str) -> DataFrame:
    """Write `df` to a new scratch folder and read it back.

    Readers then share one computation, a lost executor costs a reread, and Spark knows the table's
    true size, so it broadcasts a small one and can split skewed partitions when joining a large one.
    """
    path = scratch_root(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def scratch_root(spark: SparkSession, label: str = "run") -> str:
    """A new, unique folder under the shared checkpoint folder for one job's tables."""
    base = spark.conf.get("spark.checkpoint.dir", None)
    if not base:
        base = os.path.dirname(ensure_checkpoint_dir(spark).rstrip("/"))
    return f"{base.rstrip('/')}/salesmart-{label}-{uuid.uuid4().hex[:12]}"
