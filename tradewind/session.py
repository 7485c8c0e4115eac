"""Session settings the jobs rely on.

Timestamps without a zone (trade wall-clock times) and instants (arrival
times) meet in several jobs; all conversions are written for a UTC session, so
every plan calls :func:`ensure_utc` first.  :func:`recommended_conf` lists the
settings a cluster deployment should start with.
"""

from __future__ import annotations

import os
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

UTC = "UTC"


def ensure_utc(spark: SparkSession) -> None:
    """Pin the session time zone to UTC (a no-op when it already is)."""
    if spark.conf.get("spark.sql.session.timeZone", None) != UTC:
        spark.conf.set("spark.sql.session.timeZone", UTC)


def recommended_conf() -> dict[str, str]:
    """Settings for running the jobs at scale.

    AQE re-plans joins from measured shuffle sizes (so a side is broadcast
    only after Spark has seen that it is small), coalesces small shuffle
    partitions and splits skewed join partitions.  Arrow makes the few pandas
    stages columnar.  RocksDB keeps streaming state off the JVM heap.
    """
    return {
        "spark.sql.session.timeZone": UTC,
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.execution.arrow.pyspark.enabled": "true",
        "spark.sql.streaming.stateStore.providerClass":
            "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    }


def configure(spark: SparkSession) -> SparkSession:
    """Apply :func:`recommended_conf` to a live session (runtime-settable keys only)."""
    for key, value in recommended_conf().items():
        try:
            spark.conf.set(key, value)
        except AnalysisException:
            # A static setting cannot change on a live session; it keeps its value.
            continue
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """Shared folder for checkpoints and intermediate tables.

    This is ``spark.checkpoint.dir``, the folder that every executor can reach.
    It can only be set when a session starts.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if root:
        return root
    raise RuntimeError("spark.checkpoint.dir is not set; point it at a folder shared by all executors")


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh sub-folder of the shared checkpoint folder for one run of ``name``."""
    return os.path.join(checkpoint_root(spark), f"{name}-{uuid.uuid4().hex[:12]}")


def materialize(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once as parquet in the shared checkpoint folder and read it back.

    Used where a plan reads an expensive input (a Python decode) in several
    branches: the input is computed once, lineage is cut, and a lost executor
    costs a re-read of the table, not a re-run of the decode.
    """
    spark = df.sparkSession
    path = scratch_path(spark, name)
    df.write.parquet(path)
    return spark.read.parquet(path)
