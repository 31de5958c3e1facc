"""Session settings the jobs rely on, and shared folders for intermediate tables."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

# Runtime SQL settings applied when the caller has not chosen a value.
# Adaptive execution re-plans joins from measured shuffle sizes: a side that
# turns out small is broadcast, skewed partitions are split.  This is how the
# jobs broadcast tables whose size grows with the input (stop lists, timing
# patterns, catalog rows) only after their real size has been measured, and
# how the trip records of a very large line file are spread over several
# tasks in the interval joins by file.  Skewed partitions are split even
# where that costs an extra shuffle, since one line file may hold a large
# share of all trips.  Joins and groupings reuse a partitioning by some of their
# keys, such as that of the trips by file and block of lines.
_DEFAULTS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.requireAllClusterKeysForCoPartition": "false",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.localShuffleReader.enabled": "true",
}


def configure_session(spark: SparkSession) -> SparkSession:
    """Apply the adaptive-execution defaults unless already set."""
    for key, value in _DEFAULTS.items():
        try:
            current = spark.conf.get(key, None)
        except Exception:
            current = None
        if current is None:
            spark.conf.set(key, value)
    return spark


def checkpoint_dir(spark: SparkSession) -> str:
    """Shared folder for checkpoints and intermediate tables.

    Taken from the context or from ``spark.checkpoint.dir``; a session with
    neither uses a folder below its SQL warehouse, which every executor can
    reach as well.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get("spark.checkpoint.dir", None)
    if not configured:
        configured = f"{spark.conf.get('spark.sql.warehouse.dir').rstrip('/')}/_checkpoints"
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


class Scratch:
    """Intermediate tables of one job, as Parquet in the shared folder.

    A written table cuts the lineage: a lost executor costs the tasks it was
    running, not the steps before the table.
    """

    def __init__(self, spark: SparkSession, job: str):
        self.spark = spark
        self.root = f"{checkpoint_dir(spark).rstrip('/')}/{job}-{uuid.uuid4().hex[:12]}"

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def write(self, df: DataFrame, name: str, **options: str) -> DataFrame:
        """Write ``df`` and return it as read from the written files."""
        df.write.options(**options).parquet(self.path(name))
        return self.read(name, df)

    def read(self, name: str, like: DataFrame) -> DataFrame:
        return self.spark.read.schema(like.schema).parquet(self.path(name))

    def drop(self, name: str) -> None:
        """Delete a table that this object has written."""
        path = self.spark._jvm.org.apache.hadoop.fs.Path(self.path(name))
        path.getFileSystem(self.spark._jsc.hadoopConfiguration()).delete(path, True)
