"""Where jobs keep the tables they write.

A warehouse is a folder on the cluster's shared file system.  Its default
location is a ``ledgerlens`` folder under the session's checkpoint folder
(``spark.checkpoint.dir``), so every executor sees the same files; a
``spark.ledgerlens.warehouse`` setting overrides it.  Only when neither is
set (a local session, as in tests) does the warehouse fall back to a fresh
temporary folder, which then also becomes the checkpoint folder.

Tables are plain Parquet folders addressed by path:

* append tables (the ledger, rejects) grow by idempotent appends keyed by a
  row identity, so a rerun after a failure writes no row twice;
* snapshot tables (budgets, users, rules, backfilled ledgers) are replaced by
  writing a new version folder; readers take the newest committed version,
  so a job never overwrites the version it is reading.
"""

from __future__ import annotations

import hashlib
import re
import tempfile
import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

WAREHOUSE_CONF = "spark.ledgerlens.warehouse"
SNAPSHOT_PREFIX = "v="


def checkpoint_root(spark: SparkSession) -> str:
    """The session's shared checkpoint folder.

    Only a local session without one gets a fresh temporary folder; on a
    cluster a missing setting is an error, since executors must share it.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        return configured.rstrip("/")
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    if not sc.master.startswith("local"):
        raise ValueError("set spark.checkpoint.dir to a folder shared by the cluster")
    local = tempfile.mkdtemp(prefix="ledgerlens-checkpoints-")
    sc.setCheckpointDir(local)
    return sc.getCheckpointDir().rstrip("/")


def hadoop_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, p


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, p = hadoop_path(spark, path)
    return bool(fs.exists(p))


def list_folders(spark: SparkSession, path: str) -> list[str]:
    """Names of the sub-folders of ``path`` (empty when it does not exist)."""
    fs, p = hadoop_path(spark, path)
    if not fs.exists(p):
        return []
    return [s.getPath().getName() for s in fs.listStatus(p) if s.isDirectory()]


class Warehouse:
    """A folder of tables written by ledgerlens jobs."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    @classmethod
    def for_session(cls, spark: SparkSession) -> "Warehouse":
        root = spark.conf.get(WAREHOUSE_CONF, None)
        if not root:
            root = checkpoint_root(spark) + "/ledgerlens"
        return cls(spark, root)

    @classmethod
    def for_inputs(cls, spark: SparkSession, data_dir: str) -> "Warehouse":
        """A warehouse dedicated to one input folder, so outputs of different
        inputs never mix."""
        base = cls.for_session(spark).root
        name = re.sub(r"[^A-Za-z0-9]+", "_", data_dir.rstrip("/").split("/")[-1]).strip("_")
        digest = hashlib.sha1(data_dir.encode()).hexdigest()[:10]
        return cls(spark, f"{base}/{name or 'data'}-{digest}")

    def path(self, table: str) -> str:
        return f"{self.root}/{table}"

    # -- append tables -------------------------------------------------
    def ensure_table(self, table: str, schema: T.StructType, partition_by: tuple[str, ...] = ()) -> str:
        """Create an empty table with ``schema`` unless it already exists."""
        path = self.path(table)
        if not path_exists(self.spark, path):
            empty = self.spark.createDataFrame([], schema)
            empty.write.mode("ignore").partitionBy(*partition_by).parquet(path)
        return path

    def read(self, table: str, schema: T.StructType) -> DataFrame:
        return self.spark.read.schema(schema).parquet(self.path(table))

    def append_new(
        self,
        rows: DataFrame,
        table: str,
        key: tuple[str, ...],
        partition_by: tuple[str, ...] = (),
    ) -> None:
        """Append the rows whose key is not yet in the table.

        The anti-join reads only the key columns of the partitions the new
        rows fall into (partition pruning), so its cost follows the append,
        not the table; a rerun of an interrupted job appends exactly the rows
        that are missing.  ``rows`` must be unique on ``key``, and a key must
        always land in the same partition.  Rows that are costly to compute
        should be staged first, since finding their partitions reads them too.
        """
        schema = rows.schema
        new = rows
        if path_exists(self.spark, self.path(table)):
            existing = self.read(table, schema)
            for col in partition_by:
                # Only partitions the new rows fall into can hold their keys; the
                # distinct partition values of one append are few (e.g. years).
                values = [r[0] for r in rows.select(col).distinct().collect()]
                present = F.col(col).isin([v for v in values if v is not None])
                if None in values:
                    present = present | F.col(col).isNull()
                existing = existing.where(present)
            new = rows.join(existing.select(*key), list(key), "left_anti").select(*schema.names)
        new.write.mode("append").partitionBy(*partition_by).parquet(self.path(table))

    def stage(self, rows: DataFrame) -> DataFrame:
        """Write ``rows`` once and return the written copy, for jobs that use
        them several times.  Staged copies are of no use once a job has ended."""
        return self.keep(rows, "_staged")

    # -- snapshot tables -----------------------------------------------
    def write_snapshot(self, rows: DataFrame, table: str, partition_by: tuple[str, ...] = ()) -> str:
        """Write ``rows`` as a new version of ``table`` and return its path."""
        version = f"{SNAPSHOT_PREFIX}{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"
        path = f"{self.path(table)}/{version}"
        rows.write.mode("errorifexists").partitionBy(*partition_by).parquet(path)
        return path

    def keep(self, rows: DataFrame, table: str, partition_by: tuple[str, ...] = ()) -> DataFrame:
        """Write ``rows`` as a new version of ``table`` and return the written copy."""
        return self.spark.read.schema(rows.schema).parquet(self.write_snapshot(rows, table, partition_by))

    def latest_snapshot(self, table: str) -> str | None:
        """Path of the newest committed version of ``table``, if any."""
        versions = sorted(
            v for v in list_folders(self.spark, self.path(table)) if v.startswith(SNAPSHOT_PREFIX)
        )
        for v in reversed(versions):
            path = f"{self.path(table)}/{v}"
            if path_exists(self.spark, f"{path}/_SUCCESS"):
                return path
        return None

    def read_snapshot(self, table: str, schema: T.StructType) -> DataFrame | None:
        path = self.latest_snapshot(table)
        if path is None:
            return None
        return self.spark.read.schema(schema).parquet(path)
