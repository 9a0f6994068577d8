"""Where jobs keep stored tables and checkpoints.

Everything is placed under the cluster's shared checkpoint folder, read from
the session's ``spark.checkpoint.dir``. When a session has none, a folder under
the SQL warehouse (also shared storage on a cluster) is registered instead.
"""

from __future__ import annotations

import hashlib
import posixpath
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

PACKAGE_DIR = "ridelens"


def scratch_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and stored tables."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if root:
        return root.rstrip("/")
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return posixpath.dirname(current.rstrip("/"))
    warehouse = spark.conf.get("spark.sql.warehouse.dir").rstrip("/")
    root = f"{warehouse}/_checkpoints"
    spark.sparkContext.setCheckpointDir(root)
    return root


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Register the shared checkpoint folder with the context when it has none."""
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(scratch_root(spark))


def materialize(df: DataFrame, name: str = "materialized") -> DataFrame:
    """Write ``df`` as a table in the shared checkpoint folder and continue from the stored copy.

    Cuts the lineage of a small aggregate that several later plans read, so
    the raw scan behind it runs once and a lost executor does not recompute
    it. Writing the table is a single job; ``DataFrame.checkpoint`` would run
    the plan a second time to save an unpersisted result.
    """
    path = run_location(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def input_key(path: str) -> str:
    """Short stable key for an input location."""
    return hashlib.sha1(path.encode("utf-8")).hexdigest()[:12]


def table_location(spark: SparkSession, tables_dir: str, name: str) -> str:
    """Stable location of a stored table derived from the inputs in ``tables_dir``."""
    return posixpath.join(scratch_root(spark), PACKAGE_DIR, input_key(tables_dir), name)


def run_location(spark: SparkSession, name: str) -> str:
    """A fresh location for one run of a job (a new folder every call)."""
    return posixpath.join(scratch_root(spark), PACKAGE_DIR, "runs", f"{name}-{uuid.uuid4().hex[:12]}")


def store_table(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as Parquet at ``path``, replacing the previous table, and read it back."""
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path)


def read_table(spark: SparkSession, path: str) -> DataFrame | None:
    """The Parquet table at ``path``, or None when nothing is stored there."""
    try:
        return spark.read.parquet(path)
    except AnalysisException as e:
        if "PATH_NOT_FOUND" in str(e) or "UNABLE_TO_INFER_SCHEMA" in str(e):
            return None
        raise
