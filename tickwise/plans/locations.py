"""Where jobs keep their published tables and working state.

Jobs write only below a shared root that the cluster names: the session's
``spark.checkpoint.dir`` when set, otherwise the warehouse directory that the
session was given.  Both must be cluster-wide locations.  A session on one
machine may leave both unset; on a cluster that is an error, because tables
written to one machine's disk would be missing on the others.
"""

from __future__ import annotations

import hashlib
import posixpath
import re
import uuid

from pyspark.sql import DataFrame, SparkSession


def shared_root(spark: SparkSession) -> str:
    """The session's shared working location."""
    checkpoints = spark.conf.get("spark.checkpoint.dir", None)
    if checkpoints:
        return checkpoints.rstrip("/")
    context_conf = spark.sparkContext.getConf()
    if context_conf.contains("spark.sql.warehouse.dir") or spark.sparkContext.master.startswith("local"):
        return spark.conf.get("spark.sql.warehouse.dir").rstrip("/")
    raise RuntimeError("set spark.checkpoint.dir to a folder that all executors share")


def source_tag(source: str) -> str:
    """A short name for a source folder that no other folder has, fit for paths and catalogs."""
    name = re.sub(r"\W+", "_", posixpath.basename(source.rstrip("/")).lower(), flags=re.ASCII) or "source"
    return f"{name}_{hashlib.sha1(source.rstrip('/').encode()).hexdigest()[:10]}"


def results_root(spark: SparkSession, source: str) -> str:
    """A stable folder for the results derived from one source folder."""
    return posixpath.join(shared_root(spark), "tickwise", source_tag(source))


def database_for(source: str) -> str:
    """Catalog database for results derived from one source folder; other folders never touch it."""
    return f"tickwise_{source_tag(source)}"


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """The checkpoint folder of the session's context, set below the shared root if unset."""
    sc = spark.sparkContext
    current = sc._jsc.sc().getCheckpointDir()
    if current.isDefined():
        return current.get()
    path = posixpath.join(shared_root(spark), "_checkpoints")
    sc.setCheckpointDir(path)
    return path


def path_exists(spark: SparkSession, path: str) -> bool:
    """True when ``path`` exists on its (possibly remote) file system."""
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(hpath)


def scratch_path(spark: SparkSession, label: str) -> str:
    """A new folder name below the shared root; no two calls give the same one."""
    return posixpath.join(shared_root(spark), "tickwise-work", f"{label}-{uuid.uuid4().hex}")


def saved(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` once to shared storage and read it back.

    Later steps then see one fixed set of rows, read only the columns they
    need, and do not repeat the work behind it when an executor is lost.
    """
    path = scratch_path(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
