"""Where jobs keep their tables, quarantines and stream progress.

All persistent output goes below the shared folder the session names in
``spark.checkpoint.dir``; nothing is written to a machine-local folder chosen
by the library.  Each job run that asks for a fresh keyspace gets its own
sub-folder, so concurrent runs never see each other's rows.  Once the results
are stored elsewhere, :func:`remove_working_data` frees that space.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

#: Folders and databases that jobs of this process made for themselves.
_made_folders: list[str] = []
_made_databases: list[str] = []


def shared_root(spark: SparkSession) -> str:
    """The session's checkpoint folder, which must be on shared storage.

    A cluster must name it in ``spark.checkpoint.dir``.  Only a local-mode
    session without one gets a new temporary folder, set as the context's
    checkpoint folder.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError("spark.checkpoint.dir is not set; point it at a folder every executor can reach")
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="quire-"))
        root = spark.sparkContext.getCheckpointDir()
    return root.rstrip("/")


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Make ``DataFrame.checkpoint`` use the configured shared folder."""
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(shared_root(spark))


def _file_status(spark: SparkSession, path: str):
    """Hadoop's status of ``path`` in whatever store holds it; none if there is nothing."""
    where = spark._jvm.org.apache.hadoop.fs.Path(path)
    store = where.getFileSystem(spark._jsc.hadoopConfiguration())
    return store.getFileStatus(where) if store.exists(where) else None


def exists(spark: SparkSession, path: str) -> bool:
    return _file_status(spark, path) is not None


def is_folder(spark: SparkSession, path: str) -> bool:
    status = _file_status(spark, path)
    return status is not None and status.isDirectory()


def fresh_folder(spark: SparkSession, label: str, lasting: bool = False) -> str:
    """A new, unused folder below the shared root for one run of a job.

    A ``lasting`` one, for a trained model say, is not working data.
    """
    path = f"{shared_root(spark)}/quire/{label}-{uuid.uuid4().hex[:12]}"
    if not lasting:
        _made_folders.append(path)
    return path


def fresh_database(spark: SparkSession, prefix: str) -> str:
    """A new catalog database below the shared root for one run of a job."""
    name = fresh_name(prefix)
    spark.sql(f"CREATE DATABASE {name} LOCATION '{fresh_folder(spark, name, lasting=True)}.db'")
    _made_databases.append(name)
    return name


def remove_working_data(spark: SparkSession) -> None:
    """Remove the databases and folders that this process's jobs made for themselves.

    Results that are still to be computed from them are lost, so write those
    first.  Keyspaces and paths that a caller named are never touched.
    """
    while _made_databases:
        spark.sql(f"DROP DATABASE IF EXISTS {_made_databases.pop()} CASCADE")
    while _made_folders:
        where = spark._jvm.org.apache.hadoop.fs.Path(_made_folders.pop())
        where.getFileSystem(spark._jsc.hadoopConfiguration()).delete(where, True)


def fresh_name(prefix: str) -> str:
    """A catalog-safe unique name such as ``verses_3f2a9c1b``."""
    return f"{prefix}_{uuid.uuid4().hex[:8]}"
