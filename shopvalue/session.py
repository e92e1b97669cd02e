"""Session helpers: building a session, locating shared folders, cutting lineage."""

from __future__ import annotations

import tempfile
import uuid
import zipfile
from pathlib import Path

from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame, SparkSession


def build_session(app_name: str = "shopvalue", master: str | None = None, **conf: str) -> SparkSession:
    """Build (or reuse) a session with the settings the jobs rely on.

    Adaptive execution stays on so that shuffle partitions coalesce and skewed
    join partitions split at run time.  ``spark.checkpoint.dir`` and the
    warehouse should point at shared storage on a cluster.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    defaults = {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.ui.enabled": "false",
    }
    defaults.update(conf)
    for key, value in defaults.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def warehouse_dir(spark: SparkSession) -> str:
    """The session's warehouse folder, where managed tables and exports live."""
    return spark.conf.get("spark.sql.warehouse.dir").rstrip("/")


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Return the session's checkpoint folder, choosing one only if none is set.

    The cluster names a shared folder in ``spark.checkpoint.dir``; it is used
    as is.  Only when neither that setting nor an explicit checkpoint folder
    exists is a folder under the (shared) warehouse chosen.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    target = configured or f"{warehouse_dir(spark)}/_checkpoints"
    sc.setCheckpointDir(target)
    return sc.getCheckpointDir()


def checkpoint(df: DataFrame) -> DataFrame:
    """Materialise ``df`` in the shared checkpoint folder and cut its lineage.

    Used where a plan is not repeatable (sampled range partitions, generated
    ids) or where a table it reads is about to be replaced, so that every
    later read sees the same rows even after executors are lost.  The rows
    are written once as Parquet into a fresh folder of this run and read
    back (an eager ``DataFrame.checkpoint`` would compute them twice).
    """
    path = run_folder(df.sparkSession, "materialized")
    df.write.parquet(path)
    remove_on_exit(df.sparkSession, path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def stored_singly(files: DataFrame) -> DataFrame:
    """The same table of files, stored anew with each in a Parquet file of its own.

    A Parquet file that holds many delivered files can be read by one task only,
    which then parses all of them and holds many at once.  Stored singly they
    spread over all tasks, a few dozen for each at most.
    """
    folder = run_folder(files.sparkSession, "files")
    files.write.option("maxRecordsPerFile", 1).parquet(folder)
    remove_on_exit(files.sparkSession, folder)
    return files.sparkSession.read.schema(files.schema).parquet(folder)


_shipped: set[str] = set()  # applications whose workers have this package


def ship_package(spark: SparkSession) -> None:
    """Send this package to the Python workers, once per application.

    Functions that run on executors import it there, so it needn't be installed
    on the cluster's machines.
    """
    context = spark.sparkContext
    if context.applicationId in _shipped:
        return
    package = Path(__file__).resolve().parent
    archive = Path(tempfile.mkdtemp()).resolve() / f"{package.name}.zip"
    with zipfile.ZipFile(archive, "w") as file:
        for source in sorted(package.rglob("*.py")):
            file.write(source, source.relative_to(package.parent))
    context.addPyFile(str(archive))
    _shipped.add(context.applicationId)


def file_system(spark: SparkSession, path: str) -> tuple[JavaObject, JavaObject]:
    """The Hadoop file system that holds ``path``, and the path as it takes it."""
    at = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return at.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), at


def remove_on_exit(spark: SparkSession, path: str) -> None:
    """Have Spark's driver delete a file or folder that this run wrote when it ends."""
    files, at = file_system(spark, path)
    files.deleteOnExit(at)


def run_folder(spark: SparkSession, kind: str) -> str:
    """A fresh, unique folder under the shared checkpoint folder for one run."""
    base = ensure_checkpoint_dir(spark).rstrip("/")
    return f"{base}/{kind}-{uuid.uuid4().hex}"
