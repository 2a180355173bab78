"""Session settings and lineage cuts.

Jobs that reuse an expensive intermediate (a split, a design matrix)
materialise it once. When the cluster names a shared checkpoint folder in
``spark.checkpoint.dir``, the intermediate is checkpointed there, which cuts
the lineage so a lost executor does not trigger a long recomputation;
otherwise it is persisted in memory and on disk.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from threading import Lock
from typing import TypeVar

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession

T = TypeVar("T")
R = TypeVar("R")


def build_session(master: str = "local[*]", shuffle_partitions: int = 8,
                  app_name: str = "statloom", checkpoint_dir: str | None = None) -> SparkSession:
    """A session with the settings the library expects (UTC, AQE, no UI)."""
    builder = (SparkSession.builder.master(master).appName(app_name)
               .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
               .config("spark.sql.adaptive.enabled", "true")
               .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
               .config("spark.sql.adaptive.skewJoin.enabled", "true")
               .config("spark.sql.session.timeZone", "UTC")
               .config("spark.sql.execution.arrow.pyspark.enabled", "true")
               .config("spark.ui.enabled", "false")
               .config("spark.ui.showConsoleProgress", "false")
               .config("spark.driver.memory", "8g"))
    if checkpoint_dir:
        builder = builder.config("spark.checkpoint.dir", checkpoint_dir)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def checkpoint_dir(spark: SparkSession) -> str | None:
    """The shared checkpoint folder the session names, if any."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    conf = spark.conf.get("spark.checkpoint.dir", None)
    if conf:
        sc.setCheckpointDir(conf)
        return sc.getCheckpointDir()
    return None


def materialize(df: DataFrame) -> DataFrame:
    """Compute ``df`` once for reuse: checkpoint when a folder is set, else persist."""
    if checkpoint_dir(df.sparkSession):
        return df.checkpoint(eager=True)
    out = df.persist(StorageLevel.MEMORY_AND_DISK)
    out.count()
    return out


def output_dir(spark: SparkSession, job: str) -> str | None:
    """Where a job keeps its side tables, models and run records.

    That is ``spark.statloom.output.dir`` if set, else a lasting folder beside
    the checkpoints in ``spark.checkpoint.dir``, else in the checkpoint folder
    that the session was given, which no other session finds. Without any of
    them a job keeps nothing.
    """
    base = spark.conf.get("spark.statloom.output.dir", None)
    if not base:
        shared = spark.conf.get("spark.checkpoint.dir", None) or checkpoint_dir(spark)
        base = shared and f"{shared.rstrip('/')}/statloom-output"
    return base and f"{base.rstrip('/')}/{job}"


def keep_table(df: DataFrame, job: str, name: str) -> None:
    """Write a side table of a job, in place of that of an earlier run."""
    out = output_dir(df.sparkSession, job)
    if out:
        df.write.mode("overwrite").parquet(f"{out}/{name}")


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists, in any store that Spark can read."""
    at = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return at.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(at)


def folders_in(spark: SparkSession, path: str) -> list[str]:
    """The names of what lies in a folder; none if there is no such folder."""
    at = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    store = at.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return [found.getPath().getName() for found in store.listStatus(at)] if store.exists(at) else []


def copy_folder(spark: SparkSession, source: str, target: str) -> None:
    """Copy a small folder to one that doesn't exist yet, in the same store."""
    hadoop, conf = spark.sparkContext._jvm.org.apache.hadoop.fs, spark.sparkContext._jsc.hadoopConfiguration()
    store = hadoop.Path(source).getFileSystem(conf)
    hadoop.FileUtil.copy(store, hadoop.Path(source), store, hadoop.Path(target), False, conf)


def in_threads(spark: SparkSession, work: Callable[[T], R], items: Iterable[T]) -> list[R]:
    """``work`` on each item; the Spark jobs of as many items as there are cores (16 at most) run side by side."""
    with ThreadPoolExecutor(min(16, spark.sparkContext.defaultParallelism)) as pool:
        return list(pool.map(work, items))


_SHIPPED: set = set()
_SHIPPING = Lock()


def ship_package(spark: SparkSession) -> None:
    """Make ``statloom`` importable in Python workers (for the NumPy steps
    run in ``mapInPandas`` / ``applyInPandas``) by adding a zip of the
    package to the session once. Clusters that install the package on
    every executor do not need this, and it is harmless there."""
    with _SHIPPING:  # threads that read tables side by side would add the zip twice, which Spark refuses
        key = id(spark.sparkContext._jsc)
        if key not in _SHIPPED:
            _add_package(spark)
            _SHIPPED.add(key)


def _add_package(spark: SparkSession) -> None:
    import os
    import tempfile
    import zipfile
    pkg = os.path.dirname(os.path.abspath(__file__))
    folder = tempfile.mkdtemp(prefix="statloom-pkg-")
    path = os.path.join(folder, "statloom.zip")
    with zipfile.ZipFile(path, "w", zipfile.ZIP_DEFLATED) as zf:
        for root, _dirs, files in os.walk(pkg):
            for f in files:
                if f.endswith(".py"):
                    full = os.path.join(root, f)
                    zf.write(full, os.path.relpath(full, os.path.dirname(pkg)))
    spark.sparkContext.addPyFile(path)
