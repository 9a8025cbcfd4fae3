"""Table loading and the shared work folder.

Tables are Parquet files named ``<name>.parquet`` inside a data folder. Jobs that
write intermediate tables, models or streaming checkpoints put them under the
folder the session names in ``spark.checkpoint.dir``, which on a cluster is a
shared file system visible to every executor.
"""

from __future__ import annotations

import hashlib
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the Parquet table ``name`` from ``data_dir``."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def checkpoint_root(spark: SparkSession) -> str:
    """The session's shared checkpoint folder.

    Read from ``spark.checkpoint.dir`` (or the context's checkpoint dir). Only a
    local-mode session without one gets a fresh private folder, since a
    machine-local folder is not visible to the executors of a cluster.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if root:
        return root.rstrip("/")
    master = spark.sparkContext.master
    if not master.startswith("local"):
        raise ValueError("set spark.checkpoint.dir to a shared folder before running tabml jobs")
    root = tempfile.mkdtemp(prefix="tabml-")
    spark.sparkContext.setCheckpointDir(root)
    return spark.sparkContext.getCheckpointDir().rstrip("/")


def work_path(spark: SparkSession, *parts: str, fresh: bool = False) -> str:
    """A path under the shared checkpoint folder; ``fresh`` appends a unique run id."""
    path = "/".join([checkpoint_root(spark), "tabml", *parts])
    if fresh:
        path = f"{path}-{uuid.uuid4().hex[:12]}"
        for made in _RECORDS:
            made.append(path)
    return path


# Lists that take note of every fresh work folder, while their ``recorded_work`` is open.
_RECORDS: list[list[str]] = []


@contextmanager
def recorded_work() -> Iterator[list[str]]:
    """A list of the fresh work folders that are made while it is open."""
    made: list[str] = []
    _RECORDS.append(made)
    try:
        yield made
    finally:
        _RECORDS[:] = [record for record in _RECORDS if record is not made]


def discard_work(made: list[str], needed: DataFrame) -> None:
    """Delete the folders of a ``recorded_work`` list, and take them off it, but for those that ``needed`` reads."""
    spark = needed.sparkSession
    read = needed.inputFiles() if made else []
    for path in [path for path in made if not any(f"{path.split(':', 1)[-1].lstrip('/')}/" in file for file in read)]:
        place = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
        place.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(place, True)
        made.remove(path)


def folder_key(data_dir: str) -> str:
    """A short name for a data folder, the same in every session that gives the same path or URI."""
    return hashlib.md5(data_dir.rstrip("/").encode()).hexdigest()[:12]


def files_state(table: DataFrame) -> str:
    """A short name for the names, sizes and times of the files of a stored table: changed files give a new one."""
    files = table.select("_metadata.file_path", "_metadata.file_size", "_metadata.file_modification_time").distinct()
    return "-".join(map(str, files.agg(F.count("*"), F.sum(F.xxhash64(*files.columns).cast("decimal(38,0)"))).first()))


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists on whatever storage its scheme names; other failures are raised."""
    place = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return place.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(place)


def write_and_reread(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as Parquet to ``path`` (replacing it) and return the stored table.

    Cuts the lineage: later actions read the written files instead of
    recomputing the plan, and survive the loss of executors.
    """
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path)
