"""Reading input tables and publishing built ones.

Input tables are Parquet datasets. A published table is a folder of versions: each write goes to a new
version, and the newest finished one is the table. Spark writes the ``_SUCCESS`` marker last, so a stop at
any moment leaves the table as it was, and a DataFrame of an earlier version stays readable.
"""

from __future__ import annotations

import hashlib
import tempfile
import uuid
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Observation, SparkSession

def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Scan one input table of a folder of Parquet tables."""
    return spark.read.parquet(table_path(tables_dir, name))


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared work folder, named by ``spark.checkpoint.dir``.

    When a local session has none, a fresh local folder is set as the checkpoint directory,
    so later jobs of the session share it. On a cluster, whose machines share no such folder,
    a missing setting is an error.
    """
    d = spark.conf.get("spark.checkpoint.dir", None)
    if not d:
        jd = spark.sparkContext._jsc.sc().getCheckpointDir()
        d = jd.get() if jd.isDefined() else None
    if not d:
        if not spark.sparkContext.master.startswith("local"):
            raise ValueError("spark.checkpoint.dir must name a folder that all machines share")
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="panelspark-"))
        d = spark.sparkContext._jsc.sc().getCheckpointDir().get()
    return d.rstrip("/")


def unique_suffix() -> str:
    return uuid.uuid4().hex[:12]


def new_work_dir(spark: SparkSession, purpose: str) -> str:
    """A new, unique folder under the shared work folder."""
    return f"{shared_dir(spark)}/{purpose}-{unique_suffix()}"


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def is_folder(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.getFileStatus(p).isDirectory())


def list_dirs(spark: SparkSession, path: str) -> list[str]:
    """Sub-folders of ``path`` (a metadata listing; no data is read)."""
    fs, p = _fs(spark, path)
    return sorted(str(st.getPath().toString()) for st in fs.listStatus(p) if st.isDirectory())


def is_complete(spark: SparkSession, path: str) -> bool:
    """True when a table folder holds a finished write."""
    return path_exists(spark, f"{path.rstrip('/')}/_SUCCESS")


def _versions(spark: SparkSession, path: str) -> list[str]:
    return list_dirs(spark, path) if path_exists(spark, path) else []


def current_version(spark: SparkSession, path: str) -> str | None:
    """Folder of the newest finished version of a published table, or None."""
    return next((v for v in reversed(_versions(spark, path)) if is_complete(spark, v)), None)


def published(spark: SparkSession, path: str) -> DataFrame:
    """The published table at ``path`` as it stands; later versions don't change this DataFrame."""
    version = current_version(spark, path)
    if version is None:
        raise FileNotFoundError(f"no published table at {path}")
    return spark.read.parquet(version)


def publish(df: DataFrame, path: str, order: Sequence[str] = (), tag: str | None = None, measures: Sequence[Column] = (),
            in_ranges: bool = False) -> tuple[DataFrame, dict[str, int]]:
    """Replace the table at ``path`` with ``df``; returns it as written and its ``measures``.

    With ``order``, files hold disjoint, sorted ranges of these columns, so readers that filter by the first
    one skip whole files; ``in_ranges`` says that the partitions of ``df`` are such ranges. ``tag`` ends the version's name. ``measures`` are named aggregates over all rows,
    taken while they are written; they are missing if Spark finds that there is nothing to write.
    """
    spark = df.sparkSession
    last = max((int(v.rsplit("/", 1)[1].split("-")[0]) for v in _versions(spark, path)), default=0)
    version = f"{path}/{last + 1:08d}-{tag or unique_suffix()}"
    if order and not in_ranges:
        df = df.repartitionByRange(*order)
    seen = Observation()
    if measures:  # behind the shuffle, where each row passes once even if a stage is computed again
        df = df.observe(seen, *measures)
    if order:
        df = df.sortWithinPartitions(*order)
    df.write.parquet(version)
    return spark.read.parquet(version), seen.get if measures else {}


def remove_own(spark: SparkSession, path: str) -> None:
    """Delete a scratch folder that the calling job created itself in this run."""
    fs, p = _fs(spark, path)
    if fs.exists(p):
        fs.delete(p, True)


def file_stamps(spark: SparkSession, *paths: str) -> list[str]:
    """Name, size and modification time of each file under ``paths``; only metadata is read."""
    stamps = []
    for path in paths:
        fs, p = _fs(spark, path)
        if not fs.exists(p):
            stamps.append(f"{path}:missing")
            continue
        it = fs.listFiles(p, True)
        while it.hasNext():
            st = it.next()
            stamps.append(f"{st.getPath().toString()}:{st.getLen()}:{st.getModificationTime()}")
    return sorted(stamps)


def fingerprint(spark: SparkSession, *paths: str) -> str:
    """Short hash of the files under ``paths``.

    Two jobs over the same input files get the same fingerprint, so a restarted
    job finds the work of the attempt it resumes.
    """
    return hashlib.sha256("\n".join(file_stamps(spark, *paths)).encode()).hexdigest()[:16]
