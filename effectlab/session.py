"""Session settings, storage locations and small filesystem helpers.

Every intermediate table that is written (to cut lineage, to make a job
restartable, or because the job's purpose is to store it) lives below the
folder named by ``spark.checkpoint.dir``.  On a cluster that folder is on
shared storage, so a lost executor never loses a finished table.
"""

from __future__ import annotations

import hashlib
import tempfile
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: Part of every fingerprint; raise it when stored tables change their meaning.
STORE_FORMAT = "5"


def build_session(app_name: str = "effectlab", master: str | None = None,
                  shuffle_partitions: int | None = None) -> SparkSession:
    """A session with the settings these jobs are written for.

    Adaptive execution is on so that joins against effect tables become
    broadcasts once their real size is known, skewed shuffle partitions are
    split and small partitions are coalesced.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    builder = (builder
               .config("spark.sql.adaptive.enabled", "true")
               .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
               .config("spark.sql.adaptive.skewJoin.enabled", "true")
               .config("spark.ui.enabled", "false")
               .config("spark.sql.session.timeZone", "UTC"))
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    On a cluster the setting must be given; effectlab never invents a
    machine-local folder there.  In local mode (tests, a laptop) an unset
    setting is filled once with a fresh folder under the system temporary
    directory.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; effectlab writes its intermediate "
                "tables below that shared folder")
        # The setting itself cannot change in a running session; the context remembers the folder.
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="run-"))
        root = spark.sparkContext.getCheckpointDir()
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(root.rstrip("/") + "/rdd")
    return root.rstrip("/")


def _fs_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, hpath


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, hpath = _fs_path(spark, path)
    return bool(fs.exists(hpath))


def is_complete(spark: SparkSession, path: str) -> bool:
    """True when a table folder was fully committed (its ``_SUCCESS`` marker exists)."""
    return path_exists(spark, path.rstrip("/") + "/_SUCCESS")


def file_signature(spark: SparkSession, path: str) -> str:
    """Path, length and modification time of every file below a path, for fingerprints."""
    fs, hpath = _fs_path(spark, path)
    if not fs.exists(hpath):
        return f"{path}:missing"
    found, files = [], fs.listFiles(hpath, True)
    while files.hasNext():
        status = files.next()
        found.append(f"{status.getPath()}:{status.getLen()}:{status.getModificationTime()}")
    return "\n".join(sorted(found))


def complete_tables(spark: SparkSession, path: str) -> list[str]:
    """Names of the fully committed tables directly below a folder, in order."""
    fs, hpath = _fs_path(spark, path)
    if not fs.exists(hpath):
        return []
    names = [status.getPath().getName() for status in fs.listStatus(hpath) if status.isDirectory()]
    return sorted(n for n in names if is_complete(spark, f"{path}/{n}"))


def fingerprint(*parts: object) -> str:
    text = "|".join(str(p) for p in (STORE_FORMAT,) + parts)
    return hashlib.sha1(text.encode("utf-8")).hexdigest()[:16]


class Workspace:
    """A folder for the tables one job writes.

    ``Workspace.fresh`` makes a new, uniquely named folder for a single run;
    ``Workspace.stable`` returns the same folder for the same inputs, which
    is what lets a stopped job resume from its last finished table.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    @classmethod
    def fresh(cls, spark: SparkSession, purpose: str) -> "Workspace":
        return cls(spark, f"{checkpoint_root(spark)}/effectlab/runs/{purpose}-{uuid.uuid4().hex[:12]}")

    @classmethod
    def stable(cls, spark: SparkSession, purpose: str, *inputs: object) -> "Workspace":
        return cls(spark, f"{checkpoint_root(spark)}/effectlab/store/{purpose}-{fingerprint(purpose, *inputs)}")

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def has(self, name: str) -> bool:
        return is_complete(self.spark, self.path(name))

    def write(self, df: DataFrame, name: str, mode: str = "overwrite", scattered: Sequence[str] = ()) -> DataFrame:
        """Write ``df`` as Parquet and return a DataFrame that reads it back.

        Reading back cuts the lineage and gives the optimizer the real size
        of the table, so later joins broadcast it only when it is small.
        ``scattered`` names columns whose values hardly repeat, such as hashes:
        looking for repeats in them would take longer than all the rest.
        """
        plain = {f"parquet.enable.dictionary#{column}": "false" for column in scattered}
        df.write.mode(mode).options(**plain).parquet(self.path(name))
        return self.spark.read.parquet(self.path(name))

    def read(self, name: str) -> DataFrame:
        return self.spark.read.parquet(self.path(name))

    def reuse_or_write(self, name: str, build, scattered: Sequence[str] = ()) -> DataFrame:
        """Read the table if an earlier run finished it, else build and write it."""
        if self.has(name):
            return self.read(name)
        return self.write(build(), name, scattered=scattered)


def literal_rows(spark: SparkSession, rows: list[tuple], schema: str) -> DataFrame:
    """A tiny DataFrame of literal rows, built on the JVM without a Python RDD.

    ``schema`` is a DDL string such as ``"kind string, lambda double"``.
    """
    fields = [f.strip().split(" ", 1) for f in schema.split(",")]

    def one(values):
        return spark.range(1).select(*[F.lit(v).cast(t).alias(n) for (n, t), v in zip(fields, values)])

    if not rows:
        return spark.range(0).select(*[F.lit(None).cast(t).alias(n) for n, t in fields])
    out = one(rows[0])
    for r in rows[1:]:
        out = out.unionByName(one(r))
    return out
