"""Where jobs keep their files, and the session settings they rely on."""

from __future__ import annotations

import tempfile
import uuid
from dataclasses import dataclass

from pyspark.sql import SparkSession


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder named by ``spark.checkpoint.dir``.

    On a cluster this must be a shared file system (HDFS, object store), so
    executors and restarted drivers see the same files.  Only a local-mode
    session without the setting gets a fresh folder under the system temp dir.
    """
    path = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if path:
        return path.rstrip("/")
    master = spark.sparkContext.master
    if not master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a shared folder before running lake jobs")
    path = tempfile.mkdtemp(prefix="vidlake-")
    spark.sparkContext.setCheckpointDir(path)
    return path


def qualified_path(spark: SparkSession, path: str) -> str:
    """``path`` with the scheme of the file system that Spark would read it from.

    A path without a scheme means the cluster's default file system to Spark, but
    the machine's own disk to other libraries; with it, all agree.
    """
    target = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    system = target.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return system.makeQualified(target).toString()


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Make ``DataFrame.checkpoint()`` write to the shared folder."""
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(shared_dir(spark) + "/rdd")


@dataclass(frozen=True)
class Lake:
    """Locations of the three zones of one lake, and its catalog databases.

    ``root`` is any Hadoop-compatible URI.  Database names default to the zone
    names; a suffix keeps independent lakes in one catalog apart.
    """

    root: str
    raw_db: str = "lake_raw"
    clean_db: str = "lake_clean"
    analytics_db: str = "lake_analytics"

    def path(self, *parts: str) -> str:
        return "/".join([self.root.rstrip("/"), *parts])

    @property
    def clean_statistics(self) -> str:
        return self.path("clean", "raw_statistics")

    @property
    def quarantine(self) -> str:
        return self.path("clean", "quarantined_statistics")

    @property
    def clean_categories(self) -> str:
        return self.path("clean", "cleaned_statistics_reference_data")

    @property
    def category_report(self) -> str:
        return self.path("clean", "category_ingest_report")

    @property
    def analytics(self) -> str:
        return self.path("analytics", "final_analytics")

    @property
    def landing(self) -> str:
        return self.path("raw", "landing")

    @property
    def checkpoints(self) -> str:
        return self.path("_checkpoints")

    @classmethod
    def fresh(cls, spark: SparkSession, job: str) -> "Lake":
        """A new, empty lake under the shared folder for one run of ``job``.

        Each run gets its own root and database names, so concurrent or
        repeated runs never see each other's files or tables.
        """
        ensure_checkpoint_dir(spark)
        tag = uuid.uuid4().hex[:10]
        root = qualified_path(spark, f"{shared_dir(spark)}/lake/{job}-{tag}")
        return cls(root, f"raw_{tag}", f"clean_{tag}", f"analytics_{tag}")
