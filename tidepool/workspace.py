"""Where jobs keep the files they write, and how sessions are configured.

Jobs that store tables, stream checkpoints or landed files need a folder every
executor can reach.  On a cluster that is the shared folder named by
``spark.checkpoint.dir``; it is read from the session and never replaced.  Only a
local session without that setting gets a fresh temporary folder of its own.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

#: Session settings the jobs are tuned for: adaptive execution re-plans joins and
#: partition counts at run time and splits skewed join partitions.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
}

#: Extra settings for cluster-scale streaming: the gold aggregates' state grows with
#: customers times days, so it lives in RocksDB on local disk instead of the JVM
#: heap.  On small local runs the heap-based store is faster, so ``local_session``
#: leaves it out.
CLUSTER_STREAMING_CONF = {
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


def shared_root(spark: SparkSession) -> str:
    """The shared folder for job output: ``spark.checkpoint.dir`` of the session.

    A local session without the setting gets a new temporary folder, which is then
    also set as its checkpoint folder.  A cluster session without it is an error,
    because a machine-local folder is not visible to the executors.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if root:
        return root.rstrip("/")
    sc = spark.sparkContext
    existing = sc.getCheckpointDir()
    if existing:
        return existing.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
    local = tempfile.mkdtemp(prefix="tidepool-")
    sc.setCheckpointDir(local)
    return sc.getCheckpointDir().rstrip("/")


def file_system(spark: SparkSession, path: str):
    """The Hadoop file system that holds ``path``, and the path as that system takes it."""
    hadoop_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hadoop_path


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = file_system(spark, path)
    return bool(fs.exists(hadoop_path))


def job_dir(spark: SparkSession, name: str) -> str:
    """A new, unique folder for one run of the job ``name`` under the shared root."""
    return f"{shared_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def unique_name(name: str) -> str:
    """A catalog name for one run of a job, so repeated runs never collide."""
    return f"{name}_{uuid.uuid4().hex[:10]}"


def local_session(cores: int = 8, shuffle_partitions: int | None = None, app: str = "tidepool") -> SparkSession:
    """A local session configured like the jobs expect, for tests and single-machine runs."""
    builder = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.ui.enabled", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions or cores))
        .config("spark.driver.memory", "8g")
    )
    for key, value in RECOMMENDED_CONF.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def read_table(spark: SparkSession, data_dir: str, name: str):
    """Read one Parquet table ``name`` from a folder of ``<name>.parquet`` files."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")
