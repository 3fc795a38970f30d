"""Session helpers.

Jobs never build their own session: they take the caller's.  `local_session`
is for laptops and tests.  `work_dir` gives jobs a shared folder for
checkpoints, staged tables and model versions; on a cluster it lives under
the folder named by ``spark.checkpoint.dir``, which every executor can reach.
"""

from __future__ import annotations

import hashlib
import os
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

CHECKPOINT_DIR_CONF = "spark.checkpoint.dir"
BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"


def local_session(app_name: str = "sessionflow", cores: int | str = "*", shuffle_partitions: int = 8) -> SparkSession:
    """A single-machine session with the settings the jobs are tuned for."""
    builder = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app_name)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.driver.memory", "8g")
        .config(
            "spark.sql.streaming.stateStore.providerClass",
            "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
        )
    )
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def _configured_checkpoint_dir(spark: SparkSession) -> str | None:
    for getter in (
        lambda: spark.conf.get(CHECKPOINT_DIR_CONF, None),
        lambda: spark.sparkContext.getConf().get(CHECKPOINT_DIR_CONF, None),
        lambda: spark.sparkContext.getCheckpointDir(),
    ):
        try:
            value = getter()
        except Exception:
            value = None
        if value:
            return value
    return None


def shared_dir(spark: SparkSession) -> str:
    """Root folder for job state that all executors can reach.

    Uses ``spark.checkpoint.dir`` when the cluster names one.  Only a local
    session without that setting gets a fresh folder of its own, which is
    then also registered as the checkpoint folder.
    """
    configured = _configured_checkpoint_dir(spark)
    if configured:
        if not spark.sparkContext.getCheckpointDir():
            spark.sparkContext.setCheckpointDir(configured)
        return configured.rstrip("/")
    master = spark.sparkContext.master or ""
    if not master.startswith("local"):
        raise RuntimeError(f"set {CHECKPOINT_DIR_CONF} to a folder that every executor can reach")
    root = tempfile.mkdtemp(prefix="sessionflow-")
    spark.conf.set(CHECKPOINT_DIR_CONF, root)
    spark.sparkContext.setCheckpointDir(root)
    return root


def work_dir(spark: SparkSession, data_dir: str) -> str:
    """Folder where the jobs over one input folder keep their tables and models.

    The same input folder maps to the same work folder for the life of the
    session, so a model trained by one job is the latest version for the next.
    """
    folder = data_dir.rstrip("/") if "://" in data_dir else os.path.abspath(data_dir)
    digest = hashlib.sha1(folder.encode("utf-8")).hexdigest()[:12]
    return f"{shared_dir(spark)}/work-{digest}"


def fresh_dir(spark: SparkSession, data_dir: str, name: str) -> str:
    """A new, unused folder under the work folder, for one run of one job."""
    return f"{work_dir(spark, data_dir)}/{name}-{uuid.uuid4().hex[:12]}"


def table_path(data_dir: str, name: str) -> str:
    """Path of a named input table in a folder of Parquet tables."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def input_bytes(spark: SparkSession, path: str) -> int:
    """Total size of the files under a path (or matching a pattern)."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    statuses = fs.globStatus(hpath) or []
    return int(sum(fs.getContentSummary(st.getPath()).getLength() for st in statuses))


def state_partitions_for(spark: SparkSession, path: str, bytes_per_partition: int = 64 << 20) -> int:
    """State partitions for a stateful stream over the input at `path`.

    A stateful query fixes its number of state partitions on its first run,
    and adaptive execution does not resize them, so they are sized from the
    input: one per `bytes_per_partition`, at most the session's shuffle
    partitions.
    """
    ceiling = int(spark.conf.get("spark.sql.shuffle.partitions"))
    wanted = -(-input_bytes(spark, path) // bytes_per_partition)
    return max(1, min(ceiling, wanted))


class state_partitions:
    """Context manager: start stateful queries with `n` state partitions.

    A streaming query copies the session's settings when it starts, so the
    setting is restored as soon as the block ends; running queries keep the
    number they started with, and restarts take it from their checkpoint.
    """

    def __init__(self, spark: SparkSession, n: int | None):
        self.spark, self.n, self.before = spark, n, None

    def __enter__(self):
        if self.n:
            self.before = self.spark.conf.get("spark.sql.shuffle.partitions")
            self.spark.conf.set("spark.sql.shuffle.partitions", str(int(self.n)))
        return self

    def __exit__(self, *exc):
        if self.before is not None:
            self.spark.conf.set("spark.sql.shuffle.partitions", self.before)
        return False


@contextmanager
def small_batches(spark: SparkSession, most_bytes: int = 4 << 20) -> Iterator[None]:
    """Jobs started inside pass rows to Python in batches of about `most_bytes`.

    By default Spark gathers 10,000 rows or 64 MB.  The executor and each of
    its Python workers hold a batch of long texts several times over, and
    keep much of that memory for later jobs.
    """
    before = spark.conf.get(BATCH_BYTES_CONF)
    spark.conf.set(BATCH_BYTES_CONF, str(most_bytes))
    try:
        yield
    finally:
        spark.conf.set(BATCH_BYTES_CONF, before)
