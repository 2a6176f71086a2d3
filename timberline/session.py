"""Session settings and the shared working folder.

The caller owns the ``SparkSession``. :func:`recommended_conf` lists the
settings the jobs are designed for; :func:`work_dir` gives a fresh folder under
the cluster's shared checkpoint folder for tables a job writes.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings the plans assume: adaptive execution re-plans joins and splits skewed
# partitions at run time; timestamps are UTC; a report row holds a whole nested
# report, so the vectorized Parquet reader decodes fewer rows per batch; large
# streaming state (the set of distinct stems) lives in RocksDB.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.parquet.columnarReaderBatchSize": "1024",
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
}


def recommended_conf() -> dict[str, str]:
    """A copy of :data:`RECOMMENDED_CONF`."""
    return dict(RECOMMENDED_CONF)


def local_session(
    cores: int = 8,
    app: str = "timberline",
    shuffle_partitions: int | None = None,
    memory: str = "8g",
) -> SparkSession:
    """A local session with the recommended settings, for tests and one-machine use."""
    builder = SparkSession.builder.master(f"local[{cores}]").appName(app).config("spark.driver.memory", memory)
    for key, value in RECOMMENDED_CONF.items():
        builder = builder.config(key, value)
    builder = builder.config("spark.ui.enabled", "false").config(
        "spark.sql.shuffle.partitions", str(shuffle_partitions or cores)
    )
    spark = builder.getOrCreate()
    ensure_checkpoint_dir(spark)
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    On a local master without the setting a fresh temporary folder is made and
    used; on a cluster the setting is required, because executors on other
    machines cannot see a machine-local folder.
    """
    return ensure_checkpoint_dir(spark)


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Make sure ``DataFrame.checkpoint`` has a folder; return the root used."""
    sc = spark.sparkContext
    root = sc.getConf().get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
        root = tempfile.mkdtemp(prefix="timberline-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def work_dir(spark: SparkSession, job: str) -> str:
    """A new, unused folder for one run of ``job`` under the shared checkpoint root."""
    return f"{checkpoint_root(spark)}/timberline/{job}/{uuid.uuid4().hex}"
