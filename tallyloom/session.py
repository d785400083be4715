"""Session settings the library relies on, and the shared work folder."""

from __future__ import annotations

import tempfile

from pyspark.sql import SparkSession

# Settings every job needs: UTC calendar arithmetic, adaptive execution with
# skew handling, and a broadcast size limit that Spark checks against the
# estimated size of each join side before it broadcasts it.
REQUIRED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    # stream state grows with the keys seen, so it is kept on disk
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
}
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.autoBroadcastJoinThreshold": str(32 * 1024 * 1024),
}


def cluster_conf(input_bytes: int, cores: int) -> dict[str, str]:
    """Sizing for a large run: about 256 MB per scan split and per shuffle partition.

    The shuffle-partition count starts from the input size (adaptive execution
    coalesces small partitions and splits skewed ones at run time) and never
    drops below twice the cores, so every core has work.
    """
    target = 256 * 1024 * 1024
    partitions = max(2 * cores, -(-input_bytes // target))
    return {
        **RECOMMENDED_CONF,
        **REQUIRED_CONF,
        "spark.sql.files.maxPartitionBytes": str(target),
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(target),
        "spark.sql.shuffle.partitions": str(partitions),
    }


def configure(spark: SparkSession) -> SparkSession:
    """Pin the session to UTC, as dates and months are UTC calendar values, and stream state to disk."""
    for key, value in REQUIRED_CONF.items():
        if spark.conf.get(key, None) != value:
            spark.conf.set(key, value)
    return spark


def local_session(cores: int = 8, shuffle_partitions: int = 8, app: str = "tallyloom") -> SparkSession:
    """A local session with the library's settings, for tests and small runs."""
    builder = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.ui.enabled", "false")
        .config("spark.driver.memory", "8g")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
    )
    for key, value in {**REQUIRED_CONF, **RECOMMENDED_CONF}.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return configure(spark)


_FALLBACK_DIRS: dict[str, str] = {}
_CHECKPOINTS_SET: set[str] = set()


def work_dir(spark: SparkSession) -> str:
    """The shared folder for written tables, stream checkpoints and cut lineage.

    On a cluster this is ``spark.checkpoint.dir``, which must name storage every
    executor can reach; leaving it unset there is an error.  A local session
    without it takes a fresh temporary folder, once per application.  RDD checkpoints
    (``DataFrame.checkpoint``) are pointed below it once per application.
    """
    app = spark.sparkContext.applicationId
    path = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if not path:
        if not spark.sparkContext.master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a folder that every executor can reach")
        if app not in _FALLBACK_DIRS:
            _FALLBACK_DIRS[app] = tempfile.mkdtemp(prefix="tallyloom-work-")
        path = _FALLBACK_DIRS[app]
    path = path.rstrip("/")
    if app not in _CHECKPOINTS_SET:
        spark.sparkContext.setCheckpointDir(path + "/rdd")
        _CHECKPOINTS_SET.add(app)
    return path
