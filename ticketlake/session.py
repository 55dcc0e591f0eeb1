"""Session settings the ticket jobs rely on, applied to a session they are given."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings every job applies. Column logic never depends on the session time
# zone (see ticketlake.functions.time); UTC only makes displayed values match
# the stored instants. Parquet timestamps have no per-write option, so the
# microsecond type is a session setting. Overwrite modes are set per write.
JOB_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    "spark.sql.parquet.compression.codec": "snappy",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
}


def configure_session(spark: SparkSession) -> SparkSession:
    """Apply the job settings to ``spark`` and return it."""
    for key, value in JOB_CONF.items():
        if spark.conf.get(key, None) != value:
            spark.conf.set(key, value)
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints.

    It is read from ``spark.checkpoint.dir`` or the context's checkpoint
    directory. Only when neither is set is a new folder used, in the home
    directory of the default file system, which executors share on a cluster.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        current = spark.sparkContext.getCheckpointDir()
        if current:
            # The context appends a random child folder; use its parent.
            root = current.rsplit("/", 1)[0]
    if not root:
        jvm, hadoop = spark.sparkContext._jvm, spark.sparkContext._jsc.hadoopConfiguration()
        home = jvm.org.apache.hadoop.fs.FileSystem.get(hadoop).getHomeDirectory().toString()
        root = f"{home}/ticketlake-checkpoints/{uuid.uuid4().hex[:12]}"
        spark.sparkContext.setCheckpointDir(root)
        spark.conf.set("spark.checkpoint.dir", root)
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root)
    return root


def path_exists(spark: SparkSession, path: str) -> bool:
    location = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return location.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(location)


def checkpointed(df: DataFrame) -> DataFrame:
    """``df`` materialised once in the shared checkpoint folder.

    Used where one intermediate result feeds several branches of a plan (or
    several actions): the branches then read it instead of each recomputing
    its scan and shuffles, and its lineage is cut, so a lost executor costs a
    re-read rather than a recomputation.
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh, unique location under the shared checkpoint folder."""
    root = checkpoint_root(spark)
    sep = "" if root.endswith("/") else "/"
    return f"{root}{sep}ticketlake/{name}-{uuid.uuid4().hex[:12]}"
