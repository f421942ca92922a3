"""Spark session defaults for running orderlens jobs.

Jobs accept any :class:`SparkSession`; :func:`build_session` only bundles the settings the jobs are
written for (UTC session time, adaptive execution with skew-join splitting and partition coalescing)
so that a command-line run gets them without extra flags.
"""

from __future__ import annotations

import hashlib
import time
import uuid

from pyspark.sql import SparkSession

#: Settings every job assumes.  Adaptive execution re-plans joins from runtime sizes, splits skewed
#: join partitions (one customer may hold a large share of all rows) and merges tiny partitions.
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "128m",
    "spark.sql.autoBroadcastJoinThreshold": str(32 * 1024 * 1024),
    "spark.ui.enabled": "false",
}


def build_session(
    app_name: str = "orderlens",
    master: str | None = None,
    shuffle_partitions: int | None = None,
    extra_conf: dict[str, str] | None = None,
) -> SparkSession:
    """Return a session configured with :data:`DEFAULT_CONF` plus ``extra_conf``.

    ``master`` and ``shuffle_partitions`` are left to the cluster's defaults when not given.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = dict(DEFAULT_CONF)
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra_conf or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def sizing_conf(input_bytes: int, target_partition_bytes: int = 256 * 1024 * 1024,
                max_shuffle_partitions: int = 200_000) -> dict[str, str]:
    """Shuffle and scan sizing for an input of ``input_bytes`` (the fact table's size on disk).

    Scan splits and the adaptive target shuffle partition are set to ``target_partition_bytes`` and the
    initial shuffle partition count to about one per target-sized slice of the input (Parquet expands
    several times in memory, so this keeps tasks well inside executor memory); adaptive execution
    then merges the partitions that turn out small.  For 100 TB this gives about 400,000 scan splits
    and the capped 200,000 initial shuffle partitions.
    """
    partitions = max(8, min(max_shuffle_partitions, -(-input_bytes // target_partition_bytes)))
    return {
        "spark.sql.files.maxPartitionBytes": str(target_partition_bytes),
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(target_partition_bytes),
        "spark.sql.shuffle.partitions": str(partitions),
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum": str(partitions),
    }


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints and snapshots.

    Reads ``spark.checkpoint.dir`` (or the context's checkpoint directory).  When neither is set, a
    ``_checkpoints`` folder inside the SQL warehouse directory is used and registered, because the
    warehouse is the location every executor can reach.  On a cluster, a warehouse on a machine's own
    disk is refused, since every executor would write to a folder of its own.
    """
    try:
        context = spark.sparkContext
    except Exception:
        # Spark Connect sessions expose no SparkContext; the server applies spark.checkpoint.dir.
        context = None
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root and context is not None:
        root = context.getCheckpointDir()
    if not root:
        warehouse = spark.conf.get("spark.sql.warehouse.dir")
        if context is not None and not context.master.startswith("local") and warehouse.startswith(("/", "file:")):
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        root = warehouse.rstrip("/") + "/_checkpoints"
    if context is not None and not context.getCheckpointDir():
        context.setCheckpointDir(root)
    return root


def join_path(root: str, *parts: str) -> str:
    """Join path parts with ``/`` while keeping URI roots such as ``file:/`` or ``s3a://`` intact."""
    return "/".join([root.rstrip("/")] + [p.strip("/") for p in parts])


#: Storage layout of the jobs' result tables and stream state; a new layout gets new folders, so a
#: job never resumes state written in an older layout.
LAYOUT_VERSION = "layout5"


def output_path(spark: SparkSession, source_folder: str, name: str) -> str:
    """Where a job writes its result table for a given input folder.

    Results live under the shared checkpoint folder, in a subfolder derived from the input folder, so
    runs over different inputs never share (and never resume) each other's tables or stream state.
    """
    tag = hashlib.sha1(source_folder.rstrip("/").encode("utf-8")).hexdigest()[:12]
    return join_path(checkpoint_root(spark), "orderlens", LAYOUT_VERSION, name, tag)


def run_output_path(spark: SparkSession, source_folder: str, name: str) -> str:
    """A fresh folder for one run's result table, under :func:`output_path`.

    Each run writes its own folder (named by UTC time and a random suffix), so no run replaces or
    deletes another run's result.
    """
    stamp = time.strftime("%Y%m%dT%H%M%SZ", time.gmtime())
    return join_path(output_path(spark, source_folder, name), f"run={stamp}-{uuid.uuid4().hex[:8]}")
