"""Spark session defaults and the shared working folder.

Jobs that write intermediate tables or cut lineage put them under the
folder the cluster names in ``spark.checkpoint.dir``. Only a local-mode
session without that setting gets a fresh private folder, which is what
tests and notebooks on one machine need.
"""

from __future__ import annotations

import hashlib
import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings every job relies on: UTC keeps calendar dates of zone-less
# timestamps stable, AQE re-plans joins and partition counts from real
# sizes at run time (broadcasting only sides measured to be small, and
# splitting skewed partitions of inner and one-sided outer joins).
SESSION_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "64MB",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(
    master: str = "local[*]",
    app_name: str = "tallyline",
    shuffle_partitions: int | None = None,
    extra: dict[str, str] | None = None,
) -> SparkSession:
    """Create or reuse a session with the defaults above.

    ``shuffle_partitions`` is the number a shuffle starts from before AQE
    merges small ones; left out, the cluster's own setting holds.
    """
    builder = SparkSession.builder.master(master).appName(app_name)
    conf = dict(SESSION_DEFAULTS)
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    apply_runtime_defaults(spark)
    return spark


def apply_runtime_defaults(spark: SparkSession) -> None:
    """Set the runtime SQL settings the jobs need on an existing session."""
    for key in (
        "spark.sql.session.timeZone",
        "spark.sql.adaptive.enabled",
        "spark.sql.adaptive.skewJoin.enabled",
    ):
        spark.conf.set(key, SESSION_DEFAULTS[key])


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def shared_dir(spark: SparkSession) -> str:
    """Root of the shared working folder for this session.

    Reads ``spark.checkpoint.dir`` (or the context's checkpoint folder).
    A local session without one gets a fresh temporary folder; on a
    cluster the setting is required, because executors on other machines
    cannot see a machine-local folder.
    """
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not root:
        if not _is_local(spark):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder every executor can reach"
            )
        root = tempfile.mkdtemp(prefix="tallyline-")
        spark.conf.set("spark.checkpoint.dir", root)
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def run_folder(spark: SparkSession, name: str) -> str:
    """A folder name unique to one run of one job under the shared folder."""
    return f"{shared_dir(spark)}/{name}/run-{uuid.uuid4().hex[:12]}"


def output_folder(spark: SparkSession, name: str, *inputs: object) -> str:
    """A stable folder under the shared folder for a job's durable outputs.

    It is named after the job and what the output was made from (the input
    folder, the configuration), so runs over other tables keep apart.
    """
    made_from = hashlib.sha256(repr(inputs).encode()).hexdigest()[:16]
    return f"{shared_dir(spark)}/{name}/{made_from}"
