"""Session settings and the shared work folder.

Jobs that write tables need a folder every executor can reach.  On a cluster
that is the folder named by ``spark.checkpoint.dir``; pitwall reads it from
the session and only falls back to a folder under the session's warehouse when
it is unset (local runs and tests).
"""

from __future__ import annotations

import uuid
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

# Settings every pitwall session wants: UTC timestamps, adaptive execution
# (coalescing small shuffles, splitting skewed joins), Arrow for pandas UDFs.
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}

_LISTING_TASKS = "spark.sql.sources.parallelPartitionDiscovery.parallelism"


def build_session(master: str | None = None, app_name: str = "pitwall",
                  shuffle_partitions: int | None = None,
                  extra_conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with pitwall's recommended settings."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = dict(RECOMMENDED_CONF)
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra_conf or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


def list_folders_in_few_tasks(spark: SparkSession) -> None:
    """Lets each listing task take many folders, unless the session has its own setting.

    Spark lists up to 10,000 folders with one task each.  For tables with a folder per race, starting those
    tasks takes longer than the listing, and every read of the table repeats it.
    """
    if spark.conf.get(_LISTING_TASKS, None) is None:
        spark.conf.set(_LISTING_TASKS, str(4 * spark.sparkContext.defaultParallelism))


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and work tables.

    Uses ``spark.checkpoint.dir`` when the cluster names one (or a checkpoint
    directory set on the context); otherwise sets one under the warehouse.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    conf_dir = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get("spark.checkpoint.dir", None)
    if not conf_dir:
        warehouse = spark.conf.get("spark.sql.warehouse.dir")
        conf_dir = warehouse.rstrip("/") + "/_pitwall_checkpoints"
    sc.setCheckpointDir(conf_dir)
    # setCheckpointDir adds a per-application sub-folder; report what it chose.
    return (sc.getCheckpointDir() or conf_dir).rstrip("/")


def new_run_dir(spark: SparkSession, name: str) -> str:
    """A fresh, uniquely named folder under the shared root for one job run."""
    return f"{checkpoint_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def run_together(spark: SparkSession, *steps: Callable[[], object]) -> list:
    """Runs steps that do not need each other at the same time; returns what each returned.

    Loading a small table is mostly planning, and committing its files, during which the executors are idle.  All steps end before
    the first failure, if any, is raised.
    """
    with ThreadPoolExecutor(len(steps)) as pool:
        started = [pool.submit(inheritable_thread_target(spark)(step)) for step in steps]
    return [step.result() for step in started]


def run_suffix() -> str:
    """A short unique token used to keep catalog names of concurrent runs apart."""
    return uuid.uuid4().hex[:8]
