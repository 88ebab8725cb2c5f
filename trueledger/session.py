"""Session-level helpers: where jobs keep their stored tables and how lineage is cut.

The library never creates its own SparkSession for production work; callers bring one.
Stored tables (bronze, silver, gold, findings, snapshots, stream checkpoints) live under a
shared root. By default that root is the folder the cluster names in ``spark.checkpoint.dir``,
so that every executor can reach it; a caller may always pass an explicit root instead.
"""

from __future__ import annotations

import hashlib
import uuid
from collections.abc import Callable, Sequence
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"

T = TypeVar("T")


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder configured for checkpoints.

    Reads ``spark.checkpoint.dir`` from the session (or the directory already set on the
    SparkContext), else, in local mode only, a folder inside ``spark.sql.warehouse.dir``. Raises when none is set:
    a job that stores tables must be told where the shared storage is.
    """
    root = spark.conf.get(CHECKPOINT_CONF, None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root and spark.sparkContext.master.startswith("local"):
        # On a single machine the warehouse folder serves; on a cluster it may be local to it.
        root = spark.conf.get("spark.sql.warehouse.dir", None)
        root = f"{root.rstrip('/')}/_trueledger" if root else None
    if not root:
        raise RuntimeError(
            f"{CHECKPOINT_CONF} is not set; configure a shared folder for stored tables"
        )
    return root.rstrip("/")


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Make ``DataFrame.checkpoint`` usable by pointing the SparkContext at the shared root."""
    root = checkpoint_root(spark)
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(f"{root}/rdd-checkpoints")
    return root


def job_root(spark: SparkSession, name: str, data_dir: str) -> str:
    """The lasting folder of a named job over one data folder: a new run replaces its tables,
    and a stream goes on where the last run stopped."""
    key = hashlib.sha256(data_dir.rstrip("/").encode()).hexdigest()[:16]
    return f"{checkpoint_root(spark)}/trueledger/{name}/{key}"


def run_root(spark: SparkSession, name: str) -> str:
    """A fresh folder under the shared root for one run of a named job."""
    return f"{checkpoint_root(spark)}/trueledger/{name}/{uuid.uuid4().hex}"


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` reliably in the shared checkpoint folder and return the copy.

    Used where a plan is consumed more than once and must be seen identically each time
    (for example partition numbering after a range sort), and to keep iterative plans short.
    """
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def run_concurrently(jobs: Sequence[Callable[[], T]]) -> list[T]:
    """Runs independent Spark jobs (for example writes of unrelated tables) from parallel
    threads and returns their results in order; the first failure is raised.

    Spark schedules jobs submitted from different threads side by side, so a small table's
    write does not wait behind a large one and the cluster stays busy.
    """
    if len(jobs) <= 1:
        return [job() for job in jobs]
    with ThreadPoolExecutor(max_workers=len(jobs)) as pool:
        futures = [pool.submit(job) for job in jobs]
        return [f.result() for f in futures]
