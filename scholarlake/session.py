"""Session-level helpers: where snapshot tables live and where jobs may write.

Every job that writes (conversion, link tables, refresh, streaming state)
writes below one shared folder. On a cluster that folder is the one the
cluster names in ``spark.checkpoint.dir``; it is also where lineage is cut
with ``DataFrame.checkpoint``. Only a local session without that setting
gets a folder of its own.
"""

from __future__ import annotations

import functools
import tempfile
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession


def shared_root(spark: SparkSession) -> str:
    """The shared folder for written tables and checkpoints.

    Read from ``spark.checkpoint.dir``. A local session without the setting
    gets a fresh folder, which is also made the checkpoint folder; a cluster
    session without it is refused, since a machine-local folder would not be
    seen by the executors.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if root:
        return root.rstrip("/")
    master = spark.sparkContext.master
    if not master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
    root = tempfile.mkdtemp(prefix="scholarlake-")
    spark.sparkContext.setCheckpointDir(root)
    spark.conf.set("spark.checkpoint.dir", root)
    return root


def new_job_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder below the shared root for one run of one job."""
    return f"{shared_root(spark)}/scholarlake/{name}-{uuid.uuid4().hex[:12]}"


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Make sure ``DataFrame.checkpoint`` has a reliable folder to write to."""
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(f"{shared_root(spark)}/rdd-checkpoints")


def checkpointed(df: DataFrame) -> DataFrame:
    """``df`` computed once into the shared checkpoint folder, its lineage dropped.

    Later reads survive the loss of any executor, and a join with the result
    starts from a plain scan, so adaptive execution can split its hot keys.
    """
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def stored(df: DataFrame) -> DataFrame:
    """``df`` written once to a Parquet folder of its own below the shared root, and read back.

    For loops of many rounds. A checkpoint keeps the size estimate of the plan
    it came from, and joins multiply such estimates, so that after a dozen rounds
    planning takes longer than the work. A stored table has the size of its files.
    """
    path = new_job_dir(df.sparkSession, "step")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one snapshot table stored as ``<root>/<name>.parquet``."""
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def reads(*tables: str):
    """Give a DataFrame query a ``run(spark, root)`` form.

    The decorated function takes the named snapshot tables as its leading
    arguments; ``run`` reads them from ``root`` and calls it with default
    parameters.
    """

    def wrap(fn: Callable[..., DataFrame]):
        @functools.wraps(fn)
        def run(spark: SparkSession, root: str) -> DataFrame:
            return fn(*[read_table(spark, root, t) for t in tables])

        fn.run = run
        fn.tables = tables
        return fn

    return wrap
