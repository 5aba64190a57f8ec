"""Session settings and shared working folders.

Jobs that cut lineage (``DataFrame.checkpoint``) or keep streaming progress need a folder every
executor can reach. It comes from the session's ``spark.checkpoint.dir``; a local session
without one gets a private temporary folder, while a cluster session without one is an error.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings the audit's plans are designed for: adaptive execution re-plans joins from runtime
# sizes (broadcast when a side turns out small, split skewed partitions otherwise).
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.localShuffleReader.enabled": "true",
}

# Lookup tables of up to so many rows are left to Spark's own choice of join.
SMALL_LOOKUP_ROWS = 100_000


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session, creating a local one only in local mode."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = sc.getConf().get("spark.checkpoint.dir", None) or spark.conf.get(
        "spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
    elif sc.master.startswith("local"):
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="larder-checkpoints-"))
    else:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder shared by all executors")
    return sc.getCheckpointDir()


def new_work_folder(spark: SparkSession, purpose: str) -> str:
    """A fresh, uniquely named folder under the shared checkpoint folder."""
    return f"{checkpoint_root(spark).rstrip('/')}/{purpose}-{uuid.uuid4().hex}"


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """``df`` written once to the shared checkpoint folder and read back.

    Later steps read files instead of repeating the work, also after an executor is lost. A
    join with a stored table can split a hot key, which one with an aggregate can't.
    """
    path = new_work_folder(df.sparkSession, purpose)
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def stored_lookup(df: DataFrame, purpose: str) -> DataFrame:
    """``df`` stored to be joined to very many rows, which are then never sorted for the join.

    A sort would hold all rows of a frequent key in one task's memory; hashing the lookup lets them pass
    one by one. Spark sends a small lookup to every task by itself.
    """
    lookup = stored(df, purpose)
    return lookup.hint("shuffle_hash") if lookup.count() > SMALL_LOOKUP_ROWS else lookup
