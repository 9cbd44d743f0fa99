"""Session helpers: a sane local session for development, shared work folders,
and size-checked broadcasting."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def local_session(cores: int = 8, shuffle_partitions: int = 8, app: str = "ratewise") -> SparkSession:
    """A local session for development and tests (UI off, AQE on, UTC)."""
    return (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.driver.memory", "8g")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .getOrCreate()
    )


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared folder for checkpoints and intermediate tables.

    Read from `spark.checkpoint.dir`. Only a local session that names none gets a
    fresh private folder: on a cluster, executors could not see each other's files
    in one, so there a missing setting is an error.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get("spark.checkpoint.dir", None)
    if not configured:
        if not sc.master.startswith("local[") and sc.master != "local":
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        configured = tempfile.mkdtemp(prefix="ratewise-ckpt-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def work_path(spark: SparkSession, name: str) -> str:
    """A new, unique folder path under the shared folder for one job's outputs."""
    base = shared_dir(spark)
    return os.path.join(base, "tables", f"{name}-{uuid.uuid4().hex[:12]}")


def bounded_broadcast(df: DataFrame, max_rows: int) -> DataFrame:
    """Broadcast `df` only after checking that it holds at most `max_rows` rows.

    Beyond the bound the frame is returned as is, so the planner falls back to
    a shuffled join (and AQE may still convert it at run time).
    """
    n = df.limit(max_rows + 1).count()
    return F.broadcast(df) if n <= max_rows else df


def join_key_totals(rows: DataFrame, totals: DataFrame, key: str, size_col: str, hot_share: float = 0.001) -> DataFrame:
    """`rows` joined with the per-key `totals`, without sending a hot key's rows to one task.

    `size_col` of `totals` is the number of rows of each key. Keys with more than
    `hot_share` of all rows number at most 1 / hot_share, so they are broadcast;
    the rows of the other keys are shuffled.
    """
    totals = cut_lineage(totals)
    n = totals.agg(F.sum(size_col)).first()[0] or 0
    is_hot = F.col(size_col) > hot_share * n
    hot, others = F.broadcast(totals.filter(is_hot).drop(size_col)), totals.filter(~is_hot).drop(size_col)
    rest = rows.join(hot.select(key), key, "left_anti").join(others, key)
    return rows.join(hot, key).unionByName(rest)


def cut_lineage(df: DataFrame) -> DataFrame:
    """Write `df` as a Parquet table in the shared folder and return a scan of it.

    The table survives executor loss, and the returned frame starts from a
    plain scan: unlike a checkpoint it carries no constraints of the plan that
    produced it, so iterative jobs keep a constant planning cost per round.
    """
    spark = df.sparkSession
    path = work_path(spark, "stage")
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
