"""Tables between the steps of a job, and sizes of inputs."""

from __future__ import annotations

import time
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetwatch.sources.tables import work_dir


_passing: ContextVar[list[str] | None] = ContextVar("passing", default=None)


@contextmanager
def passing_tables(spark: SparkSession) -> Iterator[None]:
    """Delete the tables that ``stored`` writes inside, except the last one, which is the result.

    A long job so keeps only what later steps read.
    """
    made: list[str] = []
    token = _passing.set(made)
    try:
        yield
    finally:
        _passing.reset(token)
        for name in made[:-1]:
            path = spark._jvm.org.apache.hadoop.fs.Path(name)
            path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)


def free_finished_steps(spark: SparkSession) -> None:
    """Let Spark delete the shuffle files of steps whose frames are no longer in use.

    It does so when the driver's JVM has collected them, which a driver with
    little to do may put off for hours. Asking for it between steps bounds the
    disk that a long job takes by its largest steps instead of their sum. The
    first collection only frees what holds them.
    """
    collect = spark.sparkContext._jvm.System.gc
    collect()
    time.sleep(0.3)
    collect()


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """Write a table below the shared checkpoint folder and read it back.

    Later steps start from files that every executor can read, so a lost
    executor costs only its own tasks and no step is computed twice.
    """
    free_finished_steps(df.sparkSession)
    path = work_dir(df.sparkSession, purpose)
    if (made := _passing.get()) is not None:
        made.append(path)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def text_blocks(documents: DataFrame, text: str, key: str, block_bytes: int) -> tuple[DataFrame, int]:
    """Deal documents into blocks of about ``block_bytes`` of text, as column ``block``; also returns their number."""
    total = documents.agg(F.sum(F.octet_length(text))).first()[0] or 0
    n = max(1, -(-total // block_bytes))
    return documents.withColumn("block", F.pmod(F.xxhash64(key), F.lit(n)).cast("int")), n
