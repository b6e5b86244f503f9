"""Date-partitioned history tables whose loads replace and expire earlier ones without rewriting them.

Each load writes only its own date, below ``version=<v>/before=<cutoff>/<column>=<date>``.
Readers take the newest finished load of every date and leave out dates that a
later load's cutoff has expired. No run rewrites or removes the files of
another, so an interrupted load changes nothing; files of replaced and expired
loads can be cleared by the storage's own retention rule.
"""

from __future__ import annotations

import datetime as dt
import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def _folders(spark: SparkSession, path: str, name: str) -> list[tuple[str, str]]:
    """Value and path of each ``name=<value>`` folder below ``path``, in order of value."""
    p = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(p):
        return []
    found = [s.getPath() for s in fs.listStatus(p) if s.isDirectory() and s.getPath().getName().startswith(f"{name}=")]
    return sorted((f.getName().split("=", 1)[1], f.toString()) for f in found)


def replace_and_expire(spark: SparkSession, load: DataFrame, root: str, column: str, load_date: str, keep_days: int) -> str:
    """Store ``load`` as the rows of ``load_date`` and expire dates over ``keep_days`` older. Returns its folder."""
    cutoff = dt.date.fromisoformat(load_date) - dt.timedelta(days=keep_days)
    version = f"{int(time.time() * 1000):016d}-{uuid.uuid4().hex[:8]}"
    target = f"{root}/version={version}/before={cutoff}/{column}={load_date}"
    load.drop(column).write.mode("errorifexists").parquet(target)
    return target


def current_loads(spark: SparkSession, root: str, column: str) -> dict[str, str]:
    """Folder of the newest finished load of every date that no later load expired."""
    jvm, loads = spark.sparkContext._jvm, {}
    for _, version in _folders(spark, root, "version"):
        for cutoff, folder in _folders(spark, version, "before"):
            for date, path in _folders(spark, folder, column):
                done = jvm.org.apache.hadoop.fs.Path(path, "_SUCCESS")
                if done.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(done):
                    loads = {d: p for d, p in loads.items() if d >= cutoff} | {date: path}
    return loads


def read_history(spark: SparkSession, root: str, column: str, from_date: str) -> DataFrame:
    """History rows from ``from_date`` on; only folders of those dates are read."""
    loads = current_loads(spark, root, column)
    if not loads:
        raise FileNotFoundError(f"no history below {root}")
    schema = spark.read.parquet(loads[max(loads)]).schema.add(column, "date")
    wanted = [path for date, path in sorted(loads.items()) if date >= from_date]
    if not wanted:
        return spark.createDataFrame([], schema)
    return spark.read.option("basePath", root).schema(schema).parquet(*wanted)
