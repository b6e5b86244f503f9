"""Readers and writers for the collected telemetry tables.

Tables live as ``<base>/<name>.parquet`` (a file or a folder of parts) or as
JSON / CSV exports of the same columns. All readers apply the declared
superset schema of :mod:`fleetwatch.sources.schemas`.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetwatch.sources.schemas import SCHEMAS


def table_path(base: str, name: str, fmt: str = "parquet") -> str:
    """Location of table ``name`` below ``base``."""
    return os.path.join(base, f"{name}.{fmt}")


def read_table(spark: SparkSession, base: str, name: str, fmt: str = "parquet") -> DataFrame:
    """Read one telemetry table with its declared schema.

    Columns the files lack read as NULL, so hosts of different versions give
    one schema.
    """
    reader = spark.read.schema(SCHEMAS[name])
    path = table_path(base, name, fmt)
    if fmt == "parquet":
        return reader.parquet(path)
    if fmt == "json":
        return reader.json(path)
    if fmt == "csv":
        return reader.option("header", "true").csv(path)
    raise ValueError(f"unsupported format: {fmt}")


def read_snapshots(spark: SparkSession, name: str, paths: list[str], fmt: str = "parquet") -> DataFrame:
    """Scan one system-view table exported by hosts of several versions.

    Each path is read with the declared schema; the parts are combined by
    column name, so any column a version lacks is NULL.
    """
    if not paths:
        raise ValueError("no paths given")
    frames = []
    for path in paths:
        reader = spark.read.schema(SCHEMAS[name])
        if fmt == "csv":
            reader = reader.option("header", "true")
        frames.append(reader.format(fmt).load(path))
    out = frames[0]
    for frame in frames[1:]:
        out = out.unionByName(frame, allowMissingColumns=True)
    return out


class Tables:
    """Lazy access to the telemetry tables of one folder."""

    def __init__(self, spark: SparkSession, base: str, fmt: str = "parquet"):
        self.spark = spark
        self.base = base
        self.fmt = fmt

    def __getattr__(self, name: str) -> DataFrame:
        if name in SCHEMAS:
            return read_table(self.spark, self.base, name, self.fmt)
        raise AttributeError(name)

    def stream_glob(self, name: str) -> str:
        """A path pattern that a file stream source accepts for table ``name``.

        The file stream source needs a folder or a glob; a single-file table
        is matched by a one-character class so that the pattern stays exact.
        """
        path = table_path(self.base, name, self.fmt)
        if os.path.isdir(path):
            return path
        head, tail = os.path.split(path)
        return os.path.join(head, f"[{tail[0]}]{tail[1:]}")


def checkpoint_root(spark: SparkSession) -> str:
    """The session's checkpoint folder, used for lineage cuts and job state.

    On a cluster this is the shared folder named by ``spark.checkpoint.dir``.
    Only a local session may do without: it gets a fresh local folder. On a
    cluster, whose machines share no such folder, a missing setting is an error.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    conf = spark.conf.get("spark.checkpoint.dir", None)
    if not conf and not sc.master.split("[")[0] == "local":
        raise RuntimeError("set spark.checkpoint.dir to a folder that all machines of the cluster share")
    sc.setCheckpointDir(conf or tempfile.mkdtemp(prefix="fleetwatch-checkpoint-"))
    return sc.getCheckpointDir()


def work_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh folder for intermediate tables below the session's checkpoint folder."""
    return os.path.join(checkpoint_root(spark), "fleetwatch", purpose, uuid.uuid4().hex)


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """Write an intermediate table to a fresh work folder and read it back, so that later steps share one computation."""
    path = work_dir(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def state_dir(spark: SparkSession, purpose: str) -> str:
    """A stable folder for tables that persist between runs (history, audit).

    It sits next to the session's checkpoint folder (Spark adds a per-application
    subfolder to the checkpoint setting), so it outlives one application.
    """
    root = checkpoint_root(spark).rstrip("/")
    return os.path.join(os.path.dirname(root), "fleetwatch-state", purpose)


def append_report(df: DataFrame, path: str, keys: list[str] | None = None, partition_by: list[str] | None = None) -> None:
    """Append a report to a destination table; with ``keys``, only rows whose keys the table lacks."""
    spark = df.sparkSession
    _, folder, fs = _hadoop(spark, path)
    if keys and fs.exists(folder):
        df = df.join(spark.read.schema(df.schema).parquet(path).select(*keys), keys, "left_anti")
    writer = df.write.mode("append")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def report_ddl(df: DataFrame) -> str:
    """The table definition matching a report's columns, as a DDL column list."""
    return df.schema.toDDL()


def write_partitioned_by_date(df: DataFrame, path: str, ts_col: str, date_col: str = "event_date") -> str:
    """Write rows partitioned by the date of ``ts_col``; rerunning a date replaces it on read."""
    return replace_date_partitions(df.withColumn(date_col, F.to_date(ts_col)), path, date_col)


def _new_version() -> str:
    import time

    return f"version={int(time.time() * 1000):016d}-{uuid.uuid4().hex[:8]}"


def _hadoop(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return jvm, p, p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def _finished_versions(spark: SparkSession, folder: str) -> list[str]:
    jvm, p, fs = _hadoop(spark, folder)
    if not fs.exists(p):
        return []
    return sorted(
        s.getPath().toString() for s in fs.listStatus(p)
        if s.isDirectory() and s.getPath().getName().startswith("version=")
        and fs.exists(jvm.org.apache.hadoop.fs.Path(s.getPath(), "_SUCCESS"))
    )


def publish(df: DataFrame, path: str, fmt: str = "parquet", header: bool = True) -> str:
    """Write a report as a new version below ``path`` and return the version's folder.

    Earlier versions stay untouched (nothing is overwritten or deleted);
    :func:`read_published` reads the newest finished one.
    """
    target = f"{path.rstrip('/')}/{_new_version()}"
    writer = df.write.mode("errorifexists").format(fmt)
    if fmt == "csv":
        writer = writer.option("header", str(header).lower())
    writer.save(target)
    return target


def read_published(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """The newest finished version written by :func:`publish`."""
    versions = _finished_versions(spark, path)
    if not versions:
        raise FileNotFoundError(f"nothing published below {path}")
    reader = spark.read.format(fmt)
    if fmt == "csv":
        reader = reader.option("header", "true")
    return reader.load(versions[-1])


def replace_date_partitions(df: DataFrame, path: str, date_col: str) -> str:
    """Write rows partitioned by date as a new version; on read, it replaces older versions of those dates.

    Layout ``<path>/version=<v>/<date_col>=<d>/``. Rerunning a date adds a
    newer version holding that date; nothing is deleted, so an interrupted
    run leaves every earlier version readable.
    """
    target = f"{path.rstrip('/')}/{_new_version()}"
    df.write.mode("errorifexists").partitionBy(date_col).parquet(target)
    return target


def read_date_partitions(spark: SparkSession, path: str, date_col: str) -> DataFrame:
    """Every date from the newest finished version that holds it (see :func:`replace_date_partitions`)."""
    newest: dict[str, str] = {}
    for version in _finished_versions(spark, path):
        jvm, p, fs = _hadoop(spark, version)
        for d in fs.listStatus(p):
            name = d.getPath().getName()
            if d.isDirectory() and name.startswith(f"{date_col}="):
                newest[name] = d.getPath().toString()
    if not newest:
        raise FileNotFoundError(f"no dated partitions below {path}")
    rows = spark.read.option("basePath", path).parquet(*sorted(newest.values()))
    return rows.drop("version")


def output_path(spark: SparkSession, job: str, output: str | bool | None) -> str | None:
    """Where a job writes its result: ``output`` when given, a folder next to the
    checkpoint folder when None, nowhere when False."""
    if output is False:
        return None
    if output is None or output is True:
        return state_dir(spark, f"reports/{job}")
    return output
