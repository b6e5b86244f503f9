"""Build small DataFrames with a table's declared schema from partial rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from fleetwatch.sources.schemas import SCHEMAS


def frame(spark: SparkSession, table: str, rows: list[dict]) -> DataFrame:
    schema = StructType.fromDDL(SCHEMAS[table])
    names = [f.name for f in schema.fields]
    unknown = {k for r in rows for k in r} - set(names)
    assert not unknown, unknown
    return spark.createDataFrame([tuple(r.get(n) for n in names) for r in rows], schema)
