"""Statement slicing by UTF-16 byte offsets, export cleaning and agent job names."""

from __future__ import annotations

from pyspark.sql import functions as F


def one(spark, expr, rows, schema):
    return [r[0] for r in spark.createDataFrame(rows, schema).select(expr).collect()]


def test_page_type_boundaries(spark):
    from fleetwatch.operators.common import page_type

    pages = [None, 0, 1, 2, 3, 4, 6, 7, 8088, 16176, 511232, 511233, 511238, 511239, 511240, 1022465]
    got = one(spark, page_type(F.col("p")), [(p,) for p in pages], "p long")
    assert got == [None, "PFS", "PFS", "GAM", "SGAM", "*", "DCM", "BCM", "PFS", "PFS", "GAM", "SGAM", "DCM", "BCM", "*", "SGAM"]
