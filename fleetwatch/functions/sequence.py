"""Exact per-group row numbering that does not load a whole group into one task.

``row_number()`` over ``Window.partitionBy(server_id)`` sorts all of a
server's rows in one task; one busy server can hold a large share of a table.
Here rows are first numbered inside small buckets (for example one minute of
one server), and each bucket's offset is the running count of the earlier
buckets, computed over the small table of bucket counts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_LOWEST = -(2**63)


def time_bucket(ts: Column, unit: str = "minute") -> Column:
    """A non-NULL, order-preserving bucket key for a timestamp (NULL first)."""
    return F.coalesce(F.unix_micros(F.date_trunc(unit, ts)), F.lit(_LOWEST))


def numbered(
    df: DataFrame,
    partition_cols: list[str],
    order_cols: list[Column],
    bucket: Column,
    out: str = "seq",
) -> DataFrame:
    """Number rows of each partition from 1 in ``order_cols`` order.

    ``bucket`` must be non-NULL and must not decrease along ``order_cols``
    within a partition (e.g. :func:`time_bucket` of the first order column).
    """
    b = df.withColumn("_bucket", bucket)
    counts = b.groupBy(*partition_cols, "_bucket").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy(*partition_cols).orderBy("_bucket").rowsBetween(
        Window.unboundedPreceding, -1
    )
    offsets = counts.select(
        *partition_cols, "_bucket", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset")
    )
    inner = Window.partitionBy(*partition_cols, "_bucket").orderBy(*order_cols)
    ranked = b.withColumn("_rn", F.row_number().over(inner))
    return (
        ranked.join(offsets, [*partition_cols, "_bucket"])
        .withColumn(out, (F.col("_offset") + F.col("_rn")).cast("bigint"))
        .drop("_bucket", "_rn", "_offset")
    )
