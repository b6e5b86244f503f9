"""As-of lookups: for each left row, the latest right row at or before its time.

Spark has no as-of join. A range join (``right.ts <= left.ts``) followed by a
max per left row multiplies every left row by all earlier right rows of its
key. Here both sides are unioned, sorted once per key by time, and the last
right value seen is carried forward with ``last(..., ignorenulls=True)`` -
one shuffle on the equality keys and work linear in the rows.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def asof_lookup(
    left: DataFrame,
    right: DataFrame,
    keys: list[str],
    left_ts: str,
    right_ts: str,
    values: list[str],
    inclusive: bool = True,
) -> DataFrame:
    """Add ``values`` of the latest ``right`` row of the same ``keys`` at or before ``left_ts``.

    With ``inclusive=False`` the right row must be strictly earlier. Right rows
    with a NULL key or time never match; left rows without a match get NULLs.
    ``values`` may name right columns that also exist in ``left``: the right
    ones win. All left rows are kept, once each.

    The time-ordered pass runs over the distinct (keys, time) pairs of the
    left side only, so a key shared by very many left rows (one statement run
    by a third of all requests) adds one row per distinct time to its window;
    the answer is joined back to the left rows with an equi-join, which
    adaptive execution can split when one key is hot.
    """
    right_ok = right.filter(reduce(lambda a, b: a & b, [F.col(k).isNotNull() for k in keys + [right_ts]]))
    # At equal times the right row sorts first when inclusive, after otherwise.
    right_rank, left_rank = (0, 1) if inclusive else (1, 0)
    value_type = right.select(F.struct(*values)).schema[0].dataType
    times = left.select(*keys, F.col(left_ts).alias("_t")).filter(
        reduce(lambda a, b: a & b, [F.col(k).isNotNull() for k in keys] + [F.col("_t").isNotNull()])
    ).distinct()
    lhs = times.select(*keys, "_t", F.lit(left_rank).alias("_side"), F.lit(None).cast(value_type).alias("_r"))
    rhs = right_ok.select(*keys, F.col(right_ts).alias("_t"), F.lit(right_rank).alias("_side"), F.struct(*values).alias("_r"))
    w = (
        Window.partitionBy(*keys)
        .orderBy(F.col("_t").asc_nulls_first(), "_side")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    found = (
        lhs.unionByName(rhs)
        .withColumn("_m", F.last("_r", ignorenulls=True).over(w))
        .filter(F.col("_side") == left_rank)
        .select(*[F.col(k).alias(f"_k{i}") for i, k in enumerate(keys)], F.col("_t").alias("_lt"), "_m")
    )
    cond = [left[k] == found[f"_k{i}"] for i, k in enumerate(keys)] + [left[left_ts] == found["_lt"]]
    joined = left.join(found, cond, "left")
    kept = [c for c in left.columns if c not in values]
    return joined.select(*[left[c] for c in kept], *[F.col("_m")[v].alias(v) for v in values])
