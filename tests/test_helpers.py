"""As-of lookups and exact per-group numbering against plain computations."""

from __future__ import annotations

import pytest

import datetime as dt
import random

from pyspark.sql import Window
from pyspark.sql import functions as F

from fleetwatch.functions.asof import asof_lookup
from fleetwatch.functions.sequence import numbered, time_bucket


def test_asof_lookup_matches_brute_force(spark):
    rnd = random.Random(7)
    base = dt.datetime(2026, 12, 7)
    left = [(rnd.choice([1, 2, None]), base + dt.timedelta(minutes=rnd.randrange(300)), i) for i in range(200)]
    right = [(rnd.choice([1, 2, None]), base + dt.timedelta(minutes=rnd.randrange(300)), rnd.randrange(100)) for _ in range(60)]
    l_df = spark.createDataFrame(left, "k long, t timestamp, id long")
    r_df = spark.createDataFrame(right, "k long, rt timestamp, v long")
    for inclusive in (True, False):
        got = {row.id: row.v for row in asof_lookup(l_df, r_df, ["k"], "t", "rt", ["v"], inclusive).collect()}
        want = {}
        for k, t, i in left:
            cands = [(rt, v) for rk, rt, v in right if k is not None and rk == k and (rt <= t if inclusive else rt < t)]
            best = max((rt for rt, _ in cands), default=None)
            vals = sorted(v for rt, v in cands if rt == best)
            want[i] = None if best is None else vals
        for i, vals in want.items():
            assert (got[i] is None) if vals is None else (got[i] in vals), (inclusive, i)


def test_numbered_equals_row_number(spark):
    rnd = random.Random(3)
    base = dt.datetime(2026, 12, 7)
    rows = [(rnd.choice([1, 2, 3]), None if rnd.random() < 0.05 else base + dt.timedelta(seconds=rnd.randrange(7200)), i) for i in range(500)]
    df = spark.createDataFrame(rows, "s long, t timestamp, i long")
    order = [F.col("t").asc_nulls_first(), F.col("i")]
    got = {r.i: r.seq for r in numbered(df, ["s"], order, time_bucket(F.col("t"))).collect()}
    want = {r.i: r.rn for r in df.withColumn("rn", F.row_number().over(Window.partitionBy("s").orderBy(*order))).collect()}
    assert got == want


def test_event_parsing_keeps_the_partitioning_of_its_input(spark, sf0001):
    from fleetwatch.operators.events import shred_events
    from fleetwatch.sources.tables import Tables

    plan = shred_events(Tables(spark, sf0001).xe_events)._jdf.queryExecution().optimizedPlan().toString()
    assert "Repartition" not in plan


def test_a_cluster_needs_a_shared_checkpoint_folder():
    from types import SimpleNamespace

    from fleetwatch.sources.tables import checkpoint_root

    context = SimpleNamespace(getCheckpointDir=lambda: None, master="spark://host:7077")
    session = SimpleNamespace(sparkContext=context, conf=SimpleNamespace(get=lambda key, default: default))
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        checkpoint_root(session)
