"""The trie of conversation prefixes: which conversations begin alike, and how many words sharing them saves.

Every prefix of a conversation is a node, known by a 128-bit digest. Most
prefixes belong to one conversation only. A count-min sketch of all digests
proves that for nearly all of them: a count of one can't be too low. Their
nodes are complete where they are; only prefixes that may be shared are
shuffled and grouped exactly. Totals over subtrees need no walk through the
trie: each node's amount is put down at its smallest member, whose own prefixes
are exactly the nodes above it.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetwatch.llm.storage import stored

#: The sketch has this many rows of counters, of which each is two bits (none, one, several).
SKETCH_ROWS = 2
#: Counters per row, as powers of two: four for each prefix within these bounds. The largest sketch has 64 MB.
LEAST_BITS, MOST_BITS = 16, 27
NODE = ["high", "low"]


def conversation_prefixes(turns: DataFrame, conversations: DataFrame | None, key: str, turn: str, role: str, text: str) -> DataFrame:
    """A row per conversation and prefix length: digest, digest of the prefix before, words of the last text, length left."""
    def said(c: str) -> Column:
        return F.coalesce(F.col(c).cast("string"), F.lit(""))

    known = turns.where(F.col(key).isNotNull()).select(F.col(key).alias("conv"), F.col(turn).alias("turn"), said(role).alias("role"), said(text).alias("text"))
    order = Window.partitionBy("conv").orderBy(F.col("turn").asc_nulls_first(), "role", "text")
    blank = "[^ \\t\\n\\x0B\\f\\r]+"
    placed = known.select("conv", F.row_number().over(order).cast("bigint").alias("depth"), "role", "text", F.regexp_count("text", F.lit(blank)).cast("bigint").alias("words"))
    hashed = placed.select("conv", "depth", "words", *(F.xxhash64(F.lit(i), "depth", "role", "text").alias(d) for i, d in enumerate(NODE)))
    everyone = known.select("conv")
    if conversations is not None:
        everyone = everyone.union(conversations.where(F.col(key).isNotNull()).select(key))
    roots = everyone.distinct().select("conv", *(F.lit(0).cast("bigint").alias(c) for c in ("depth", "words", *NODE)))
    so_far = Window.partitionBy("conv").orderBy("depth")
    digests = [F.bit_xor(d).over(so_far).alias(d) for d in NODE]
    return roots.unionByName(hashed).select(
        "conv", "depth", "words", *digests, *(F.bit_xor(d).over(so_far).bitwiseXOR(F.col(d)).alias(f"{d}_before") for d in NODE),
        F.lead("depth").over(so_far).isNull().alias("last"),
    )


def _cells(high: np.ndarray, low: np.ndarray, bits: int) -> list[np.ndarray]:
    """The counter of each digest in every row of the sketch."""
    high, low = high.astype(np.uint64), low.astype(np.uint64)
    return [((high + np.uint64(i) * low) >> np.uint64(64 - bits)).astype(np.int64) for i in range(SKETCH_ROWS)]


def _digests(batch: pa.RecordBatch, suffix: str = "") -> list[np.ndarray]:
    return [batch.column(d + suffix).to_numpy().view(np.uint64) for d in NODE]


def prefix_sketch(prefixes: DataFrame, bits: int) -> np.ndarray:
    """Which counters hold several prefixes: a bitmap per row of the sketch."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = np.zeros((SKETCH_ROWS, 1 << bits), np.uint8)
        for batch in batches:
            for row, cells in zip(seen, _cells(*_digests(batch), bits)):
                cell, n = np.unique(cells, return_counts=True)
                row[cell] = np.minimum(row[cell] + np.minimum(n, 2), 2)
        part = 1 << LEAST_BITS
        pieces = [(i, p, seen[i, p : p + part]) for i in range(SKETCH_ROWS) for p in range(0, 1 << bits, part)]
        for i, p, piece in pieces:
            if piece.any():
                maps = [np.packbits(piece >= n).tobytes() for n in (1, 2)]
                yield pa.RecordBatch.from_pydict({"sketch": [i], "piece": [p // part], "some": [maps[0]], "several": [maps[1]]})

    def merge(group: pa.Table) -> pa.Table:
        some = several = np.zeros((1 << LEAST_BITS) // 8, np.uint8)
        for one, more in zip(group["some"], group["several"]):
            one, more = (np.frombuffer(x.as_py(), np.uint8) for x in (one, more))
            several = several | more | some & one
            some = some | one
        return pa.table({"sketch": group["sketch"][:1], "piece": group["piece"][:1], "several": [several.tobytes()]})

    counted = prefixes.select(*NODE).mapInArrow(count, "sketch bigint, piece bigint, some binary, several binary")
    merged = counted.groupBy("sketch", "piece").applyInArrow(merge, "sketch bigint, piece bigint, several binary")
    out = np.zeros((SKETCH_ROWS, 1 << bits - LEAST_BITS, (1 << LEAST_BITS) // 8), np.uint8)
    for r in merged.toLocalIterator():
        out[r["sketch"], r["piece"]] = np.frombuffer(r["several"], np.uint8)
    return out.reshape(SKETCH_ROWS, -1)


def mark_shared(prefixes: DataFrame) -> DataFrame:
    """Add ``shared`` and ``shared_before``: whether the prefix, and the one before it, may belong to several conversations."""
    bits = min(MOST_BITS, max(LEAST_BITS, (4 * prefixes.count()).bit_length()))
    sketch = prefixes.sparkSession.sparkContext.broadcast(prefix_sketch(prefixes, bits))

    def mark(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for name, suffix in (("shared", ""), ("shared_before", "_before")):
                several = np.ones(len(batch), bool)
                for row, cell in zip(sketch.value, _cells(*_digests(batch, suffix), bits)):
                    several &= (row[cell >> 3] >> (7 - (cell & 7)).astype(np.uint8) & 1).astype(bool)
                batch = batch.append_column(name, pa.array(several))
            yield batch

    kinds = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in prefixes.schema)
    return prefixes.mapInArrow(mark, f"{kinds}, shared boolean, shared_before boolean")


def digests_of_ends(ends: DataFrame) -> DataFrame:
    """SHA-256 of the ascending, comma-joined conversations of each node: (high, low, ends_sha256).

    Ranges of the sorted rows are joined in parallel; one task per node then
    only streams the joined parts through the hash.
    """
    ranged = ends.repartitionByRange(*NODE, "conv").withColumn("part", F.spark_partition_id())
    joined = ranged.groupBy(*NODE, "part").agg(F.array_join(F.sort_array(F.collect_list("conv")).cast("array<string>"), ",").alias("convs"))
    ordered = joined.repartition(*NODE).sortWithinPartitions(*NODE, "part")

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        now, state = None, hashlib.sha256()
        for batch in batches:
            done = []
            for high, low, convs in zip(batch["high"].to_pylist(), batch["low"].to_pylist(), batch["convs"]):
                if (high, low) == now:
                    state.update(b",")
                else:
                    done.append((now, state.hexdigest()))
                    now, state = (high, low), hashlib.sha256()
                state.update(convs.as_py().encode())
            yield as_rows(done)
        yield as_rows([(now, state.hexdigest())])

    def as_rows(done: list[tuple]) -> pa.RecordBatch:
        done = [(*node, digest) for node, digest in done if node]
        columns = zip(*done) if done else ((), (), ())
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.int64(), pa.string()))], names=[*NODE, "ends_sha256"])

    return ordered.select(*NODE, "convs").mapInArrow(digest, "high bigint, low bigint, ends_sha256 string")


def prefix_trie(
    turns: DataFrame, conversations: DataFrame | None = None,
    key: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text",
) -> DataFrame:
    """A row per distinct prefix (node) of all conversations, the empty one (depth 0) included.

    ``turns`` has a row per turn; ``conversations`` may name more conversations,
    which have no turns. A node's members are the conversations that begin with
    it. Returns its smallest member (named like ``key``), depth, parent_conv_id
    (the parent's smallest member), n_convs (members), n_children, n_leaves
    (nodes without children in its subtree, itself included), saved_tokens (over
    its subtree, the words of each node's last text times its members but one)
    and ends_sha256 (a digest of the members that end there, ascending and
    comma-joined).

    NULL turn numbers come first; equal ones are ordered by role and text. NULL
    roles and texts count as empty. Rows without a ``key`` are left out. No
    conversations give no rows.
    """
    prefixes = stored(conversation_prefixes(turns, conversations, key, turn, role, text), "prefixes")
    marked = stored(mark_shared(prefixes), "marked-prefixes")
    alone, shared = marked.where("not shared"), marked.where("shared")

    nodes = stored(shared.groupBy(*NODE).agg(
        F.min("conv").alias("conv"), F.count("*").alias("n_convs"), F.bool_and("last").alias("childless"),
        *(F.first(c).alias(c) for c in ("depth", "words", "high_before", "low_before", "shared_before")),
    ), "shared-nodes")
    owned = nodes.select("conv", "depth", F.lit(True).alias("owner"), "childless", ((F.col("n_convs") - 1) * F.col("words")).alias("saved"))
    members = shared.join(owned, ["conv", "depth"], "left").withColumns({
        "owner": F.coalesce("owner", F.lit(False)), "childless": F.coalesce("childless", F.lit(False)), "saved": F.coalesce("saved", F.lit(0)),
    })
    # From the deepest prefix that may be shared up; any prefix below it is this conversation's own node.
    upward = Window.partitionBy("conv").orderBy(F.desc("depth"))
    below = F.lag(F.struct("depth", "owner")).over(upward)
    own_child = F.when(F.col("last"), False).when(below["depth"] == F.col("depth") + 1, below["owner"]).otherwise(True)
    leaf = F.first(~F.col("last") | F.col("childless")).over(upward)
    amounts = members.select(
        *NODE, own_child.cast("bigint").alias("child"), leaf.cast("bigint").alias("leaf"), F.sum("saved").over(upward).alias("saved")
    )
    totals = amounts.groupBy(*NODE).agg(F.sum("child").alias("n_children"), F.sum("leaf").alias("n_leaves"), F.sum("saved").alias("saved_tokens"))

    counts = ["n_convs", "n_children", "n_leaves", "saved_tokens"]
    nothing = F.sha2(F.lit(""), 256)
    exact = nodes.join(totals, NODE).join(digests_of_ends(shared.where("last").select(*NODE, "conv")), NODE, "left").select(
        "conv", "depth", "high_before", "low_before", F.col("shared_before").alias("asks"), *counts, F.coalesce("ends_sha256", nothing).alias("ends_sha256")
    )
    one, none = F.lit(1).cast("bigint"), F.lit(0).cast("bigint")
    single = alone.select(
        "conv", "depth", "high_before", "low_before", F.col("shared_before").alias("asks"), one.alias("n_convs"),
        (~F.col("last")).cast("bigint").alias("n_children"), one.alias("n_leaves"), none.alias("saved_tokens"),
        F.when(F.col("last"), F.sha2(F.col("conv").cast("string"), 256)).otherwise(nothing).alias("ends_sha256"),
    )
    every = exact.unionByName(single)
    # A node whose parent is surely one conversation's own is that conversation's too, even if the sketch left it open.
    asks = F.col("asks") & (F.col("depth") > 0)
    parents = nodes.select(F.col("high").alias("high_before"), F.col("low").alias("low_before"), F.col("conv").alias("parent"))
    columns = [F.col("conv").alias(key), "depth", F.col("parent").alias("parent_conv_id"), *counts, "ends_sha256"]
    settled = every.where(~asks).withColumn("parent", F.when(F.col("depth") > 0, F.col("conv")))
    return every.where(asks).join(parents, ["high_before", "low_before"]).select(columns).unionByName(settled.select(columns))
