"""Near-duplicate documents by order min-hash, verified by banded alignment.

A document is its sequence of five-word shingles. For sketches, each is labelled
with how often it occurred before. A sketch takes the few smallest labelled
shingles under a random order and keeps them in text order, so it agrees for
texts that share most shingles in the same order. Documents that share a sketch
are candidates; the longest common chain of their shingles within a band decides.
There a shingle matches any equal one, whatever their labels: an edit in the
first repeat of a passage changes the labels in all later ones.
"""

from __future__ import annotations

import itertools
from bisect import bisect_left
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetwatch.llm import words
from fleetwatch.llm.components import connected_components
from fleetwatch.llm.storage import stored

SHINGLE = 5
#: Sketches of ``TAKEN`` shingles each; texts of up to ``SHORT`` shingles also get ``SINGLE`` sketches of one shingle.
SKETCHES, TAKEN, SINGLE, SHORT = 40, 6, 12, 16
#: Bits of a text's parity sketch: each says whether an odd number of its shingles fall on it.
PARITY_BITS = 1024
#: Comparing two parity sketches costs about this much less than shuffling and writing one row.
CHEAP_PAIRS = 100
#: Members of a sketch that all its other members are compared with in one turn.
CENTRES = 3
_ODD = np.random.default_rng(61).integers(1, 2**63, SKETCHES, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def plain_shingles(text_hashes: np.ndarray) -> np.ndarray:
    """Hashes of a text's shingles in order; short texts are one shingle."""
    return words.runs(text_hashes, min(SHINGLE, len(text_hashes))) if len(text_hashes) else text_hashes


def labelled(h: np.ndarray) -> np.ndarray:
    """The shingles, each mixed with its number among equal ones."""
    if not len(h):
        return h
    order = np.argsort(h, kind="stable")
    new = np.append(True, np.diff(h[order]) != 0)
    first = np.maximum.accumulate(np.where(new, np.arange(len(h)), 0))
    label = np.empty(len(h), np.uint64)
    label[order] = (np.arange(len(h)) - first).astype(np.uint64)
    return words.mix(h + label * np.uint64(0xD6E8FEB86659FD93))


def sketches(shingles: np.ndarray) -> list[int]:
    """Order min-hash sketches of a text; texts of equal similarity class get comparable ones."""
    out = []
    if len(shingles) <= SHORT:
        out += [int(words.mix((shingles * odd).min(keepdims=True) + np.uint64(i))[0]) for i, odd in enumerate(_ODD[:SINGLE])] if len(shingles) else []
    if len(shingles) >= int(0.8 * SHORT):
        for low in range(0, SKETCHES, 8):
            ranks = shingles[None, :] * _ODD[low : low + 8, None]
            least = np.argpartition(ranks, TAKEN - 1, axis=1)[:, :TAKEN] if len(shingles) > TAKEN else np.argsort(ranks, axis=1)
            taken = shingles[np.sort(least, axis=1)]
            h = np.arange(low + 100, low + 100 + len(taken)).astype(np.uint64)
            for column in taken.T:
                h = words.mix(h * np.uint64(0x9E3779B97F4A7C15) + column)
            out += h.tolist()
    return [x - (1 << 64) if x >> 63 else x for x in out]


def parity(shingles: np.ndarray) -> np.ndarray:
    """The parity sketch of a text; two texts differ in at least as many shingles as their sketches in bits."""
    odd = np.bincount((shingles % np.uint64(PARITY_BITS)).astype(np.int64), minlength=PARITY_BITS) & 1
    return np.packbits(odd.astype(bool)).view(np.int64)


def _may_be_similar(x: str, y: str, least: float) -> str:
    """SQL condition that holds for every similar pair of rows with ``parity`` and ``shingles``: too many differences exclude it."""
    differ = " + ".join(f"bit_count({x}.parity[{i}] ^ {y}.parity[{i}])" for i in range(PARITY_BITS // 64))
    most = f"{1 - least}D * ({x}.shingles + {y}.shingles) + 1e-6D"
    return f"{1 + least}D * abs({x}.shingles - {y}.shingles) <= {most} and {1 + least}D * ({differ}) <= {most}"


def common_chain(a: np.ndarray, b: np.ndarray, band: int) -> int:
    """Length of the longest common subsequence that matches positions at most ``band`` apart.

    Bit j of ``row`` is 0 where the longest chain grows at position j of ``b``;
    one addition carries a whole row of the alignment forward.
    """
    row = full = (1 << len(b)) - 1
    for i in np.flatnonzero(np.isin(a, b)).tolist():
        low = max(0, i - band)
        equal = np.packbits(b[low : i + band + 1] == a[i], bitorder="little")
        hits = row & int.from_bytes(equal.tobytes(), "little") << low
        row = (row + hits | row - hits) & full
    return len(b) - row.bit_count()


def similar(a: np.ndarray, b: np.ndarray, labelled_a: np.ndarray, labelled_b: np.ndarray, least: float) -> bool:
    """Whether shared shingles in common order make up ``least`` of all shingles of both texts.

    The chain of equally labelled shingles is quick to find and never longer
    than the true one, and the number of equal labelled shingles never smaller;
    only repeated shingles leave a gap between them that needs the full alignment.
    """
    needed = least / (1 + least) * (len(a) + len(b)) - 1e-9
    both, at_a, at_b = np.intersect1d(labelled_a, labelled_b, assume_unique=True, return_indices=True)
    if len(both) < needed:
        return False
    at = at_b[np.argsort(at_a)]
    if (np.diff(at) > 0).all():
        return True
    tails: list[int] = []
    for x in at.tolist():
        i = bisect_left(tails, x)
        tails[i : i + 1] = [x]
    if len(tails) >= needed:
        return True
    if len(np.unique(a)) == len(a) and len(np.unique(b)) == len(b):
        return False
    band = int((1 - least) / (1 + least) * (len(a) + len(b))) + 1  # beyond it, too much would be unmatched
    return common_chain(a, b, band) >= needed


def _shingles(texts: pa.Array) -> list[np.ndarray]:
    data, offsets = words.text_buffer(texts)
    starts, ends, first = words.spans(data, offsets)
    h = words.hashes(data, starts, ends)
    return [plain_shingles(h[a:b]) for a, b in zip(first, first[1:])]


def _sketched(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        shingles = [labelled(s) for s in _shingles(batch["text"])]
        longs = pa.list_(pa.int64())
        found = {
            "doc": batch["doc"], "same": batch["same"], "sketches": pa.array([sketches(s) for s in shingles], longs),
            "parity": pa.array([parity(s) for s in shingles], longs), "shingles": pa.array([len(s) for s in shingles], pa.int32()),
        }
        yield pa.RecordBatch.from_pydict(found)


def _verified(least: float):
    def verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last, other, labels = None, None, None
        for batch in batches:
            hits = []
            for x, b in zip(batch["text_a"], _shingles(batch["text_b"])):
                if other is None or x.as_py() != last:
                    last, other = x.as_py(), _shingles(pa.array([x.as_py()], pa.string()))[0]
                    labels = labelled(other)
                hits.append(similar(other, b, labels, labelled(b), least))
            yield batch.select(["a", "b"]).filter(pa.array(hits, pa.bool_()))

    return verify


def near_duplicates(documents: DataFrame, key: str = "doc_id", text: str = "text", least: float = 0.8) -> DataFrame:
    """For every document the smallest key among its near duplicates: (``key``, group_id, kept).

    Two texts are linked when their five-word shingles in common order make up
    ``least`` or more of all their shingles; groups are the linked texts'
    connected components, and the document whose key is the group's stays.
    Equal texts always share a group, and so do NULL and empty ones. Texts
    under five words are one shingle. Rows that repeat a key share their
    group. Keys are not NULL.

    Candidates of a sketch first meet a few of their number, chosen at random.
    That is repeated while it halves the pairs left between groups, unless few
    are left; then all those are compared. A group of many copies so costs
    about its size, and no link between candidates of different groups is lost.
    Before texts are compared, their parity sketches exclude pairs that differ
    in too many shingles.
    """
    docs = documents.select(F.col(key).alias("doc"), F.coalesce(text, F.lit("")).alias("text"))
    docs = docs.withColumn("same", F.unhex(F.sha2("text", 256)))
    kind = dict(docs.dtypes)["doc"]
    sketched = stored(docs.mapInArrow(_sketched, f"doc {kind}, same binary, sketches array<bigint>, parity array<bigint>, shingles int"), "sketches")
    firsts = sketched.groupBy("same").agg(F.min("doc").alias("first"))
    own = [F.when(F.col("doc") == F.col("first"), F.col(c)).alias(c) for c in ("sketches", "parity", "shingles")]
    texts = stored(sketched.join(firsts, "same").select("doc", "first", *own), "first-copies")
    different = stored(texts.where("sketches is not null").dropDuplicates(["doc"]), "different-texts")
    member = different.select("doc", F.explode("sketches").alias("sketch"))
    shared = member.groupBy("sketch").count().where("count > 1").select("sketch")
    # Most sketches have one member, so only the others are given the wide parity column.
    member = member.join(shared, "sketch").join(different.select("doc", "parity", "shingles"), "doc")
    member = stored(member, "sketch-members")
    side = stored(docs.join(member.select("doc").distinct(), "doc").select("doc", "text").dropDuplicates(["doc"]), "candidates")

    def linked(pairs: DataFrame) -> DataFrame:
        """The pairs (a, b) whose texts are similar enough."""
        with_b = pairs.join(side.select(F.col("doc").alias("b"), F.col("text").alias("text_b")), "b")
        with_both = with_b.join(side.select(F.col("doc").alias("a"), F.col("text").alias("text_a")), "a")
        found = with_both.select("a", "b", "text_a", "text_b").mapInArrow(_verified(least), f"a {kind}, b {kind}")
        return stored(found, "links")

    groups, before, grouped = None, None, member.withColumn("group", F.col("doc"))
    for turn in itertools.count():
        # the members of sketches that still span groups, and how many pairs of different groups they have
        sizes = grouped.groupBy("sketch", "group").count().groupBy("sketch").agg(
            F.count("*").alias("groups"), ((F.sum("count") ** 2 - F.sum(F.col("count") ** 2)) / 2).alias("pairs"), F.sum("count").alias("n")
        ).where("groups > 1")
        grouped = stored(grouped.join(sizes.select("sketch"), "sketch"), "sketch-groups")
        left, n = sizes.agg(F.sum("pairs"), F.sum("n")).first()
        if not n:
            break
        every_pair = left <= 2 * n or (turn > 0 and (left <= CHEAP_PAIRS * n or 2 * left > before))
        before = left
        if every_pair:
            x, y = grouped.alias("x"), grouped.alias("y")
            pairs = x.join(y, F.expr("x.sketch = y.sketch and x.doc < y.doc and x.group != y.group and " + _may_be_similar("x", "y", least)))
            pairs = pairs.select(F.col("x.doc").alias("a"), F.col("y.doc").alias("b"))
        else:
            row = F.struct("doc", "group", "parity", "shingles")
            drawn = [F.min_by(row, F.xxhash64("doc", "sketch", F.lit(CENTRES * turn + i))) for i in range(CENTRES)]
            centre = grouped.groupBy("sketch").agg(F.array_distinct(F.array(*drawn)).alias("centres"))
            centre = centre.select("sketch", F.explode("centres").alias("centre"))
            pairs = grouped.alias("x").join(centre, "sketch").where("group != centre.group and " + _may_be_similar("x", "centre", least))
            pairs = pairs.select(F.least("doc", "centre.doc").alias("a"), F.greatest("doc", "centre.doc").alias("b"))
        found = linked(pairs.distinct())
        if not found.isEmpty():
            if groups is not None:
                found = found.unionByName(groups.select(F.col("node").alias("a"), F.col("component").alias("b")))
            groups = connected_components(found)
            grouped = grouped.drop("group").join(groups, F.col("doc") == F.col("node"), "left")
            grouped = grouped.select("sketch", "doc", "parity", "shingles", F.coalesce("component", "doc").alias("group"))
        if every_pair:
            break
    if groups is None:
        groups = texts.select(F.col("doc").alias("node"), F.col("doc").alias("component")).limit(0)
    return texts.join(groups, F.col("first") == F.col("node"), "left").select(
        F.col("doc").alias(key), F.coalesce("component", "first").alias("group_id"),
        (F.col("doc") == F.coalesce("component", "first")).alias("kept"),
    )
